"""Tests for the physical plan properties that determine how queries scale on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from spendcast.functions.dates import month_starts
from spendcast.operators import cleaning
from spendcast.operators.cleaning import clean_lines, monetary_overstatement
from spendcast.operators.snapshots import Snapshot, feature_snapshots
from spendcast.queries import all_queries, inputs
from spendcast.sources.exports import parse_records, filter_well_formed
from spendcast.sources.tables import read_table
from spendcast.sources.workbooks import (
    audit_workbooks,
    decode_workbooks,
    read_workbook_files,
)
from tests.samples import CUTOFF, create_dataframe, line


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_cleaning_needs_no_shuffle(spark, data_dir, plan_of):
    assert steps(plan_of(inputs.load_purchases(spark, data_dir)), "Exchange") == 0


def test_duplicate_detection_skips_map_side_aggregation_for_unskewed_lines(
    spark, data_dir, plan_of
):
    plan = plan_of(all_queries()["monetary_overstatement"](spark, data_dir))
    assert set(re.findall(r"Keys \[(\d+)\]", plan)) == {"1"}
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 2)


@pytest.mark.parametrize(("line_count", "tasks"), [(150, 150), (600, 200), (1200, 300)])
def test_duplicate_detection_partitions_scale_with_line_count(
    spark, plan_of, monkeypatch, line_count, tasks
):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 1)
    raw_lines = create_dataframe(
        spark, [line(customer_id, "2011-01-01") for customer_id in range(line_count)]
    )
    plan = plan_of(monetary_overstatement(raw_lines, CUTOFF))
    tasks = max(tasks, spark.sparkContext.defaultParallelism)
    assert re.search(rf"hashpartitioning\(customer_id\S+ invoice_ts\S+ {tasks}\)", plan)


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(spark, plan_of):
    line_count = cleaning.MAX_BASKET_LINES + 1
    result = monetary_overstatement(
        create_dataframe(spark, [line(1, "2011-01-01")] * line_count), CUTOFF
    )
    assert "partial_count" in plan_of(result)
    assert result.collect() == [(1, line_count, line_count - 1, 0, 1)]


def test_features_use_single_scan_with_column_pruning_and_predicate_pushdown(
    spark, data_dir, plan_of
):
    plan = plan_of(inputs.load_training_table(spark, data_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "invoice",
        "quantity",
        "invoice_ts",
        "price",
        "customer_id",
    }
    assert all(
        predicate in plan
        for predicate in (
            "LessThan(invoice_ts",
            "GreaterThan(quantity",
            "GreaterThan(price",
        )
    )
    assert steps(plan, "Exchange") == 2 and "Join" not in plan and "Expand" not in plan


def test_additional_snapshots_add_no_scans_or_shuffles(spark, data_dir, plan_of):
    snapshots = [
        Snapshot.at(day, label_months=6)
        for day in month_starts(date(2010, 1, 1), date(2011, 12, 1))
    ]
    for subset in (snapshots[:2], snapshots):
        plan = plan_of(
            feature_snapshots(inputs.load_purchases(spark, data_dir), subset)
        )
        assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 3)


def test_baseline_comparison_does_not_explode_lines(spark, data_dir, plan_of):
    plan = plan_of(all_queries()["baseline_comparison"](spark, data_dir))
    assert (
        steps(plan, "Generate") == 0
        and len(re.findall(r"hashpartitioning\(customer_id", plan)) <= 2
    )


@pytest.mark.parametrize("name", ["lookback_revenue_by_day", "forecast_request_checks"])
def test_calendar_is_not_broadcast_when_auto_broadcast_is_disabled(
    spark, data_dir, plan_of, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in plan_of(all_queries()[name](session, data_dir))


def test_workbook_contents_are_read_once(spark, data_dir, tmp_path, plan_of):
    (tmp_path / "a.xlsx").write_bytes(b"not a workbook")
    sources = [
        read_table(spark, data_dir, "workbooks"),
        read_workbook_files(spark, str(tmp_path)),
    ]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    plans = [
        plan_of(audit_workbooks(decode_workbooks(workbooks))) for workbooks in sources
    ]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []
    assert [steps(plan, "Scan") for plan in plans] == [1, 1]


def test_records_are_parsed_once_regardless_of_downstream_filters(
    spark, data_dir, plan_of
):
    plan = plan_of(
        clean_lines(
            filter_well_formed(
                parse_records(read_table(spark, data_dir, "export_records"))
            )
        )
    )
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "campaign_target_list",
        "cohort_value",
        "decile_segments",
        "feature_drift",
        "forecast_coverage",
        "forecast_request_checks",
        "forecast_summary",
        "holdout_split",
        "percentile_segments",
        "retention_by_horizon",
    ],
)
def test_plan_has_no_global_window_nested_loop_join_or_python_udf(
    spark, data_dir, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, data_dir))
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan)
    assert plan.count("invoice_lines.parquet") <= 1


def test_top_n_query_avoids_global_sort(spark, data_dir, plan_of):
    plan = plan_of(all_queries()["top_spenders_return"](spark, data_dir))
    assert steps(plan, "TakeOrderedAndProject") == 1 and "rangepartitioning" not in plan
