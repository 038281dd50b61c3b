"""Check that approximate results match exact results within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit

from spendcast.operators.cleaning import clean_lines
from spendcast.operators.distributions import approx_feature_quantiles
from spendcast.operators.history import approx_active_customers
from spendcast.operators.segments import approx_decile_segments
from spendcast.queries import features, features_sql, history, segments
from spendcast.queries.inputs_sql import CLEAN_CTE, MONTH
from spendcast.schemas import SNAPSHOT_SCHEMA
from tests.comparing import assert_same_rows, run_sql
from tests.samples import create_dataframe, line, predictions


def assert_deciles_within_tolerance(segmented):
    pairs = sorted(
        (row.predicted_spend, row.ltv_segment_rank) for row in segmented.collect()
    )
    spends = [spend for spend, _ in pairs]
    deciles = [decile for _, decile in pairs]
    exact_deciles = [
        max(1, math.ceil(10 * rank / max(len(pairs) - 1, 1)))
        for rank in range(len(pairs))
    ]
    rank_tolerance = math.ceil(0.001 * len(pairs))
    assert deciles == sorted(deciles) and len(set(pairs)) == len(set(spends))
    for spend, decile in set(pairs):
        assert (
            decile
            in exact_deciles[
                max(bisect_left(spends, spend) - rank_tolerance, 0) : bisect_right(
                    spends, spend
                )
                + rank_tolerance
            ]
        )


@pytest.mark.parametrize("count", [0, 1, 2, 5, 7, 30_000])
def test_approx_deciles_are_within_tolerance(spark, count):
    rng = random.Random(count)
    spend = {
        key: rng.choice([0, rng.paretovariate(1), rng.random()]) for key in range(count)
    }
    segmented = approx_decile_segments(predictions(spark, {**spend, -1: None}))
    assert segmented.count() == count
    assert_deciles_within_tolerance(segmented)


def test_approx_deciles_are_within_tolerance_on_sample_data(spark, data_root):
    assert_deciles_within_tolerance(
        segments.approx_decile_segments(spark, str(data_root / "sf0.1"))
    )


def test_approx_feature_quantiles_are_within_tolerance(spark, data_root):
    reference_features = (
        run_sql(features_sql.LABELLED_FEATURES, data_root / "sf0.1")
        .to_pandas()
        .astype(float)
    )
    rows = features.approx_feature_quantiles(spark, str(data_root / "sf0.1")).collect()
    assert len(rows) == 24
    for row in rows:
        assert row.customers == len(reference_features)
        assert (
            100 * (reference_features[row.feature] < row.estimate).mean()
            <= row.pct + 0.1
        )
        assert (
            100 * (reference_features[row.feature] <= row.estimate).mean()
            >= row.pct - 0.1
        )
    assert approx_feature_quantiles(
        create_dataframe(spark, [], SNAPSHOT_SCHEMA)
    ).isEmpty()


def test_active_customers_use_calendar_months_and_skip_missing_invoices(spark):
    rows = [
        line(1, "2011-01-31", "a"),
        line(2, "2011-03-01", None),
        line(3, "2011-04-01", ""),
        line(4, None),
    ]
    assert_same_rows(
        approx_active_customers(clean_lines(create_dataframe(spark, rows))),
        [
            (date(2011, 1, 1), 1, 1, 1, 1, 1),
            (date(2011, 3, 1), 1, 0, 1, 2, 2),
            (date(2011, 4, 1), 1, 1, 1, 2, 3),
        ],
    )


def test_active_customer_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    month = add_months(lit(date(2011, 1, 1)), (col("id") % 4).cast("int")).cast(
        "timestamp_ntz"
    )
    lines = (
        spark.range(400_000)
        .select("id", F.hex("id"), month)
        .toDF("customer_id", "invoice", "invoice_ts")
    )
    estimates = approx_active_customers(lines).drop("line_count")
    assert_same_rows(
        approx_active_customers(lines.union(lines).coalesce(1)).drop("line_count"),
        estimates,
    )
    assert tuple(max(estimates.collect()))[1:] == pytest.approx(
        (100_000, 100_000, 300_000, 400_000), rel=0.03
    )


def test_active_customer_estimates_match_exact_counts_on_sample_data(spark, data_root):
    count_exprs = "count(*), count(DISTINCT invoice), count(DISTINCT customer_id)"
    sql = f"WITH {CLEAN_CTE} SELECT {MONTH}, {count_exprs} FROM clean WHERE invoice_ts IS NOT NULL GROUP BY 1"
    estimates = history.approx_active_customers(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        estimates.drop("customers_3m", "customers_to_date"),
        run_sql(sql, data_root / "sf0.01"),
    )
