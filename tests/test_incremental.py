import math
import re
from datetime import date
from pathlib import Path

import pytest

from spendcast.errors import InvalidRequestError, ConfigConflictError
from spendcast.operators.cleaning import clean_lines
from spendcast.plans.incremental import (
    FeatureStore,
    LineStore,
    ScoreStore,
    iter_upload_batches,
)
from spendcast.schemas import (
    CLEAN_LINES_SCHEMA,
    INPUT_SCHEMAS,
    LABELLED_FEATURES_SCHEMA,
    LONG,
    make_schema,
)
from spendcast.sources import batches, tables
from spendcast.sources.batches import BatchStore, Table
from tests import brute_force
from tests.comparing import assert_same_rows, column_by_key
from tests.faults import inject_commit_failure
from tests.samples import (
    CUTOFF,
    END,
    SAMPLE_INVOICE_LINES,
    create_dataframe,
    line,
    generate_dirty_lines,
)

JULY, AUGUST = date(2011, 7, 1), date(2011, 8, 1)


class PairsPipeline(BatchStore):
    TABLE = Table("pairs", make_schema(key=LONG, value=LONG), key=("key",))

    def _take_in(self, batch_df, write):
        write(self.TABLE, batch_df)


def uploads(spark, rows):
    return create_dataframe(spark, rows, INPUT_SCHEMAS["score_uploads"])


def get_last_write_plan(spark) -> str:
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if "WriteFiles" in plan)


def test_keyed_table_keeps_latest_rows_across_full_snapshots(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(batches, "FULL_COPY_EVERY", 3)
    store = PairsPipeline(spark, folder)
    expected = {}
    history = {}
    assert store.read(PairsPipeline.TABLE).isEmpty()
    for batch_index, keys in enumerate([(1, 2, 3), (2,), (), (3, 4), (1,)]):
        upserts = dict.fromkeys(keys, batch_index)
        store.apply(
            f"a name/with-{batch_index}: 100%",
            create_dataframe(spark, upserts.items(), PairsPipeline.TABLE.schema),
        )
        history[store.applied[-1]] = expected = expected | upserts

    reopened_store = PairsPipeline(spark, folder)
    assert reopened_store.applied == tuple(history)
    for batch_name, pairs in history.items():
        assert_same_rows(
            reopened_store.read(PairsPipeline.TABLE, through=batch_name), pairs.items()
        )
    assert not any(
        "batch=2" in file
        for file in reopened_store.read(PairsPipeline.TABLE).inputFiles()
    )


def test_lines_are_written_exactly_once_after_failure_and_replay(spark, folder):
    ledger_df = create_dataframe(spark, SAMPLE_INVOICE_LINES)
    late_df = create_dataframe(spark, SAMPLE_INVOICE_LINES[:3]).drop("country")
    LineStore(spark, folder).apply("ledger", ledger_df)
    with inject_commit_failure("before"), pytest.raises(InterruptedError):
        LineStore(spark, folder).apply("late", late_df)

    store = LineStore(spark, folder)
    assert store.lines().count() == 12
    assert store.apply("late", late_df.select(late_df.columns[::-1]))
    assert not store.apply("late", late_df) and not LineStore(spark, folder).apply(
        "late", late_df
    )
    assert_same_rows(
        store.lines().select(*CLEAN_LINES_SCHEMA.names), clean_lines(ledger_df, late_df)
    )
    assert store.lines().where("invoice_month = '2009-12-01'").count() == 4


def test_large_batch_with_few_months_is_written_without_shuffle_or_sort(spark, folder):
    rows = [line(1, "2011-07-05"), line(2, None), line(3, "2011-08-05")] * 12_000
    session = spark.newSession()
    store = LineStore(session, folder)
    original_conf = session.conf.getAll
    store.apply("ledger", create_dataframe(session, rows).coalesce(1))
    assert not re.search("Exchange|Sort", get_last_write_plan(session))
    assert session.conf.getAll == original_conf and session.catalog.listTables() == []
    counts = column_by_key(store.monthly_totals(), "line_count", key="invoice_month")
    assert counts == dict.fromkeys([JULY, None, AUGUST], 12_000)


def test_small_batch_is_repartitioned_into_one_file_per_month(spark, folder):
    store = LineStore(spark, folder)
    store.apply(
        "late", create_dataframe(spark, generate_dirty_lines(300)).repartition(4)
    )
    assert len(store.lines().inputFiles()) == store.monthly_totals().count()


@pytest.mark.parametrize(("extra_months", "gathered"), [(0, False), (1, True)])
def test_batch_is_repartitioned_when_task_would_exceed_max_open_files(
    spark, folder, monkeypatch, extra_months, gathered
):
    monkeypatch.setattr(tables, "MIN_ROWS_PER_FILE", 1)
    rows = [
        line(1, f"{1950 + year}-01-05")
        for year in range(tables.MAX_OPEN_FILES + extra_months)
    ]
    store = LineStore(spark, folder)
    store.apply("ledger", create_dataframe(spark, rows * 2).coalesce(1))
    assert ("Exchange" in get_last_write_plan(spark)) == gathered
    assert store.lines().count() == 2 * len(rows)


@pytest.mark.parametrize(
    "rows",
    [generate_dirty_lines(200) * 2, [], [line(None, None)]],
    ids=["messy", "empty", "unclean"],
)
def test_direct_write_is_idempotent_and_matches_shuffled_write(
    spark, tmp_path, monkeypatch, rows
):
    raw_df = create_dataframe(spark, rows).coalesce(2)
    shuffled_store, direct_store = (
        LineStore(spark, str(tmp_path / name)) for name in ("gathered", "in-place")
    )
    shuffled_store.apply("ledger", raw_df)
    monkeypatch.setattr(tables, "MIN_ROWS_PER_FILE", 0)
    with inject_commit_failure("before"), pytest.raises(InterruptedError):
        direct_store.apply("ledger", raw_df)
    assert direct_store.apply("ledger", raw_df) and not direct_store.apply(
        "ledger", raw_df
    )

    assert_same_rows(direct_store.lines(), shuffled_store.lines())
    partitions = [
        {Path(file).parent.name for file in store.lines().inputFiles()}
        for store in (shuffled_store, direct_store)
    ]
    assert partitions[0] == partitions[1]


def test_merged_features_match_full_recompute_after_failure(spark, folder):
    rows = generate_dirty_lines(900)
    rows_by_batch = {"a": rows[:500], "b": rows[500:800], "empty": [], "c": rows[800:]}
    with inject_commit_failure("before"), pytest.raises(InterruptedError):
        FeatureStore(spark, folder, CUTOFF, END).apply(
            "a", create_dataframe(spark, rows_by_batch["a"])
        )
    for batch_name in ("c", "a", "empty", "c", "b"):
        FeatureStore(spark, folder, CUTOFF, END).apply(
            batch_name, create_dataframe(spark, rows_by_batch[batch_name])
        )
    merged_df = (
        FeatureStore(spark, folder, CUTOFF, END)
        .features()
        .select(*LABELLED_FEATURES_SCHEMA.names)
    )
    assert_same_rows(merged_df, brute_force.labelled_features(rows, CUTOFF, END))


def test_small_batch_writes_few_files_regardless_of_shuffle_partitions(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    store = FeatureStore(session, folder, CUTOFF, END, buckets=1)
    store.apply("ledger", create_dataframe(session, generate_dirty_lines(300)))
    assert [
        len(store.read(table).inputFiles())
        for table in (store.invoices, store.CUSTOMERS)
    ] == [1, 1]


def test_bucketed_invoices_are_compacted_and_joined_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    rows = generate_dirty_lines(1050)
    store_path = str(tmp_path / "it's here")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = FeatureStore(session, store_path, CUTOFF, END, buckets=3)
    for batch_index in range(21):
        batch_name = f"part-{batch_index}"
        batch_df = create_dataframe(session, rows[batch_index::21])
        if batch_index == batches.FULL_COPY_EVERY:
            with inject_commit_failure("before"), pytest.raises(InterruptedError):
                store.apply(batch_name, batch_df)
            store = FeatureStore(session, store_path, CUTOFF, END)
        assert store.apply(batch_name, batch_df) and not store.apply(
            batch_name, batch_df
        )
        assert len(store.read(store.invoices).inputFiles()) <= 3 * (
            batch_index % batches.FULL_COPY_EVERY + 1
        )
    merged_df = store.features().select(*LABELLED_FEATURES_SCHEMA.names)
    assert_same_rows(merged_df, brute_force.labelled_features(rows, CUTOFF, END))

    new_invoices_df = store.unseen(
        create_dataframe(session, [(7, "1"), (7, "new")], store.invoices.schema)
    )
    assert_same_rows(new_invoices_df, [(7, "new")])
    plan = (
        new_invoices_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert "Bucketed: true" in plan and "Broadcast" not in plan
    assert re.search(
        r"Sort .*\n.*Filter .*\n.*ColumnarToRow.*\n.*FileScan parquet", plan
    )
    assert session.catalog.listTables() == []


def test_late_arriving_line_before_cutoff_adds_customer_to_features(spark, folder):
    store = FeatureStore(spark, folder, CUTOFF, END)
    store.apply("ledger", create_dataframe(spark, SAMPLE_INVOICE_LINES))
    late_rows = [
        line(3, "2011-05-30", "9"),
        line(2, "2010-12-05 12:00", "1002"),
        line(10, "2011-12-05"),
    ]
    store.apply("late", create_dataframe(spark, late_rows))
    assert_same_rows(
        store.changes_since("ledger"),
        [
            (1, 0, 2, 20, 546, 35, "unchanged"),
            (2, 177, 1, 81, 177, 0, "updated"),
            (3, 2, 1, 1, 2, 20, "new"),
            (10, 61, 1, 7, 92, 0, "unchanged"),
        ],
    )
    with pytest.raises(ConfigConflictError):
        FeatureStore(spark, folder, JULY, END)


def test_features_without_cutoff_can_be_read_as_of_any_later_date(spark, folder):
    store = FeatureStore(spark, folder)
    store.apply("ledger", create_dataframe(spark, SAMPLE_INVOICE_LINES))
    for as_of in (date(2011, 12, 2), date(2013, 1, 1)):
        features_df = store.features(as_of=as_of).select(
            *LABELLED_FEATURES_SCHEMA.names
        )
        assert_same_rows(
            features_df,
            brute_force.labelled_features(SAMPLE_INVOICE_LINES, as_of, as_of),
        )
    with pytest.raises(InvalidRequestError):
        store.features()


def test_only_newer_valid_upload_overwrites_score(spark, folder):
    early_rows = [
        (1, AUGUST, "1.0", 10.0),
        (2, JULY, "2", 20.0),
        (3, JULY, "3", 30.0),
        (4, JULY, "4", 40.0),
    ]
    late_rows = [
        (5, JULY, "1", 11.0),
        (6, JULY, "2.0", -1.0),
        (7, AUGUST, "3", math.nan),
        *[(8, AUGUST, "", 1.0)] * 2,
        (9, AUGUST, "x" * 51, 1.0),
    ]
    store = ScoreStore(spark, folder)
    for batch_name, rows in {
        "late": late_rows,
        "early": early_rows,
        "late again": late_rows,
    }.items():
        store.apply(batch_name, uploads(spark, rows))
    assert_same_rows(
        store.scores(),
        [
            ("1", AUGUST, 1, 10.0),
            ("2", JULY, 6, 0.0),
            ("3", JULY, 3, 30.0),
            ("4", JULY, 4, 40.0),
        ],
    )
    assert store.quarantine().count() == 3
    reasons = column_by_key(store.quarantine(), "reason", key="upload_id")
    assert reasons == {7: "score_not_finite", 8: "key_missing", 9: "key_too_long"}


@pytest.mark.parametrize("ids", [[], [5], [1, 2, 3, 4], [-(2**63), 0, 0, 2**63 - 1]])
def test_upload_batches_contain_each_row_exactly_once(spark, ids):
    upload_batches = list(
        iter_upload_batches(
            uploads(spark, [(upload_id, JULY, "1", 1.0) for upload_id in ids]), 3
        )
    )
    assert len(upload_batches) <= 3
    assert [
        row.upload_id for _, batch_df in upload_batches for row in batch_df.collect()
    ] == ids
