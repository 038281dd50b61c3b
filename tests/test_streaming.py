"""Check that final streaming state matches batch results regardless of arrival order or restarts."""

from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from spendcast.operators.segments import decile_segments
from spendcast.queries import inputs, updates_sql
from spendcast.schemas import (
    FEATURE_COLUMNS,
    INPUT_SCHEMAS,
    LABELLED_FEATURES_SCHEMA,
    RAW_LINES_SCHEMA,
)
from spendcast.sources import batches
from spendcast.sources.tables import stream_parquet
from spendcast.streaming.exports import (
    read_ingested_lines,
    read_quarantined_records,
    start_export_ingest,
)
from spendcast.streaming.features import LiveFeatures
from spendcast.streaming.lapses import LapseAlerts
from spendcast.streaming.revenue import DailyRevenue, SegmentActuals
from spendcast.streaming.sinks import await_all, stream_into
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.faults import inject_commit_failure
from tests.samples import (
    CUTOFF,
    END,
    create_arrow_table,
    create_dataframe,
    line,
    generate_dirty_lines,
    generate_dirty_tables,
    write_tables,
)

TABLES = generate_dirty_tables()


class FileStreamSource:
    """A directory-backed streaming source that reads each Parquet file as a separate micro-batch."""

    def __init__(self, spark, path, schema=RAW_LINES_SCHEMA):
        path.mkdir()
        self.path, self.schema = path, schema
        self.stream = stream_parquet(spark, str(path), schema, batch_bytes=1)

    def deliver(self, rows):
        pq.write_table(
            create_arrow_table(rows, self.schema),
            self.path / f"{len(list(self.path.iterdir()))}.parquet",
        )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(TABLES, tmp_path_factory.mktemp("tables"))


@pytest.fixture
def troubled_run(spark, tmp_path, monkeypatch):
    """Stream three files of invoice lines into a store, failing once after and once before a batch commit."""
    monkeypatch.setattr(batches, "FULL_COPY_EVERY", 2)

    def run(open_store, start_query=stream_into):
        source = FileStreamSource(spark, tmp_path / "inbox")
        rows = TABLES["invoice_lines"]
        for i, failure_point in enumerate(("after", "before")):
            source.deliver(rows[i::3])
            with inject_commit_failure(failure_point), pytest.raises(
                StreamingQueryException, match="stopped by the test"
            ):
                start_query(open_store(), source.stream).awaitTermination()
        source.deliver(rows[2::3])
        start_query(open_store(), source.stream).awaitTermination()
        assert open_store().applied == ("stream-0", "stream-1", "stream-2")
        return open_store()

    return run


def test_customer_features_recover_from_commit_failures(
    spark, folder, data_dir, troubled_run
):
    features = troubled_run(
        partial(LiveFeatures, spark, folder, END, END), LiveFeatures.follow
    ).features()
    expected = run_sql(updates_sql.STREAM_RFM_STATE, data_dir)
    assert_same_rows(
        features.select("customer_id", "first_ts", "last_ts", *FEATURE_COLUMNS),
        expected,
    )


def test_state_store_keeps_one_row_per_invoice_across_micro_batches(
    spark, tmp_path, folder
):
    session = spark.newSession()
    rows = generate_dirty_lines(1000)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    source = FileStreamSource(session, tmp_path / "inbox")
    store = LiveFeatures(session, folder, CUTOFF, END)
    for i in range(20):
        source.deliver(rows[i::20])
    (query := store.follow(source.stream)).awaitTermination()

    expected = brute_force.labelled_features(rows, CUTOFF, END)
    assert_same_rows(store.features().select(*LABELLED_FEATURES_SCHEMA.names), expected)
    (state_operator,) = query.lastProgress.stateOperators
    assert len(store.applied) == 20 and state_operator.numRowsTotal == sum(
        frequency for _, _, frequency, *_ in expected
    )
    assert "rocksdbGetCount" in state_operator.customMetrics
    assert "RocksDB" not in session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_daily_revenue_recovers_from_commit_failures(
    spark, folder, data_dir, troubled_run
):
    store = troubled_run(partial(DailyRevenue, spark, folder), DailyRevenue.follow)
    assert_same_rows(
        store.totals(), run_sql(updates_sql.STREAM_DAILY_REVENUE, data_dir)
    )


def test_segment_actuals_recover_from_commit_failures(
    spark, folder, data_dir, troubled_run
):
    segmented = decile_segments(inputs.predictions(spark, str(data_dir)))
    store = troubled_run(partial(SegmentActuals, spark, folder, segmented, CUTOFF, END))
    assert_same_rows(
        store.progress(), run_sql(updates_sql.STREAM_SEGMENT_ACTUALS, data_dir)
    )


def test_lapse_alerts_recover_from_commit_failures(spark, folder, troubled_run):
    store = troubled_run(partial(LapseAlerts, spark, folder, END, until=END))
    assert_same_rows(
        store.lapses(), brute_force.lapses(TABLES["invoice_lines"], END, 180)
    )


def test_late_arriving_lines_close_split_and_retract_lapses(spark, folder):
    def jan_ts(day: int, microsecond: int = 0) -> datetime:
        return datetime(2011, 1, day, microsecond=microsecond)

    store = LapseAlerts(spark, folder, date(2011, 1, 31), lapse_days=10)
    purchases = {
        1: [jan_ts(1), jan_ts(25)],
        2: [jan_ts(10), jan_ts(25)],
        3: [jan_ts(5)],
        4: [jan_ts(11), jan_ts(21)],
    }
    store.apply(
        "first",
        create_dataframe(
            spark,
            [
                line(key, ts)
                for key, timestamps in purchases.items()
                for ts in timestamps
            ],
        ),
    )
    assert_same_rows(
        store.lapses(),
        [(1, jan_ts(1), jan_ts(25)), (2, jan_ts(10), jan_ts(25)), (3, jan_ts(5), None)],
    )

    store.apply(
        "late",
        create_dataframe(
            spark, [line(1, jan_ts(11, 1)), line(2, jan_ts(18)), line(3, jan_ts(30))]
        ),
    )
    assert_same_rows(
        store.lapses(),
        [
            (1, jan_ts(1), jan_ts(11, 1)),
            (1, jan_ts(11, 1), jan_ts(25)),
            (3, jan_ts(5), jan_ts(30)),
        ],
    )
    assert_same_rows(store.withdrawn(), [(2, jan_ts(10))])


def test_recheck_detects_new_lapses_when_as_of_date_advances(spark, folder):
    earlier_store = LapseAlerts(spark, folder, date(2011, 1, 11), lapse_days=10)
    earlier_store.apply(
        "first", create_dataframe(spark, [line(1, "2011-01-01"), line(2, "2011-01-05")])
    )
    assert earlier_store.lapses().isEmpty()
    later_store = LapseAlerts(spark, folder, date(2011, 1, 12), lapse_days=10)
    later_store.recheck()
    assert_same_rows(later_store.lapses(), [(1, datetime(2011, 1, 1), None)])


def test_await_all_stops_remaining_queries_when_one_fails(spark, tmp_path, folder):
    source = FileStreamSource(spark, tmp_path / "inbox")
    source.deliver([line(1, "2011-01-01")])
    failing_stream = source.stream.where(
        raise_error("stopped by the test").cast("boolean")
    )
    queries = [
        DailyRevenue(spark, f"{folder}/{i}").follow(stream, "1 second")
        for i, stream in enumerate([source.stream, failing_stream])
    ]
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        await_all(queries)
    assert spark.streams.active == []


def test_lapse_alerts_with_one_day_threshold(spark, folder):
    rows = generate_dirty_lines(600)
    store = LapseAlerts(spark, folder, END, lapse_days=1, until=END)
    store.apply("all", create_dataframe(spark, rows))
    assert_same_rows(store.lapses(), brute_force.lapses(rows, END, 1))


def test_export_ingest_is_idempotent_on_batch_replay(spark, tmp_path, data_dir):
    source = FileStreamSource(
        spark, tmp_path / "inbox", INPUT_SCHEMAS["export_records"]
    )
    rows = TABLES["export_records"]
    folder = tmp_path / "table"
    source.deliver(rows[:100])
    start_export_ingest(source.stream, str(folder)).awaitTermination()
    # Delete the checkpoint commit files so Spark treats the batch as incomplete and replays it.
    for commit_file in (folder / "_progress" / "commits").iterdir():
        commit_file.unlink()
    source.deliver(rows[100:])
    start_export_ingest(source.stream, str(folder)).awaitTermination()

    assert_same_rows(
        read_ingested_lines(spark, str(folder)),
        run_sql(updates_sql.STREAM_INGEST_EXPORTS, data_dir),
    )
    assert_same_rows(
        read_quarantined_records(spark, str(folder)).where("outcome = 'field_count'"),
        [(1, "shop.csv", "", "field_count"), (2, "shop.csv", '1,"open', "field_count")],
    )


def test_running_query_picks_up_new_files(spark, tmp_path, folder):
    source = FileStreamSource(spark, tmp_path / "inbox")
    store = DailyRevenue(spark, folder)
    query = store.follow(source.stream, interval="100 milliseconds")
    try:
        for line_count in (1, 2):
            source.deliver([line(1, "2011-01-01 23:59", price="2.5")])
            query.processAllAvailable()
            assert_same_rows(
                store.totals(),
                [(date(2011, 1, 1), line_count, line_count, 2.5 * line_count)],
            )
    finally:
        query.stop()
