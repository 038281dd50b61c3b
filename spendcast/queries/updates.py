"""Queries that incrementally update tables from late-arriving batches or streams and return their final state."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators.segments import decile_segments
from spendcast.plans.incremental import (
    LEDGER_BATCH,
    FeatureStore,
    LineStore,
    ScoreStore,
    iter_upload_batches,
    iter_delivery_batches,
)
from spendcast.queries.inputs import CUTOFF, LABEL_END, ledger, predictions
from spendcast.runtime import scratch_folder
from spendcast.schemas import FEATURE_COLUMNS
from spendcast.sources.batches import BatchStore
from spendcast.sources.tables import read_table, stream_table
from spendcast.streaming.exports import read_ingested_lines, start_export_ingest
from spendcast.streaming.features import LiveFeatures
from spendcast.streaming.lapses import LapseAlerts
from spendcast.streaming.revenue import DailyRevenue, SegmentActuals
from spendcast.streaming.sinks import stream_into

UPLOAD_BATCHES = 3


def merge_late_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving batches into the feature store and return each customer's features and change status."""
    store = FeatureStore(
        spark, scratch_folder(spark, "feature-store"), CUTOFF, LABEL_END
    )
    _apply_ledger_and_deliveries(spark, data_dir, store)
    return store.changes_since(LEDGER_BATCH)


def append_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late-arriving batches to the stored clean lines and return monthly totals."""
    store = LineStore(spark, scratch_folder(spark, "line-store"))
    _apply_ledger_and_deliveries(spark, data_dir, store)
    return store.monthly_totals()


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all score uploads in arrival order and return the latest prediction per customer key."""
    store = ScoreStore(spark, scratch_folder(spark, "score-store"))
    for batch_name, uploads in iter_upload_batches(
        read_table(spark, data_dir, "score_uploads"), UPLOAD_BATCHES
    ):
        store.apply(batch_name, uploads)
    return store.scores()


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web shop's CSV records as a stream and return the stored clean lines."""
    scratch_dir = scratch_folder(spark, "export-stream")
    start_export_ingest(
        stream_table(spark, data_dir, "export_records"), scratch_dir
    ).awaitTermination()
    return read_ingested_lines(spark, scratch_dir)


def stream_rfm_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's features as of 2011-12-01 incrementally from the invoice line stream."""
    store = LiveFeatures(
        spark, scratch_folder(spark, "feature-stream"), LABEL_END, LABEL_END
    )
    store.follow(stream_table(spark, data_dir, "invoice_lines")).awaitTermination()
    return store.features().select(
        "customer_id", "first_ts", "last_ts", *FEATURE_COLUMNS
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily line counts and clean revenue incrementally from the invoice line stream."""
    store = DailyRevenue(spark, scratch_folder(spark, "daily-revenue"))
    store.follow(stream_table(spark, data_dir, "invoice_lines")).awaitTermination()
    return store.totals()


def stream_segment_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly actual revenue from the invoice line stream against each decile segment's forecast."""
    segmented = decile_segments(predictions(spark, data_dir))
    store = SegmentActuals(
        spark, scratch_folder(spark, "segment-actuals"), segmented, CUTOFF, LABEL_END
    )
    stream_into(
        store, stream_table(spark, data_dir, "invoice_lines")
    ).awaitTermination()
    return store.progress()


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customer inactivity periods longer than 180 days, up to 2011-12-01, from the invoice line stream."""
    store = LapseAlerts(
        spark, scratch_folder(spark, "lapses"), LABEL_END, until=LABEL_END
    )
    stream_into(
        store, stream_table(spark, data_dir, "invoice_lines")
    ).awaitTermination()
    return store.lapses()


def _apply_ledger_and_deliveries(
    spark: SparkSession, data_dir: str, store: BatchStore
) -> None:
    store.apply(LEDGER_BATCH, ledger(spark, data_dir))
    for batch_name, lines in iter_delivery_batches(
        read_table(spark, data_dir, "late_lines")
    ):
        store.apply(batch_name, lines)
