"""Write streams to a store with exactly-once semantics across failures and restarts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendcast.sources.batches import BatchStore

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context, unless the session overrides it."""
    missing_settings = {
        name: value
        for name, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


def stream_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every ``interval`` or, if none is given, processes available data and stops.

    The checkpoint is stored inside ``folder`` so that it always stays with the corresponding output.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/_progress")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def stream_into(
    store: BatchStore, stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch to ``store``. On restart, Spark replays an uncommitted batch with the same batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.apply(f"stream-{batch_id}", batch_df):
            # Stateful operators commit state as their output is consumed, so a skipped batch must still be evaluated.
            batch_df.write.format("noop").mode("append").save()

    return (
        stream_writer(stream, store.folder, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    try:
        while queries:
            queries = [
                stream for stream in queries if not stream.awaitTermination(timeout=1)
            ]
    finally:
        for stream in queries:
            stream.stop()
