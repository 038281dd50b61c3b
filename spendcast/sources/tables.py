"""Batch and streaming I/O for Parquet tables, always with an explicit schema."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from pyspark.sql.types import StructType

from spendcast.schemas import INPUT_SCHEMAS
from spendcast.sources.folders import Folder, require_replaceable

STREAM_BATCH_BYTES = 64 << 30

# A partitioned write skips the shuffle only if files per task and average rows per file are within these limits.
MAX_OPEN_FILES = 48
MIN_ROWS_PER_FILE = 10_000

_CONCURRENT_WRITER_SETTINGS = {
    # A task sorts its rows by partition if concurrent writers are disabled, or once it has opened this many files.
    "spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES + 1,
    # Each open file buffers a row group, pages and dictionaries on the heap, and these cannot spill to disk.
    "parquet.block.size": 2 << 20,
    "parquet.page.size": 64 << 10,
    "parquet.dictionary.page.size": 256 << 10,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path`` with its columns, including partition columns, in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return it read back from storage."""
    require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    *,
    try_in_place: bool = False,
    no_dictionary: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` with :func:`write_parquet`, partitioned by ``partition_col``, while avoiding small files.

    Without a shuffle, each task writes a file to every partition it has rows for, however few. Rebalancing
    co-locates each partition's rows and, unlike ``repartition``, splits a large partition across multiple tasks.

    With ``try_in_place``, an initial pass counts those files and skips the shuffle and sort if there are few enough.
    Dictionary encoding is then disabled for the ``no_dictionary`` columns; use it for high-cardinality columns.
    """
    if try_in_place and _can_write_without_shuffle(df, partition_col):
        settings = _CONCURRENT_WRITER_SETTINGS | {
            f"parquet.enable.dictionary#{name}": False for name in no_dictionary
        }
        write_parquet(_with_settings(df, settings), path, partition_col)
        return read_parquet(df.sparkSession, path, df.schema)
    return write_parquet(df.hint("rebalance", partition_col), path, partition_col)


def write_bucketed(df: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write ``df`` like :func:`write_parquet`, but bucketed and sorted by all columns, with one file per bucket."""
    spark, columns = df.sparkSession, df.columns
    require_replaceable(spark, path)
    writer = (
        df.repartition(buckets, *columns)
        .write.bucketBy(buckets, *columns)
        .sortBy(*columns)
    )
    with _temporary_table(spark) as name:
        writer.saveAsTable(name, "parquet", "overwrite", path=Folder(spark, path).uri)
    return read_parquet(spark, path, df.schema)


def read_bucketed(
    spark: SparkSession, pattern: str, schema: StructType, buckets: int
) -> DataFrame:
    """Read the :func:`write_bucketed` outputs matching ``pattern`` as one bucketed table, so joins do not shuffle it."""
    with _temporary_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(schema.names)}) INTO {buckets} BUCKETS LOCATION {{location}}",
            location=Folder(spark, pattern).uri,
        )
        return spark.table(name)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Stream existing and new files at ``path``, processing any backlog in micro-batches of ``batch_bytes``."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def get_input_bytes(df: DataFrame) -> int | None:
    """Return the total input size of ``df`` from its file listing, or None unless it reads only from files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    if len(df._jdf.inputFiles()) and all(
        source.nodeName() == "LogicalRelation" for source in sources
    ):
        return sum(source.relation().sizeInBytes() for source in sources)
    return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the same input table as :func:`read_table`, as a streaming DataFrame."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


def _can_write_without_shuffle(df: DataFrame, partition_col: str) -> bool:
    """Return whether one file per task and partition value satisfies ``MAX_OPEN_FILES`` and ``MIN_ROWS_PER_FILE``."""
    file_stats = (
        df.select(spark_partition_id().alias("task"), partition_col)
        .groupBy("task", partition_col)
        .count()
    )
    task_stats = file_stats.groupBy("task").agg(
        count("*").alias("files"), F.sum("count").alias("rows")
    )
    within_limits = (F.max("files") <= MAX_OPEN_FILES) & (
        F.sum("rows") >= F.sum("files") * MIN_ROWS_PER_FILE
    )
    return bool(task_stats.agg(within_limits).first()[0])


def _with_settings(df: DataFrame, settings: Mapping[str, int | bool]) -> DataFrame:
    """Return ``df`` bound to a cloned session with ``settings`` applied, so that concurrent jobs are unaffected."""
    spark = df.sparkSession
    name = f"spendcast_{uuid.uuid4().hex}"
    df.createTempView(name)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        for key, value in settings.items():
            cloned_session.conf.set(key, value)
        return cloned_session.table(name)
    finally:
        spark.catalog.dropTempView(name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark keeps bucketing metadata only in the catalog. The table is external, so dropping it preserves its files.
    """
    name = f"spendcast_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
