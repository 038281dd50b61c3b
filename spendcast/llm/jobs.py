"""Spark helpers for the corpus operators: running code on executors, checkpointing and size-checked broadcasts."""

import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.llm.arrays import SLICE_BYTES, slice_batches
from spendcast.runtime import materialize
from spendcast.sources.folders import Folder

BROADCAST_BYTES = 32 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark closes a batch after the row that exceeds this limit, so leave headroom for it to usually fit in one slice.
_BATCH_BYTES = SLICE_BYTES - (64 << 10)
_MIN_BUCKET_SIZE_DIVISOR = 64

Columns = list
"""The columns of a result batch in schema order, as Arrow arrays, NumPy arrays or lists."""


def map_batches(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` with ``mapInArrow``, converting the column lists it yields to record batches."""
    arrow_schema = _prepare_arrow_execution(frame.sparkSession, schema)
    return frame.mapInArrow(
        lambda batches: (
            _columns_to_batch(columns, arrow_schema) for columns in work(batches)
        ),
        schema,
    )


def map_groups(
    frame: DataFrame, key: str, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``work`` to each group as a single batch. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_execution(frame.sparkSession, schema)
    return frame.groupBy(key).applyInArrow(
        lambda group: pa.table(
            _columns_to_batch(work(_table_to_batch(group)), arrow_schema)
        ),
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``work`` to each pair of groups, as in :func:`map_groups`."""
    arrow_schema = _prepare_arrow_execution(left.sparkSession, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(
            _columns_to_batch(
                work(_table_to_batch(left_group), _table_to_batch(right_group)),
                arrow_schema,
            )
        )

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def apply_struct_udf(
    spark: SparkSession,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> Column:
    """Apply ``work`` to ``inputs`` as an Arrow UDF returning a struct, slicing batches by the first input's size."""
    arrow_schema = _prepare_arrow_execution(spark, schema)
    slice_column = next(iter(inputs))

    def compute(rows: pa.Array) -> pa.Array:
        results = [
            _columns_to_batch(work(batch), arrow_schema)
            for batch in slice_batches(
                [pa.RecordBatch.from_struct_array(rows)], slice_column
            )
        ]
        return pa.concat_batches(results).to_struct_array()

    return arrow_udf(compute, schema)(
        struct(*(column.alias(name) for name, column in inputs.items()))
    )


def checkpoint_and_cleanup(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder and delete its upstream shuffle files to free disk space."""
    checkpointed = materialize(frame)
    frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed


def with_join_hint(checkpointed: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Hint a broadcast join if the DataFrame is small enough, otherwise a sort-merge join.

    Expects a checkpointed DataFrame of fixed-size rows, used as the right side of the join. In a sort-merge join,
    adaptive query execution splits skewed partitions. The hint does not affect the result.
    """
    return checkpointed.hint(
        "broadcast" if fits_broadcast(checkpointed, row_bytes) else "merge"
    )


def fits_broadcast(checkpointed: DataFrame, row_bytes: int) -> bool:
    return checkpointed.count() * row_bytes <= BROADCAST_BYTES


def resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI that tasks use to open ``folder`` through Arrow's filesystem API."""
    return quote(Folder(spark, folder).uri.replace("s3a://", "s3://", 1), safe=":/@")


def choose_bucket_count(
    spark: SparkSession, total: int, per_share: int, per_partition: int = 1
) -> int:
    """Return the number of buckets needed for ``total`` items with at most ``per_share`` in each.

    The count is raised to keep all shuffle tasks busy, as long as each bucket stays large enough to justify a message
    from every sender.
    """
    target_parallelism = per_partition * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        math.ceil(total / per_share),
        min(target_parallelism, total * _MIN_BUCKET_SIZE_DIVISOR // per_share + 1),
    )


def _table_to_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )


def _columns_to_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=arrow_schema)


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    """Set a default Arrow batch size, ship the library to the executors and return ``schema`` as an Arrow schema.

    The default is small because several copies of each batch are held off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    ship_library(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def ship_library(context: SparkContext) -> None:
    """Zip the library and distribute it to the executors, so it does not need to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-tasks.zip"
    )
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    context.addPyFile(str(archive_path))
