"""Incremental Parquet tables with exactly-once batch commits.

Plain appends are not idempotent: a job that fails after its write duplicates the data on retry. Each batch is therefore
written to its own directories and becomes visible only once its commit marker exists::

    <folder>/<table>/batch=<number>/...
    <folder>/_applied/<number>-<name>
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from spendcast.runtime import log
from spendcast.schemas import LONG, make_schema
from spendcast.sources.folders import Folder
from spendcast.sources.tables import (
    read_bucketed,
    write_bucketed,
    write_parquet,
    write_partitioned,
)

# Batches between full snapshots of keyed and bucketed tables. Bounds the number of directories that a read scans.
FULL_COPY_EVERY = 16


@dataclass(frozen=True)
class Table:
    """A table in a :class:`BatchStore`. Batches are upserted if it has a ``key`` and appended otherwise.

    A table without a key can set ``buckets`` so that lookups never shuffle the stored data.
    A partitioned table lists its high-cardinality columns in ``no_dictionary`` to reduce memory use during writes.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    buckets: int = 0
    no_dictionary: tuple[str, ...] = ()

    def last_full_copy(self, batch_id: int) -> int:
        """Return the latest batch at or before ``batch_id`` that is stored as a full snapshot."""
        return (
            batch_id // FULL_COPY_EVERY * FULL_COPY_EVERY
            if self.key or self.buckets
            else 0
        )


# Writes a batch's rows to one table and returns them, read back from storage.
TableWriter = Callable[[Table, DataFrame], DataFrame]


class BatchStore(ABC):
    """A group of tables that are updated atomically. Subclasses define how a batch updates them.

    Only one writer is supported at a time. An instance sees the batches committed before it was opened, plus its own.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder
        self._log = Folder(spark, f"{folder}/_applied")
        self._applied = [marker.partition("-")[2] for marker in self._log.markers()]

    @property
    def applied(self) -> tuple[str, ...]:
        """The names of the committed batches, oldest first."""
        return tuple(self._applied)

    def apply(self, name: str, df: DataFrame) -> bool:
        """Apply ``df`` as batch ``name`` and return True, or return False if that batch is already committed.

        A failed batch is invisible to readers, and a retry starts from scratch.
        """
        return self._once(name, lambda write: self._take_in(df, write))

    def read(
        self,
        table: Table,
        *,
        matching: DataFrame | None = None,
        through: str | None = None,
    ) -> DataFrame:
        """Read the current state of the table, or its state as of the batch named ``through`` (inclusive).

        ``matching`` filters the table with a left semi join on all of its columns, which must be key columns if the
        table is keyed. If ``matching`` is small, the stored rows are scanned but not shuffled.
        """
        num_batches = (
            len(self._applied) if through is None else self._applied.index(through) + 1
        )
        start_batch = table.last_full_copy(max(num_batches - 1, 0))
        df = self._scan(table, range(start_batch, num_batches))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if table.key and num_batches - start_batch > 1:
            latest_first = Window.partitionBy(*table.key).orderBy(desc("batch"))
            df = df.withColumn("batch", row_number().over(latest_first)).where(
                col("batch") == 1
            )
        return df.select(*table.schema.names)

    @abstractmethod
    def _take_in(self, df: DataFrame, write: TableWriter) -> None:
        """Call ``write`` once per table with the rows that this batch inserts or updates."""

    def _once(self, name: str, write_batch: Callable[[TableWriter], None]) -> bool:
        if name in self._applied:
            log.info("Batch %s was already applied to %s", name, self.folder)
            return False
        batch_id = len(self._applied)
        write_batch(lambda table, df: self._write(table, df, batch_id))
        self._log.mark(f"{batch_id:012d}-{name}")
        self._applied.append(name)
        log.info("Batch %s applied to %s", name, self.folder)
        return True

    def _hold(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` as Parquet for reuse within a batch, which also gives the planner size statistics for joins."""
        return write_parquet(df, f"{self.folder}/incoming")

    def _write(self, table: Table, df: DataFrame, batch_id: int) -> DataFrame:
        df = df.to(table.schema)
        path = f"{self.folder}/{table.name}/batch={batch_id}"

        def write_output(output_df: DataFrame) -> DataFrame:
            if table.buckets:
                return write_bucketed(output_df, path, table.buckets)
            if table.partition_by:
                return write_partitioned(
                    output_df,
                    path,
                    table.partition_by,
                    try_in_place=True,
                    no_dictionary=table.no_dictionary,
                )
            return write_parquet(output_df, path)

        if not 0 < batch_id == table.last_full_copy(batch_id):
            return write_output(df)
        delta = write_parquet(df, f"{self.folder}/incoming-{table.name}")
        existing = self.read(table)
        write_output(
            delta.unionByName(
                existing.join(delta, list(table.key), "left_anti")
                if table.key
                else existing
            )
        )
        return delta

    def _scan(self, table: Table, batch_ids: range) -> DataFrame:
        schema = make_schema(table.schema, batch=LONG)
        if not batch_ids:
            empty_df = self._spark.range(0).where(lit(False))
            return empty_df.select(
                *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
            )
        base_path = f"{self.folder}/{table.name}"
        if table.buckets:
            pattern = f"{base_path}/batch={{{','.join(map(str, batch_ids))}}}"
            return read_bucketed(self._spark, pattern, table.schema, table.buckets)
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/batch={batch_id}" for batch_id in batch_ids)
        )
