"""Distributed exact ranks, running totals and percentiles.

A window without a partition key, like Spark's exact ``percentile``, sends every row to one task. Here the rows are
range-partitioned and sorted instead. Only one summary row per partition is collected, and each row's global rank is
derived from its index within its partition plus the row count of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from spendcast.functions.numbers import array_literal
from spendcast.runtime import materialize

SortKeys = Sequence[Column | str]

_PARTITION_ID = "_block"
_ROW_INDEX = "_place"
# monotonically_increasing_id numbers the rows of a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class Ranking:
    """Rows with a consecutive ``rank`` from 1 to ``count``, and the grand total of each accumulated column."""

    rows: DataFrame
    count: int
    totals: Mapping[str, float]


def rank_rows(
    frame: DataFrame, order: SortKeys, running: Sequence[str] = ()
) -> Ranking:
    """Rank all rows by ``order``, and add each ``running`` column's sum over preceding rows as ``<name>_before``.

    ``order`` must end in a unique key. This breaks ties deterministically and spreads skewed values over multiple
    partitions. The sorted rows are checkpointed because range boundaries are sampled and would change on
    recomputation. ``running`` columns must be bigint or double.
    """
    sorted_df = materialize(
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _PARTITION_ID: spark_partition_id(),
                _ROW_INDEX: monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
            }
        )
    )
    summary = sorted_df.groupBy(_PARTITION_ID).agg(
        F.count("*").alias(_ROW_INDEX), *(F.sum(name).alias(name) for name in running)
    )
    partition_stats = {row[_PARTITION_ID]: row for row in summary.collect()}
    dtypes = dict(summary.dtypes)

    def get_offset_and_total(name: str) -> tuple[Column, float]:
        partition_ids = range(max(partition_stats, default=0) + 1)
        sums = [
            (partition_stats[pid][name] or 0) if pid in partition_stats else 0
            for pid in partition_ids
        ]
        offsets = list(accumulate(sums, initial=0))
        return (
            get(array_literal(offsets, dtypes[name]), col(_PARTITION_ID)),
            offsets[-1],
        )

    row_offset, count = get_offset_and_total(_ROW_INDEX)
    columns = {"rank": row_offset + col(_ROW_INDEX) + 1}
    totals = {}
    preceding_window = (
        Window.partitionBy(_PARTITION_ID)
        .orderBy(_ROW_INDEX)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for name in running:
        offset, totals[name] = get_offset_and_total(name)
        columns[f"{name}_before"] = offset + coalesce(
            F.sum(name).over(preceding_window), lit(0)
        )
    return Ranking(
        sorted_df.withColumns(columns).drop(_PARTITION_ID, _ROW_INDEX), count, totals
    )


def exact_percentiles(
    ranking: Ranking, value_col: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute linearly interpolated percentiles of ``value_col``, as ``p<percent>`` columns with one row per group.

    ``ranking`` must be ordered by ``by`` and then by ascending ``value_col``. Each percentile is interpolated between
    its two nearest ranks. Those ranks are broadcast, two per percentile and group, so the grouping keys must have
    low cardinality, such as feature names or calendar days; the size of a group does not matter.
    """
    rank_ranges = ranking.rows.groupBy(*by).agg(
        F.min("rank").alias("first"), (F.count("*") - 1).alias("steps")
    )

    def build_rank_bound(percent: int, is_upper: bool) -> Column:
        scaled_offset = col("steps") * percent
        rank_offset = call_function(
            "div", scaled_offset + (99 if is_upper else 0), lit(100)
        )
        return struct(
            lit(percent).alias("percent"),
            (col("first") + rank_offset).alias("rank"),
            (scaled_offset % 100 / 100).alias("weight"),
        )

    def interpolate(percent: int) -> Column:
        is_match = col("percent") == percent
        lower = F.min(when(is_match, col(value_col)))
        upper = F.max(when(is_match, col(value_col)))
        return (lower + (upper - lower) * F.max(when(is_match, col("weight")))).alias(
            f"p{percent}"
        )

    rank_bounds = rank_ranges.select(
        *by,
        inline(
            array(
                *(
                    build_rank_bound(p, is_upper)
                    for p in percents
                    for is_upper in (False, True)
                )
            )
        ),
    )
    bound_values = ranking.rows.select("rank", value_col).join(
        broadcast(rank_bounds), "rank"
    )
    return bound_values.groupBy(*by).agg(*map(interpolate, percents))


def unpartitioned_window(*order: Column | str) -> WindowSpec:
    """Return a window with no partition key. Use only on bounded tables, such as deciles, days or top-N results."""
    return Window.orderBy(*order)


def get_top_n(frame: DataFrame, order: SortKeys, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1 in ``top_rank``. Each task emits at most ``n`` rows."""
    top_rows = frame.orderBy(*order).limit(n)
    return top_rows.select(
        row_number().over(unpartitioned_window(*order)).alias("top_rank"), "*"
    )


def random_sort_keys(seed: int, key_col: str = "customer_id") -> SortKeys:
    """Return pseudorandom sort keys that depend only on the seed and key values, not on row order or partitioning."""
    return [xxhash64(lit(seed), key_col), key_col]
