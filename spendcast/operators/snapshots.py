"""Customer features at multiple cutoffs from a single scan of the lines.

The dates of all snapshots are used as time slice boundaries, so no slice spans any of them. Lines are pre-aggregated
to one row per customer and slice, and only those rows are replicated per snapshot.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from spendcast.errors import InvalidRequestError
from spendcast.functions.dates import (
    as_datetime,
    timestamp_ntz_literal,
    validate_date_order,
    shift_months,
)
from spendcast.functions.lines import sold_before, sold_between
from spendcast.functions.numbers import total
from spendcast.operators.features import filter_known_customers, with_recency_and_tenure


@dataclass(frozen=True)
class Snapshot:
    """A feature ``cutoff``, with a lookback period from ``lookback_start`` and a label period until ``label_end``."""

    lookback_start: date
    cutoff: date
    label_end: date

    def __post_init__(self) -> None:
        validate_date_order(*astuple(self))

    @classmethod
    def at(
        cls, cutoff: date, *, lookback_months: int = 0, label_months: int = 0
    ) -> "Snapshot":
        """Create a snapshot whose periods are whole calendar months on either side of ``cutoff``."""
        return cls(
            shift_months(cutoff, -lookback_months),
            cutoff,
            shift_months(cutoff, label_months),
        )

    def as_column(self) -> Column:
        """Return the struct literal that identifies this snapshot in the ``snapshot`` column."""
        return struct(
            *(timestamp_ntz_literal(ts).alias(name) for name, ts in vars(self).items())
        )

    def rows_of(self, snapshots_df: DataFrame) -> DataFrame:
        """Filter a :func:`feature_snapshots` result to this snapshot's rows."""
        return snapshots_df.where(col("snapshot") == self.as_column()).drop("snapshot")


def feature_snapshots(lines: DataFrame, snapshots: Iterable[Snapshot]) -> DataFrame:
    """Build one feature row per snapshot and customer known at its cutoff.

    Besides the four features, each row has ``snapshot`` (a struct of the three timestamps), ``first_ts``,
    ``last_ts``, ``previous_spend`` for the lookback period and ``target_spend`` for the label period.
    """
    distinct_bounds = sorted(
        {tuple(map(as_datetime, astuple(snapshot))) for snapshot in snapshots}
    )
    if not distinct_bounds:
        raise InvalidRequestError("at least one snapshot is needed")
    slices = _aggregate_by_time_slice(
        lines, sorted({ts for bounds in distinct_bounds for ts in bounds})
    )

    snapshot_array = array(
        *(Snapshot(*bounds).as_column() for bounds in distinct_bounds)
    )
    slice_ts = col("slice_ts")
    is_observed = slice_ts < col("snapshot.cutoff")
    in_lookback = is_observed & (slice_ts >= col("snapshot.lookback_start"))
    # Repartition by customer before exploding to avoid shuffling the exploded rows. This is safe from skew because
    # a customer has at most one row per slice.
    totals = (
        slices.repartition("customer_id")
        .select("*", posexplode(snapshot_array).alias("position", "snapshot"))
        .where(slice_ts < col("snapshot.label_end"))
        .groupBy("customer_id", "position")
        .agg(
            F.min(when(is_observed, slice_ts)).alias("first_ts"),
            F.max(when(is_observed, col("last_ts"))).alias("last_ts"),
            total("new_invoices", where=is_observed).alias("frequency"),
            total("revenue", where=is_observed).alias("monetary"),
            total("revenue", where=in_lookback).alias("previous_spend"),
            total("revenue", where=~is_observed).alias("target_spend"),
        )
        .withColumn("snapshot", get(snapshot_array, "position"))
        .drop("position")
    )
    return with_recency_and_tenure(
        filter_known_customers(totals), col("snapshot.cutoff")
    )


def spend_snapshot(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Build one snapshot without ``frequency``. Skipping the distinct invoice count leaves a single small shuffle."""
    is_observed = sold_before(snapshot.cutoff)
    totals = (
        lines.where(sold_before(snapshot.label_end))
        .groupBy("customer_id")
        .agg(
            F.min(when(is_observed, col("invoice_ts"))).alias("first_ts"),
            F.max(when(is_observed, col("invoice_ts"))).alias("last_ts"),
            total("revenue", where=is_observed).alias("monetary"),
            total(
                "revenue", where=sold_between(snapshot.lookback_start, snapshot.cutoff)
            ).alias("previous_spend"),
            total("revenue", where=~is_observed).alias("target_spend"),
        )
    )
    return with_recency_and_tenure(
        filter_known_customers(totals), timestamp_ntz_literal(snapshot.cutoff)
    )


def _time_slice_index(ts: Column, boundaries: Sequence[date]) -> Column:
    """Return the index of the first boundary after ``ts``. ``boundaries`` must be in ascending order."""
    slice_index = when(ts < timestamp_ntz_literal(boundaries[0]), 0)
    for index, boundary in enumerate(boundaries[1:], start=1):
        slice_index = slice_index.when(ts < timestamp_ntz_literal(boundary), index)
    return slice_index


def _aggregate_by_time_slice(lines: DataFrame, boundaries: Sequence[date]) -> DataFrame:
    """Compute the first and last timestamp, revenue and new invoice count per customer and time slice.

    An invoice can span slices and must count only in its first. Each line is therefore aggregated twice in one pass:
    by slice for timestamps and revenue, and by invoice to find that invoice's first timestamp.
    """
    slice_row = struct(
        lit(None).alias("invoice"),
        _time_slice_index(col("invoice_ts"), boundaries).alias("slice"),
        col("revenue"),
    )
    invoice_row = struct(
        col("invoice"), lit(None).alias("slice"), lit(None).alias("revenue")
    )
    partial_totals = (
        lines.where(sold_before(boundaries[-1]))
        .select("customer_id", "invoice_ts", inline(array(slice_row, invoice_row)))
        .groupBy("customer_id", "invoice", "slice")
        .agg(
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return partial_totals.groupBy(
        "customer_id",
        _time_slice_index(col("first_ts"), boundaries).alias("first_slice"),
    ).agg(
        F.min("first_ts").alias("slice_ts"),
        F.max(when(col("slice").isNotNull(), col("last_ts"))).alias("last_ts"),
        count("invoice").alias("new_invoices"),
        F.sum("revenue").alias("revenue"),
    )
