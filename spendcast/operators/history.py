"""Time series over the ledger: lookback revenue, forecast feasibility, coverage and active customers.

Lines are first aggregated by day or month, so the input to window functions is bounded by the date range, not by
the size of the ledger.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lag,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from spendcast.functions.dates import calendar_months_between
from spendcast.functions.lines import (
    invoice_day,
    invoice_month,
    is_sale,
    line_amount,
    sold_before,
)
from spendcast.functions.numbers import safe_divide
from spendcast.operators.ranking import unpartitioned_window
from spendcast.operators.reports import LOOKBACK_MONTHS
from spendcast.runtime import materialize

# Sketches keep 2**14 hashes: exact below that many values, and a standard error of 0.8% above.
SKETCH_LG_NOM_ENTRIES = 14


def cumulative_daily_totals(lines: DataFrame) -> DataFrame:
    """Return cumulative totals for every ``day`` from the first sale to the last.

    ``lines_before`` and ``revenue_before`` exclude the day itself, so the totals of any period are the difference
    between two rows. ``lines`` is the line count for that day. The result is checkpointed.
    """
    daily_totals = (
        lines.where(col("invoice_ts").isNotNull())
        .groupBy(invoice_day())
        .agg(count("*").alias("lines"), F.sum("revenue").alias("revenue"))
    )
    day_window = unpartitioned_window("invoice_day")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    # Fill date gaps: days without sales have the same cumulative totals as the next trading day.
    gap_start = coalesce(
        date_add(lag("invoice_day").over(day_window), 1), "invoice_day"
    )
    running_totals = daily_totals.select(
        "*",
        sequence(gap_start, col("invoice_day")).alias("days"),
        coalesce(F.sum("lines").over(preceding_window), lit(0)).alias("lines_before"),
        coalesce(F.sum("revenue").over(preceding_window), lit(0)).alias(
            "revenue_before"
        ),
    )
    daily_line_count = (
        when(col("day") == col("invoice_day"), col("lines")).otherwise(0).alias("lines")
    )
    days = running_totals.withColumn("day", explode("days"))
    return materialize(
        days.select("day", daily_line_count, "lines_before", "revenue_before")
    )


def lookback_by_day(lines: DataFrame, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Return the revenue and line count of the preceding calendar ``months`` for every possible forecast date."""
    history = cumulative_daily_totals(lines).drop("lines")
    start_totals = history.toDF("lookback_start", "lines_at_start", "revenue_at_start")
    periods = history.withColumn("lookback_start", add_months("day", -months))
    return periods.join(start_totals, "lookback_start", "left").select(
        col("day").alias("as_of"),
        "lookback_start",
        (col("revenue_before") - coalesce("revenue_at_start", lit(0))).alias(
            "lookback_revenue"
        ),
        (col("lines_before") - coalesce("lines_at_start", lit(0))).alias("line_count"),
    )


def forecast_coverage(raw_lines: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Return monthly revenue from ``cutoff`` until ``end`` by buyer type: ``known``, ``new`` or ``guest``.

    A forecast made at the cutoff covers only the revenue from known customers.
    """
    month = col("invoice_month")
    # A buyer's pre-cutoff sales are aggregated into one row with a null month, and all guests count as one buyer.
    buyer_months = (
        raw_lines.where(is_sale() & sold_before(end))
        .groupBy(
            "customer_id",
            when(~sold_before(cutoff), invoice_month()).alias("invoice_month"),
        )
        .agg(F.sum(when(~sold_before(cutoff), line_amount())).alias("revenue"))
    )
    has_history = bool_or(month.isNull()).over(Window.partitionBy("customer_id"))
    buyer_kind = (
        when(col("customer_id").isNull(), "guest")
        .when(has_history, "known")
        .otherwise("new")
    )
    totals = (
        buyer_months.withColumn("buyer_kind", buyer_kind)
        .where(month.isNotNull())
        .groupBy(month, "buyer_kind")
        .agg(count("customer_id").alias("customers"), F.sum("revenue").alias("revenue"))
    )
    return totals.withColumn(
        "revenue_share",
        safe_divide(col("revenue"), F.sum("revenue").over(Window.partitionBy(month))),
    )


def approx_active_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct invoices and customers per month, plus rolling three-month and cumulative customer counts.

    Only one sketch per month and task is shuffled. Theta sketches depend only on the set of values, so duplicates
    and row order do not affect the estimates.
    """

    def build_sketch(name: str) -> Column:
        return theta_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), SKETCH_LG_NOM_ENTRIES
        )

    monthly_sketches = (
        lines.where(col("invoice_ts").isNotNull())
        .groupBy(invoice_month())
        .agg(
            count("*").alias("line_count"),
            build_sketch("invoice").alias("orders"),
            build_sketch("customer_id").alias("buyers"),
        )
    )
    month_window = unpartitioned_window(
        calendar_months_between(lit(date(1970, 1, 1)), col("invoice_month"))
    )
    merged_sketch = theta_union_agg("buyers", SKETCH_LG_NOM_ENTRIES)
    return monthly_sketches.select(
        "invoice_month",
        "line_count",
        theta_sketch_estimate("orders").alias("invoices"),
        theta_sketch_estimate("buyers").alias("customers"),
        theta_sketch_estimate(
            merged_sketch.over(month_window.rangeBetween(-2, 0))
        ).alias("customers_3m"),
        theta_sketch_estimate(merged_sketch.over(month_window)).alias(
            "customers_to_date"
        ),
    )
