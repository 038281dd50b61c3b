"""Point-in-time customer features.

Features are computed from the clean lines dated strictly before a cutoff:

* ``recency``: whole days since the last purchase
* ``frequency``: distinct invoice numbers
* ``monetary``: total revenue
* ``tenure``: whole days since the first purchase

The label ``target_spend`` is the revenue from the cutoff up to the end of the label period. All functions take clean
lines with ``customer_id``, ``invoice``, ``invoice_ts`` and ``revenue``; lines with a null timestamp are in no period.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from spendcast.functions.dates import (
    timestamp_ntz_literal,
    validate_date_order,
    full_days_between,
)
from spendcast.functions.lines import sold_before, sold_between
from spendcast.functions.numbers import safe_divide, total
from spendcast.schemas import LABELLED_FEATURES_SCHEMA, SNAPSHOT_SCHEMA


def aggregate_by_invoice(lines: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Aggregate by customer and invoice before ``cutoff``, with one null-invoice label-period row per customer.

    Shuffling on both customer and invoice avoids skew from very large accounts.
    """
    validate_date_order(cutoff, end)
    is_observed = col("observed")
    return (
        lines.where(sold_before(end))
        .withColumn("observed", sold_before(cutoff))
        .groupBy(
            "customer_id",
            is_observed,
            when(is_observed, col("invoice")).alias("invoice"),
        )
        .agg(
            when(is_observed, F.min("invoice_ts")).alias("first_ts"),
            when(is_observed, F.max("invoice_ts")).alias("last_ts"),
            when(is_observed, F.sum("revenue")).alias("monetary"),
            when(~is_observed, F.sum("revenue")).alias("target_spend"),
        )
        .drop("observed")
    )


def aggregate_by_customer(partial_totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per customer. Each invoice must count in only one row's ``frequency``."""
    return partial_totals.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(
            total(name).alias(name)
            for name in ("frequency", "monetary", "target_spend")
        ),
    )


def with_recency_and_tenure(totals: DataFrame, cutoff: Column) -> DataFrame:
    """Add ``recency`` and ``tenure``, derived from each customer's ``last_ts`` and ``first_ts``."""
    return totals.withColumns(
        {
            "recency": full_days_between(col("last_ts"), cutoff),
            "tenure": full_days_between(col("first_ts"), cutoff),
        }
    )


def filter_known_customers(totals: DataFrame) -> DataFrame:
    """Keep the customers with positive spend before the cutoff."""
    return totals.where(col("monetary") > 0)


def build_buyer_features(lines: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Build features and labels for all customers with a purchase before ``end``, in one scan and without a join.

    Customers whose first purchase is on or after ``cutoff`` have null recency and tenure.
    """
    invoices = aggregate_by_invoice(lines, cutoff, end)
    totals = aggregate_by_customer(
        invoices.withColumn("frequency", when(col("invoice").isNotNull(), 1))
    )
    return with_recency_and_tenure(totals, timestamp_ntz_literal(cutoff)).select(
        *LABELLED_FEATURES_SCHEMA.names
    )


def labelled_features(lines: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Build the training table: customers known at ``cutoff``, labelled with their spend until ``end`` (0 if none)."""
    return filter_known_customers(build_buyer_features(lines, cutoff, end))


def rfm_snapshot(lines: DataFrame, as_of: date) -> DataFrame:
    """Return the features of every customer known at ``as_of``."""
    return labelled_features(lines, as_of, as_of).select(*SNAPSHOT_SCHEMA.names)


def build_customer_labels(lines: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Compute only ``target_spend`` for the customers known at ``cutoff``, avoiding per-invoice aggregation."""
    null_invoice_lines = lines.withColumn("invoice", lit(None))
    return labelled_features(null_invoice_lines, cutoff, end).select(
        "customer_id", "target_spend"
    )


def with_actual_spend(
    customers: DataFrame, lines: DataFrame, start: date, end: date
) -> DataFrame:
    """Add each customer's actual spend from ``start`` until ``end`` as ``target_spend``."""
    spend = (
        lines.where(sold_between(start, end))
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("target_spend"))
    )
    return customers.join(spend, "customer_id", "left").withColumn(
        "target_spend", coalesce("target_spend", lit(0))
    )


def window_summary(lines: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Return the line count, revenue and time range for ``all`` lines and the ``observation`` and ``label`` periods."""
    period = when(sold_before(cutoff), "observation").when(sold_before(end), "label")
    period_totals = lines.groupBy(period.alias("period")).agg(
        count("*").alias("line_count"),
        F.sum("revenue").alias("revenue"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )

    def summarize_period(name: str) -> Column:
        in_period = lit(True) if name == "all" else col("period") == name
        return struct(
            lit(name).alias("period_name"),
            total("line_count", where=in_period).alias("line_count"),
            total("revenue", where=in_period).alias("revenue"),
            F.min(when(in_period, col("first_ts"))).alias("first_ts"),
            F.max(when(in_period, col("last_ts"))).alias("last_ts"),
        )

    periods = array(*map(summarize_period, ("all", "observation", "label")))
    return period_totals.agg(periods.alias("periods")).select(inline("periods"))


def retention_rate(features: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of labelled customers who bought again in the label period."""
    customer_count = count("*")
    retained_count = count_if(col("target_spend") > 0)
    return features.agg(
        customer_count.alias("customers"),
        retained_count.alias("returned"),
        safe_divide(retained_count * 100, customer_count).alias("retention_pct"),
    )
