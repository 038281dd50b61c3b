"""Adapters that convert order tables and event logs to the flat purchase schema used by the feature operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendcast.functions.numbers import is_finite

RETURNED_FLAG = "R"


def purchases_from_orders(
    lineitem: DataFrame, orders: DataFrame, part: DataFrame
) -> DataFrame:
    """Build one purchase per order from normalised order tables, valued at list price and excluding returned items.

    Adaptive query execution handles a skewed part key in the first join. Items are aggregated per order before the
    second join, so its join key is unique on both sides.
    """
    valid_items = lineitem.where(
        ~col("l_returnflag").eqNullSafe(RETURNED_FLAG) & _is_positive("l_quantity")
    )
    prices = part.where(_is_positive("p_retailprice"))
    order_totals = (
        valid_items.join(prices, col("l_partkey") == col("p_partkey"))
        .groupBy(col("l_orderkey").alias("invoice"))
        .agg(F.sum(col("l_quantity") * col("p_retailprice")).alias("revenue"))
    )
    customer_orders = orders.where(col("o_custkey").isNotNull()).select(
        col("o_orderkey").alias("invoice"),
        col("o_custkey").alias("customer_id"),
        col("o_orderdate").alias("invoice_ts"),
    )
    return customer_orders.join(order_totals, "invoice")


def purchases_from_events(events: DataFrame) -> DataFrame:
    """Extract purchases from an event log. Duplicate events each add to ``monetary`` but count once in ``frequency``."""
    is_purchase = (
        (col("event_type") == "purchase")
        & col("user_id").isNotNull()
        & _is_positive("value")
    )
    return events.where(is_purchase).select(
        col("event_id").alias("invoice"),
        col("user_id").alias("customer_id"),
        col("ts").alias("invoice_ts"),
        col("value").alias("revenue"),
    )


def _is_positive(col_name: str) -> Column:
    return is_finite(col(col_name)) & (col(col_name) > 0)
