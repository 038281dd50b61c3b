"""Column expressions that classify invoice lines and derive their dates and amounts."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from spendcast.functions.dates import timestamp_ntz_literal, truncate_to_month
from spendcast.schemas import DAY, PRICE

CANCELLATION_PREFIX = "C"
KEPT = "kept"


def is_cancellation(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Check whether the invoice number starts with ``prefix`` (case-sensitive); null if the invoice is null."""
    return col("invoice").startswith(prefix)


def is_sale(cancel_prefix: str = CANCELLATION_PREFIX) -> Column:
    """Match non-cancelled lines with positive quantity and price. The customer id and invoice number may be null."""
    not_cancelled = col("invoice").isNull() | ~is_cancellation(cancel_prefix)
    return not_cancelled & (col("quantity") > 0) & (col("price") > 0)


def is_clean(cancel_prefix: str = CANCELLATION_PREFIX) -> Column:
    """Match sales with a non-null customer id."""
    return col("customer_id").isNotNull() & is_sale(cancel_prefix)


def line_outcome(cancel_prefix: str = CANCELLATION_PREFIX) -> Column:
    """Return ``kept`` for a clean line, otherwise the first matching rejection reason."""
    return (
        when(is_clean(cancel_prefix), KEPT)
        .when(col("customer_id").isNull(), "guest")
        .when(is_cancellation(cancel_prefix), "cancelled")
        .when(col("quantity").isNull() | (col("quantity") <= 0), "bad_quantity")
        .otherwise("bad_price")
    )


def line_amount() -> Column:
    """Return quantity times price as an exact signed decimal. A 19-digit quantity gives the product the money type."""
    return col("quantity").cast("decimal(19,0)") * col("price").cast(PRICE)


def sold_before(end: date) -> Column:
    """Match lines dated strictly before ``end``."""
    return col("invoice_ts") < timestamp_ntz_literal(end)


def sold_between(start: date, end: date) -> Column:
    """Match lines dated from ``start`` (inclusive) to ``end`` (exclusive)."""
    return (col("invoice_ts") >= timestamp_ntz_literal(start)) & sold_before(end)


def invoice_day() -> Column:
    """Return the invoice date; null if ``invoice_ts`` is null."""
    return col("invoice_ts").cast(DAY).alias("invoice_day")


def invoice_month() -> Column:
    """Return the first day of the invoice month; null if ``invoice_ts`` is null."""
    return truncate_to_month(col("invoice_ts")).alias("invoice_month")
