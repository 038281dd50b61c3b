"""Cleaning of raw invoice lines, with data quality reports on the rejected rows."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    count_if,
    floor,
    lit,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructField

from spendcast.functions.lines import (
    CANCELLATION_PREFIX,
    KEPT,
    invoice_month,
    is_cancellation,
    is_clean,
    line_amount,
    line_outcome,
    sold_before,
)
from spendcast.functions.numbers import total
from spendcast.operators.frames import union_by_name
from spendcast.schemas import DAY, LONG, RAW_LINES_SCHEMA

# Holds any 64-bit integer, with enough scale to detect a fractional part.
_EXACT_DECIMAL_TYPE = "decimal(38,18)"

# A basket is all lines with the same customer and timestamp, so duplicate lines always share a basket.
_BASKET_KEY = ("customer_id", "invoice_ts")
# Target lines per sort task, and the size above which a basket is treated as skewed. Neither affects results.
LINES_PER_TASK = 500_000
MAX_BASKET_LINES = 10_000
_BASKET_SKETCH_SIZE = 1_000
# Spark streams shuffle output to disk up to this many partitions; above it, map tasks buffer the output in memory.
_STREAMED_PARTITIONS = 200


def conform_lines(
    df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform a transaction table to the raw line schema; ``column_mapping`` maps source names to schema names.

    Values invalid for their type, such as NaN or a fractional quantity, become null. Missing columns are added as
    nulls, and extra columns pass through.
    """
    df = df.withColumnsRenamed(dict(column_mapping or {}))
    existing_cols = set(df.columns)

    def cast_field(field: StructField) -> Column:
        value = col(field.name) if field.name in existing_cols else lit(None)
        if isinstance(field.dataType, IntegralType):
            decimal_value = value.try_cast(_EXACT_DECIMAL_TYPE)
            value = when(decimal_value == floor(decimal_value), decimal_value)
        return value.try_cast(field.dataType)

    return df.withColumns({field.name: cast_field(field) for field in RAW_LINES_SCHEMA})


def clean_lines(
    *raw_dfs: DataFrame, cancel_prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Filter to valid sales to known customers and add ``revenue``. Requires no shuffle and supports streaming.

    Lines are not deduplicated, and cancellations are dropped without offsetting the original sale.
    """
    return (
        union_by_name(*raw_dfs)
        .where(is_clean(cancel_prefix))
        .withColumn("revenue", line_amount())
    )


def rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return the lines rejected by cleaning, with the rejection reason in ``outcome``."""
    return raw_df.withColumn("outcome", line_outcome()).where(col("outcome") != KEPT)


def cleaning_summary(raw_df: DataFrame) -> DataFrame:
    """Return one row with the raw line count and the clean data's line count, customers, revenue and date range."""
    is_valid = is_clean()
    clean_ts = when(is_valid, col("invoice_ts"))
    return raw_df.agg(
        F.count("*").alias("raw_rows"),
        count_if(is_valid).alias("clean_rows"),
        count_distinct(when(is_valid, col("customer_id"))).alias("customers"),
        total(line_amount(), where=is_valid).alias("revenue"),
        F.min(clean_ts).cast(DAY).alias("first_day"),
        F.max(clean_ts).cast(DAY).alias("last_day"),
    )


def outcomes_by_month(raw_df: DataFrame) -> DataFrame:
    """Aggregate line counts and signed amounts by month and cleaning outcome, counting each raw line exactly once."""
    return raw_df.groupBy(invoice_month(), line_outcome().alias("outcome")).agg(
        F.count("*").alias("line_count"), total(line_amount()).alias("amount")
    )


def monetary_overstatement(raw_df: DataFrame, cutoff: date) -> DataFrame:
    """Find customers whose revenue before ``cutoff`` is overstated by duplicates or cancellations that were not offset.

    Eagerly scans two columns to size the tasks and detect skewed baskets, such as those with many duplicate lines.
    """
    is_refund = is_cancellation() & (col("price") > 0)
    observed_df = raw_df.where(col("customer_id").isNotNull() & sold_before(cutoff))
    line_count, is_skewed = _profile_basket_skew(observed_df)
    duplicate_counts = _count_duplicates(
        observed_df.where(is_clean() | is_refund),
        _task_count(raw_df.sparkSession, line_count),
        is_skewed,
    )

    def compute_amount(lines: Column) -> Column:
        return F.abs(lines * col("quantity")) * col("price")

    amounts_df = duplicate_counts.groupBy("customer_id").agg(
        total(compute_amount(col("copies")), where=is_clean()).alias("monetary"),
        total(
            compute_amount(col("repeats")), where=is_clean() & (col("repeats") > 0)
        ).alias("repeated_revenue"),
        total(compute_amount(col("copies")), where=is_refund).alias("cancelled_value"),
    )
    monetary, duplicate_revenue, cancelled_value = map(
        col, ("monetary", "repeated_revenue", "cancelled_value")
    )
    overstated_df = amounts_df.where(
        (monetary > 0) & ((duplicate_revenue > 0) | (cancelled_value > 0))
    )
    return overstated_df.withColumn(
        "net_monetary", monetary - duplicate_revenue - cancelled_value
    )


def _profile_basket_skew(lines: DataFrame) -> tuple[int, Column]:
    """Return the line count and a predicate matching skewed baskets, detected with a fixed-size top-k sketch."""
    basket_hash = xxhash64(*_BASKET_KEY)
    sketch_size = lit(_BASKET_SKETCH_SIZE)
    line_count, top_baskets = lines.agg(
        F.count("*"),
        call_function("approx_top_k", basket_hash, sketch_size, sketch_size),
    ).first()
    return line_count, basket_hash.isin(
        [key for key, count in top_baskets if count > MAX_BASKET_LINES]
    )


def _task_count(spark: SparkSession, line_count: int) -> int:
    """Return the number of sort tasks, letting each grow to 4x its target size to avoid a buffered shuffle."""
    target_tasks = math.ceil(line_count / LINES_PER_TASK)
    soft_limit = max(
        _STREAMED_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(
        min(target_tasks, soft_limit),
        math.ceil(target_tasks / 4),
        spark.sparkContext.defaultParallelism,
    )


def _count_duplicates(
    lines: DataFrame, num_partitions: int, is_skewed: Column
) -> DataFrame:
    """Return rows that each represent ``copies`` identical lines, of which ``repeats`` are not the first occurrence.

    Most lines are unique, so map-side aggregation would only make each scan task hold its entire input in memory.
    Lines are instead repartitioned by basket and flagged with ``row_number``. Only lines matching ``is_skewed`` are
    pre-aggregated, so a heavily duplicated line shuffles just one row per task.
    """
    lines = lines.select(
        *_BASKET_KEY,
        *(name for name in RAW_LINES_SCHEMA.names if name not in _BASKET_KEY),
    )
    is_duplicate = (
        row_number().over(Window.partitionBy(*lines.columns).orderBy(*_BASKET_KEY)) > 1
    )
    flagged_df = (
        lines.where(~is_skewed)
        .repartition(num_partitions, *_BASKET_KEY)
        .withColumns({"copies": lit(1).cast(LONG), "repeats": is_duplicate.cast(LONG)})
    )
    aggregated_df = (
        lines.where(is_skewed)
        .groupBy(*lines.columns)
        .agg(F.count("*").alias("copies"), (F.count("*") - 1).alias("repeats"))
    )
    return union_by_name(flagged_df, aggregated_df)
