"""Bulk validation of user-entered forecast requests against the ledger, before any model is trained."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lit, nullif, trim, when

from spendcast.functions.numbers import total
from spendcast.functions.text import DAY_LAYOUT, parse_exact
from spendcast.operators.history import cumulative_daily_totals
from spendcast.schemas import DAY, INT, STRING

MAX_HORIZON_MONTHS = 12


def parse_requests(
    requests: DataFrame, default_date: date, default_horizon: int
) -> DataFrame:
    """Parse ``target_date`` and ``period_months``. Blank values take the defaults and invalid ones become null."""

    def get_or_default(name: str, default: object) -> Column:
        return coalesce(nullif(trim(name), lit("")), lit(str(default)))

    as_of = parse_exact(get_or_default("target_date", default_date), DAY_LAYOUT, DAY)
    months = parse_exact(get_or_default("period_months", default_horizon), r"\d+", INT)
    horizon = when(months.between(1, MAX_HORIZON_MONTHS), months)
    parsed_requests = requests.select(
        "request_id", as_of.alias("as_of"), horizon.alias("horizon_months")
    )
    return parsed_requests.withColumn(
        "train_cutoff", add_months("as_of", -col("horizon_months"))
    )


def validate_requests(parsed_requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each parsed request's training and label line counts, and a ``status`` indicating whether it can run.

    The ledger is scanned once regardless of the number of requests; each looks up two days in the cumulative totals.
    """
    history = cumulative_daily_totals(lines)
    first_day, last_day, total_lines = history.agg(
        F.min("day").cast(STRING), F.max("day").cast(STRING), total("lines")
    ).first()
    first_day, last_day = lit(first_day).cast(DAY), lit(last_day).cast(DAY)

    enriched_requests = parsed_requests
    for name in ("as_of", "train_cutoff"):
        count_lookup = history.select(
            col("day").alias(name), col("lines_before").alias(f"before_{name}")
        )
        enriched_requests = enriched_requests.join(count_lookup, name, "left")

    def count_lines_before(name: str) -> Column:
        return when(col(name) > last_day, total_lines).otherwise(
            coalesce(f"before_{name}", lit(0))
        )

    training_count = when(
        col("train_cutoff").isNotNull(), count_lines_before("train_cutoff")
    )
    label_count = count_lines_before("as_of") - training_count
    status = (
        when(col("as_of").isNull(), "bad_date")
        .when(col("horizon_months").isNull(), "bad_horizon")
        .when(~col("as_of").between(first_day, last_day), "out_of_range")
        .when(count_lines_before("as_of") == 0, "no_history")
        .when((training_count == 0) | (label_count == 0), "no_training_data")
        .otherwise("ok")
    )
    return enriched_requests.select(
        *parsed_requests.columns,
        training_count.alias("training_lines"),
        label_count.alias("label_lines"),
        status.alias("status"),
    )
