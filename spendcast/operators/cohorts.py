"""Customer retention, cohort value and repurchase reports.

Each report first aggregates to one row per customer and month or day. The size of a per-customer window is therefore
bounded by the date range, regardless of purchase volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    when,
)

from spendcast.errors import InvalidRequestError
from spendcast.functions.dates import month_starts, calendar_months_between
from spendcast.functions.lines import invoice_day, invoice_month, sold_before
from spendcast.functions.numbers import safe_divide, total
from spendcast.operators.frames import union_by_name
from spendcast.operators.ranking import unpartitioned_window
from spendcast.schemas import INT


def retention_by_horizon(
    lines: DataFrame, first_cutoff: date, end: date, max_horizon: int = 12
) -> DataFrame:
    """Compute retention of existing customers for each monthly cutoff and each horizon that completes by ``end``.

    Months are indexed from ``first_cutoff``. An active month's contribution depends only on the customer's first and
    previous active months, so customers are aggregated by those keys before rows are exploded.
    """
    _require_month_starts(first_cutoff, end)
    last_cutoff = len(month_starts(first_cutoff, end)) - 2
    month = col("month")
    cutoff = col("cutoff")
    horizon = col("horizon_months")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    monthly_activity = (
        _monthly_customer_revenue(lines, end)
        .withColumn(
            "month", calendar_months_between(lit(first_cutoff), col("invoice_month"))
        )
        .withColumns(
            {
                "first": F.min(month).over(customer_window),
                "previous": lag(month).over(customer_window),
            }
        )
        .groupBy("first", "previous", month)
        .agg(count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    )

    # A first active month adds its buyers to the customer base at all later cutoffs. Any later active month counts
    # toward the cutoffs within ``max_horizon`` before it, starting at the shortest horizon that includes it. Its
    # buyers count as returned when their previous active month precedes the cutoff.
    is_first_month = col("previous").isNull()
    affected_cutoffs = when(
        is_first_month, _range(greatest(month + 1, lit(0)), lit(last_cutoff))
    ).otherwise(
        _range(greatest(col("first") + 1, month - max_horizon + 1, lit(0)), month)
    )
    contributions = monthly_activity.withColumn(
        "cutoff", explode(affected_cutoffs)
    ).select(
        cutoff,
        when(is_first_month, 1).otherwise(month - cutoff + 1).alias("from_horizon"),
        when(is_first_month, col("buyers")).alias("customers"),
        when(col("previous") < cutoff, col("buyers")).alias("returned"),
        when(~is_first_month, col("revenue")).alias("returned_revenue"),
    )
    cutoff_spine = lines.sparkSession.range(last_cutoff + 1).select(
        col("id").cast(INT).alias("cutoff"), lit(1).alias("from_horizon")
    )
    horizons = _range(
        col("from_horizon"), least(lit(max_horizon), last_cutoff + 1 - cutoff)
    )
    return (
        union_by_name(contributions, cutoff_spine)
        .withColumn("horizon_months", explode(horizons))
        .groupBy(add_months(lit(first_cutoff), cutoff).alias("cutoff"), horizon)
        .agg(
            *(
                total(name).alias(name)
                for name in ("customers", "returned", "returned_revenue")
            )
        )
        .withColumn(
            "retention_pct", safe_divide(col("returned") * 100, col("customers"))
        )
    )


def cohort_value(lines: DataFrame, end: date) -> DataFrame:
    """Compute activity and cumulative revenue per customer by first-purchase month and cohort age, up to ``end``."""
    _require_month_starts(end)
    cohort = col("cohort_month")
    age = col("age_months")
    cohort_activity = (
        _monthly_customer_revenue(lines, end)
        .withColumn(
            "cohort_month",
            F.min("invoice_month").over(Window.partitionBy("customer_id")),
        )
        .groupBy(
            cohort,
            calendar_months_between(cohort, col("invoice_month")).alias("active_age"),
        )
        .agg(count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    )
    cohort_window = Window.partitionBy(cohort).orderBy("active_age")
    next_active_age = coalesce(
        lead("active_age").over(cohort_window),
        calendar_months_between(cohort, lit(end)),
    )
    cumulative_df = cohort_activity.withColumns(
        {
            "cohort_size": F.first("buyers").over(cohort_window),
            "revenue_so_far": F.sum("revenue").over(cohort_window),
            "ages": sequence(col("active_age"), next_active_age - 1),
        }
    )
    is_active = age == col("active_age")
    return cumulative_df.withColumn("age_months", explode("ages")).select(
        cohort,
        age,
        "cohort_size",
        when(is_active, col("buyers")).otherwise(0).alias("active_customers"),
        when(is_active, col("revenue")).otherwise(0).alias("revenue"),
        safe_divide(col("revenue_so_far"), col("cohort_size")).alias(
            "value_per_customer"
        ),
    )


def repurchase_curve(lines: DataFrame, end: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of purchase days followed by another within ``days`` days.

    Each customer's last purchase is right-censored: it stays in the risk set (``waiting``) while observed before
    ``end``, so recent buyers are not treated as churned. The point where the curve plateaus is a good churn threshold.
    """
    purchase_days = (
        lines.where(sold_before(end)).select("customer_id", invoice_day()).distinct()
    )
    next_purchase_day = lead("invoice_day").over(
        Window.partitionBy("customer_id").orderBy("invoice_day")
    )
    observation_end = coalesce("next_visit", date_sub(lit(end), 1))
    duration_counts = (
        purchase_days.withColumn("next_visit", next_purchase_day)
        .groupBy(datediff(observation_end, "invoice_day").alias("days"))
        .agg(count("*").alias("ended"), count("next_visit").alias("returned"))
    )
    at_risk_df = duration_counts.withColumn(
        "waiting", F.sum("ended").over(unpartitioned_window(desc("days")))
    )
    survival_probability = product(1 - col("returned") / col("waiting")).over(
        unpartitioned_window("days")
    )
    return at_risk_df.select(
        "days",
        "waiting",
        "returned",
        (1 - survival_probability).alias("returned_share"),
    )


def _monthly_customer_revenue(lines: DataFrame, end: date) -> DataFrame:
    return (
        lines.where(sold_before(end))
        .groupBy("customer_id", invoice_month())
        .agg(F.sum("revenue").alias("revenue"))
    )


def _range(first: Column, last: Column) -> Column:
    """Return the inclusive range from ``first`` to ``last``, or null where ``sequence`` would be descending."""
    return when(first <= last, sequence(first, last))


def _require_month_starts(*dates: date) -> None:
    for day in dates:
        if day.day != 1:
            raise InvalidRequestError(f"{day} is not the first day of a month")
