"""Campaign targeting and budget allocation based on predicted spend."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, floor, lit, when

from spendcast.errors import InvalidRequestError
from spendcast.functions.numbers import safe_divide, total
from spendcast.operators.ranking import rank_rows
from spendcast.operators.segments import filter_scored
from spendcast.runtime import materialize
from spendcast.schemas import MONEY

CENT = Decimal("0.01")


def select_target_customers(
    predictions: DataFrame, revenue_share: float = 0.5
) -> DataFrame:
    """Select the smallest set of customers covering ``revenue_share`` of total predicted spend, ranked highest first."""
    if not 0 < revenue_share <= 1:
        raise InvalidRequestError(
            f"the revenue share must be above 0 and at most 1, got {revenue_share}"
        )
    spend = col("predicted_spend")
    buyers = predictions.where(spend > 0).select("customer_id", spend)
    # Floating-point sums are order-dependent, which would make the cutoff nondeterministic. Quantize spend to integer
    # units instead, using the smallest power of two that lets the total fit in 62 bits.
    (predicted_total,) = buyers.agg(total(spend)).first()
    unit = math.ldexp(1, math.frexp(predicted_total)[1] - 62)
    ranking = rank_rows(
        buyers.withColumn("units", ceil(spend / unit)),
        [spend.desc(), "customer_id"],
        ["units"],
    )
    total_units = ranking.totals["units"]
    return ranking.rows.where(
        col("units_before") < math.ceil(total_units * Fraction(str(revenue_share)))
    ).select(
        "customer_id",
        col("rank").alias("top_rank"),
        spend,
        safe_divide(col("units_before") + col("units"), lit(total_units)).alias(
            "cumulative_share"
        ),
    )


def allocate_budget(segmented_df: DataFrame, budget: Decimal) -> DataFrame:
    """Allocate ``budget`` in proportion to predicted spend, adding ``customer_budget`` and its sum ``segment_budget``.

    Uses the largest remainder method: shares are rounded down to whole cents and leftover cents go to the largest
    remainders, so the amounts sum exactly to the budget. Nothing is allocated if total predicted spend is zero.
    """
    if budget < 0:
        raise InvalidRequestError(f"the budget must not be negative, got {budget}")
    customers = materialize(filter_scored(segmented_df))
    (predicted_total,) = customers.agg(total("predicted_spend")).first()
    budget_cents = int(budget / CENT) if predicted_total else 0

    quota = col("predicted_spend") / (predicted_total or 1.0) * budget_cents
    shares_df = customers.withColumns(
        {"cents": floor(quota), "remainder": quota - floor(quota)}
    )
    (allocated_cents,) = shares_df.agg(total("cents")).first()
    ranked_df = rank_rows(
        shares_df, [desc("remainder"), desc("predicted_spend"), "customer_id"]
    ).rows
    extra_cent = when(col("rank") <= budget_cents - allocated_cents, 1).otherwise(0)
    amount = ((col("cents") + extra_cent) * lit(CENT)).cast(MONEY)
    allocated_df = ranked_df.select(*customers.columns, amount.alias("customer_budget"))

    # Safe to broadcast: one row per business segment, so at most four rows.
    segment_budgets = allocated_df.groupBy("business_segment").agg(
        F.sum("customer_budget").alias("segment_budget")
    )
    return allocated_df.join(broadcast(segment_budgets), "business_segment").select(
        *allocated_df.columns, "segment_budget"
    )
