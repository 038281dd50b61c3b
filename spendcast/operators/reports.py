"""Report tables over scored and segmented customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, min_by, struct

from spendcast.functions.dates import shift_months
from spendcast.functions.lines import sold_before, sold_between
from spendcast.functions.numbers import money_text, safe_divide, total
from spendcast.functions.scores import CHURN_RISK, DECILES
from spendcast.operators.distributions import unpivot_features
from spendcast.operators.frames import union_by_name
from spendcast.operators.ranking import get_top_n
from spendcast.schemas import DOUBLE, FEATURE_COLUMNS

LOOKBACK_MONTHS = 3


def forecast_totals(forecast: DataFrame) -> DataFrame:
    """Aggregate rows with ``previous_spend``, ``predicted_spend`` or both into one row of summary metrics.

    ``revenue_delta`` is not normalized for any difference in length between the lookback period and the horizon.
    """
    lookback_total = total("previous_spend")
    predicted_total = total("predicted_spend")
    return forecast.agg(
        lookback_total.alias("lookback_revenue"),
        predicted_total.alias("forecast_total"),
        (predicted_total - lookback_total.cast(DOUBLE)).alias("revenue_delta"),
        count("predicted_spend").alias("customers_modelled"),
    )


def forecast_summary(
    lines: DataFrame,
    predictions: DataFrame,
    as_of: date,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Compute :func:`forecast_totals` for ``predictions`` against the lookback revenue of all buyers, scored or not."""
    lookback_lines = lines.where(
        sold_between(shift_months(as_of, -lookback_months), as_of)
    )
    previous_spend = lookback_lines.select(col("revenue").alias("previous_spend"))
    return forecast_totals(
        union_by_name(previous_spend, predictions.select("predicted_spend"))
    )


def top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by predicted spend, with their features and amounts formatted for display."""
    top_rows = get_top_n(customers, [desc("predicted_spend"), "customer_id"], n)
    return top_rows.select(
        "top_rank",
        "customer_id",
        "predicted_spend",
        "monetary",
        "frequency",
        "recency",
        "tenure",
        money_text("predicted_spend").alias("predicted_text"),
        money_text("monetary").alias("monetary_text"),
    )


def top_spenders(features: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` labelled customers by pre-cutoff spend, flagging repeat buyers in ``returned``."""
    top_rows = get_top_n(features, [desc("monetary"), "customer_id"], n)
    return top_rows.withColumn("returned", col("target_spend") > 0)


def revenue_by_segment(
    segmented: DataFrame, spend_col: str = "predicted_spend"
) -> DataFrame:
    """Return the customer count and predicted revenue per segment."""
    return segmented.groupBy("business_segment").agg(
        count("*").alias("customers"), F.sum(spend_col).alias("predicted_revenue")
    )


def revenue_by_market(
    segmented: DataFrame, lines: DataFrame, cutoff: date
) -> DataFrame:
    """Return the customer count and predicted revenue per segment and ``country`` (null if unknown).

    A customer's country is the one they spent most in before ``cutoff``. Ties are broken alphabetically.
    """
    primary_countries = (
        lines.where(sold_before(cutoff) & col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.sum("revenue").alias("spend"))
        .groupBy("customer_id")
        .agg(min_by("country", struct(-col("spend"), "country")).alias("country"))
    )
    return (
        segmented.join(primary_countries, "customer_id", "left")
        .groupBy("country", "business_segment")
        .agg(
            count("*").alias("customers"),
            F.sum("predicted_spend").alias("predicted_revenue"),
        )
    )


def customer_matrix(segmented: DataFrame) -> DataFrame:
    """Return the points of the recency-frequency scatter plot, one per customer."""
    return segmented.select("customer_id", "recency", "frequency", "business_segment")


def actual_vs_predicted(serving: DataFrame) -> DataFrame:
    """Sum the serving table's actual and predicted spend per segment, unpivoted to ``measure`` and ``amount``."""
    measures = ["actual_6m_spend", "predicted_6m_spend"]
    segment_totals = serving.groupBy("business_segment").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return segment_totals.unpivot("business_segment", measures, "measure", "amount")


def top_decile_yield(segmented: DataFrame) -> DataFrame:
    """Return one row with the top decile's predicted revenue and its share of the total forecast."""
    is_top_decile = col("ltv_segment_rank") == DECILES
    top_revenue = total("predicted_spend", where=is_top_decile)
    total_revenue = total("predicted_spend")
    return segmented.agg(
        count_if(is_top_decile).alias("top_customers"),
        top_revenue.alias("top_revenue"),
        total_revenue.alias("total_revenue"),
        safe_divide(top_revenue, total_revenue).alias("top_share"),
    )


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Return the range and mean of each feature within each segment."""
    return (
        unpivot_features(segmented, keep=["business_segment"])
        .groupBy("business_segment", "feature")
        .agg(
            count("*").alias("customers"),
            F.min("value").alias("min_value"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )


def churn_risk_customers(segmented: DataFrame) -> DataFrame:
    """Return the customers in the churn-risk segment with their features, as a win-back list."""
    at_risk = segmented.where(col("business_segment") == CHURN_RISK)
    return at_risk.select(
        "customer_id", "ltv_segment_rank", "predicted_spend", *FEATURE_COLUMNS
    )
