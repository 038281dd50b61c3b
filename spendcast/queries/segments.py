"""Queries that segment the external model's predictions and report on them."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendcast.operators import (
    accuracy,
    campaigns,
    reports,
    sampling,
    segments,
    uploads,
)
from spendcast.operators.features import with_actual_spend
from spendcast.operators.snapshots import Snapshot, spend_snapshot
from spendcast.queries.inputs import (
    CUTOFF,
    LABEL_END,
    load_features_at_cutoff,
    predictions,
    load_purchases,
    load_segmented_customers,
)
from spendcast.sources.tables import read_table

PLOTTED_CUSTOMERS_PER_SEGMENT = 500
MARKETING_SHARE_OF_REVENUE = Decimal("0.05")


def decile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exact ranks, deciles and segments by predicted spend, keeping unscored customers."""
    return segments.decile_segments(predictions(spark, data_dir), keep_unscored=True)


def approx_decile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deciles and segments from approximate quantiles, avoiding a global ranking."""
    return segments.approx_decile_segments(predictions(spark, data_dir))


def percentile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment scored customers by the exact median and 80th percentile of predicted spend."""
    return segments.percentile_segments(predictions(spark, data_dir))


def segment_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the decile and percentile segments assigned to the same predictions."""
    return segments.segment_rule_agreement(predictions(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between consecutive scoring runs."""
    return uploads.segment_migration(read_table(spark, data_dir, "score_uploads"))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted revenue by percentile segment."""
    return reports.revenue_by_segment(
        segments.percentile_segments(predictions(spark, data_dir))
    )


def revenue_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted revenue by country and decile segment to locate high-value customers."""
    ranked = segments.decile_segments(predictions(spark, data_dir))
    return reports.revenue_by_market(ranked, load_purchases(spark, data_dir), CUTOFF)


def top_decile_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top decile's predicted revenue and its share of the forecast total."""
    return reports.top_decile_yield(
        segments.decile_segments(predictions(spark, data_dir))
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total predicted spend with revenue in the three months before the cutoff."""
    return reports.forecast_summary(
        load_purchases(spark, data_dir), predictions(spark, data_dir), CUTOFF
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten known customers by predicted spend, formatted for display."""
    scored = segments.filter_scored(predictions(spark, data_dir))
    return reports.top_customers(
        scored.join(load_features_at_cutoff(spark, data_dir), "customer_id")
    )


def customer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and decile segment for each scored customer known at the cutoff."""
    return reports.customer_matrix(load_segmented_customers(spark, data_dir))


def customer_matrix_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of the customer matrix, stratified by segment and small enough to plot."""
    sample = sampling.sample_segments(
        customer_matrix(spark, data_dir), PLOTTED_CUSTOMERS_PER_SEGMENT
    )
    return sample.select(
        "customer_id", "business_segment", "recency", "frequency", "weight"
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, mean and max of the four features for each decile segment."""
    return reports.segment_profile(load_segmented_customers(spark, data_dir))


def churn_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in the lowest segment with their RFM features."""
    return reports.churn_risk_customers(load_segmented_customers(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 of predicted versus actual spend for scored customers."""
    scored = segments.filter_scored(predictions(spark, data_dir))
    return accuracy.regression_metrics(
        with_actual_spend(scored, load_purchases(spark, data_dir), CUTOFF, LABEL_END)
    )


def decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains and lift in actual spend for each predicted decile."""
    ranked = segments.decile_segments(predictions(spark, data_dir))
    return accuracy.decile_gains(
        with_actual_spend(ranked, load_purchases(spark, data_dir), CUTOFF, LABEL_END)
    )


def decile_spend_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of actual spend within each predicted decile."""
    ranked = segments.decile_segments(predictions(spark, data_dir))
    return accuracy.decile_spend_ranges(
        with_actual_spend(ranked, load_purchases(spark, data_dir), CUTOFF, LABEL_END)
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions for known customers with two baselines: prior six-month spend and lifetime run rate."""
    known_customers = spend_snapshot(
        load_purchases(spark, data_dir),
        Snapshot.at(CUTOFF, lookback_months=6, label_months=6),
    )
    scored = known_customers.join(
        segments.filter_scored(predictions(spark, data_dir)), "customer_id"
    )
    return accuracy.compare_with_baselines(scored, lit((LABEL_END - CUTOFF).days))


def campaign_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the smallest set of customers that covers half of predicted revenue, in priority order."""
    return campaigns.select_target_customers(predictions(spark, data_dir))


def marketing_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 5% of last quarter's revenue across customers and segments by predicted spend, exact to the cent."""
    scored = predictions(spark, data_dir)
    lookback_revenue = (
        reports.forecast_summary(load_purchases(spark, data_dir), scored, CUTOFF)
        .first()
        .lookback_revenue
    )
    ranked = segments.decile_segments(scored).drop("score_rank")
    return campaigns.allocate_budget(
        ranked, lookback_revenue * MARKETING_SHARE_OF_REVENUE
    )
