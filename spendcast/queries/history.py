"""Queries that analyze transaction history over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import cohorts, features, history
from spendcast.operators.requests import validate_requests, parse_requests
from spendcast.plans.forecasting import DEFAULT_AS_OF, DEFAULT_HORIZON_MONTHS
from spendcast.queries.inputs import CUTOFF, LABEL_END, ledger, load_purchases
from spendcast.sources.tables import read_table


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and time range of all clean lines, the observation period and the label period."""
    return features.window_summary(load_purchases(spark, data_dir), CUTOFF, LABEL_END)


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of customers known at the cutoff who buy again within six months."""
    return features.retention_rate(
        features.build_customer_labels(
            load_purchases(spark, data_dir), CUTOFF, LABEL_END
        )
    )


def retention_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend of known customers for each monthly cutoff since 2010 and each horizon."""
    return cohorts.retention_by_horizon(
        load_purchases(spark, data_dir), date(2010, 1, 1), LABEL_END
    )


def cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer by first-purchase month and cohort age in months."""
    return cohorts.cohort_value(load_purchases(spark, data_dir), LABEL_END)


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time-to-repurchase curve, used to choose forecast horizons and the lapse threshold."""
    return cohorts.repurchase_curve(load_purchases(spark, data_dir), LABEL_END)


def lookback_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing three-month revenue, the forecast's comparison baseline, for each possible as-of date."""
    return history.lookback_by_day(load_purchases(spark, data_dir))


def forecast_request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each forecast request has a valid date and horizon and enough history to train on."""
    requests = parse_requests(
        read_table(spark, data_dir, "forecast_requests"),
        DEFAULT_AS_OF,
        DEFAULT_HORIZON_MONTHS,
    )
    return validate_requests(requests, load_purchases(spark, data_dir))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each forecast month's revenue by known, new and guest customers."""
    return history.forecast_coverage(ledger(spark, data_dir), CUTOFF, LABEL_END)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct invoice and customer counts: monthly, rolling three-month and cumulative."""
    return history.approx_active_customers(load_purchases(spark, data_dir))
