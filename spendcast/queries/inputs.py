"""Date constants and input loaders shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators.cleaning import clean_lines
from spendcast.operators.features import labelled_features, rfm_snapshot
from spendcast.operators.segments import decile_segments, predictions_from_scores
from spendcast.sources.tables import read_table

# The batch model trains on history before the cutoff and predicts the following six months.
CUTOFF = date(2011, 6, 1)
LABEL_END = date(2011, 12, 1)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the invoice lines."""
    return clean_lines(ledger(spark, data_dir))


def load_features_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM features for the customers known at the cutoff."""
    return rfm_snapshot(load_purchases(spark, data_dir), CUTOFF)


def load_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features at the cutoff, labelled with spend over the following six months."""
    return labelled_features(load_purchases(spark, data_dir), CUTOFF, LABEL_END)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external model's predictions as of the cutoff, with null for missing or invalid scores."""
    return predictions_from_scores(read_table(spark, data_dir, "customer_scores"))


def load_segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deciles across all scored customers, then return those known at the cutoff with their features."""
    return decile_segments(predictions(spark, data_dir)).join(
        load_features_at_cutoff(spark, data_dir), "customer_id"
    )
