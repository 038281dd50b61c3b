"""Batch pipeline as four stages that exchange CSV files with headers, so each can also run independently.

Stages share one base folder: ``clean_lines`` -> ``features`` -> ``predictions``, which loads into the serving table.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import Regressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from spendcast.functions.dates import timestamp_ntz_literal
from spendcast.functions.numbers import safe_divide
from spendcast.plans.feature_files import FeatureFile, write_feature_file
from spendcast.plans.ingest import hand_off_clean_lines, read_clean_csv
from spendcast.plans.publishing import publish
from spendcast.plans.training import PredictionFile, write_prediction_file
from spendcast.schemas import (
    DOUBLE,
    LABELLED_FEATURES_SCHEMA,
    LONG,
    PREDICTIONS_SCHEMA,
    TIMESTAMP_NTZ,
)
from spendcast.sources.csv_files import read_csv
from spendcast.sources.serving import ServingTable


@dataclass(frozen=True)
class StagesReport:
    """Row count and time range per period, the model's test metrics, and the published predictions."""

    periods: list[Row]
    test_metrics: Row
    published: DataFrame

    def as_table(self) -> DataFrame:
        """Return the report as a single-row DataFrame."""

        def build_period_columns(period: Row) -> list[Column]:
            prefix = "clean" if period.period_name == "all" else period.period_name
            bounds = {"first": period.first_ts, "last": period.last_ts}
            return [
                lit(period.line_count).cast(LONG).alias(f"{prefix}_rows"),
                *(
                    lit(ts and timestamp_ntz_literal(ts))
                    .cast(TIMESTAMP_NTZ)
                    .alias(f"{prefix}_{bound}")
                    for bound, ts in bounds.items()
                ),
            ]

        return self.published.agg(
            *(
                column
                for period in self.periods
                for column in build_period_columns(period)
            ),
            count("*").alias("published_customers"),
            F.sum("actual_6m_spend").alias("actual_total"),
            F.sum("predicted_6m_spend").alias("predicted_total"),
            safe_divide(count_if(col("actual_6m_spend") > 0) * 100, count("*")).alias(
                "retention_pct"
            ),
            lit(self.test_metrics.customers).cast(LONG).alias("test_customers"),
            *(
                lit(self.test_metrics[metric]).cast(DOUBLE).alias(metric)
                for metric in ("mae", "rmse", "r2")
            ),
        )


def run_clean_stage(raw: DataFrame, folder: str) -> DataFrame:
    """Clean ``raw`` and overwrite the stored clean lines."""
    return hand_off_clean_lines(raw, f"{folder}/clean_lines")


def run_features_stage(
    spark: SparkSession, folder: str, cutoff: date, end: date
) -> FeatureFile:
    """Build features from the stored clean lines and overwrite the feature files."""
    return write_feature_file(
        read_clean_csv(spark, f"{folder}/clean_lines"),
        f"{folder}/features",
        cutoff,
        end,
    )


def run_model_stage(
    spark: SparkSession, folder: str, regressor: Regressor | None = None
) -> PredictionFile:
    """Train a model on the stored features and overwrite the prediction files."""
    features = read_csv(spark, f"{folder}/features", LABELLED_FEATURES_SCHEMA)
    return write_prediction_file(features, f"{folder}/predictions", regressor)


def run_load_stage(spark: SparkSession, folder: str, table: ServingTable) -> int:
    """Overwrite ``table`` with the stored predictions and return the row count."""
    return publish(read_csv(spark, f"{folder}/predictions", PREDICTIONS_SCHEMA), table)


def run_stages(
    raw: DataFrame,
    folder: str,
    cutoff: date,
    end: date,
    table: ServingTable,
    regressor: Regressor | None = None,
) -> StagesReport:
    """Run all four stages in order. If a stage fails, the exception propagates and nothing is published."""
    spark = raw.sparkSession
    run_clean_stage(raw, folder)
    periods = run_features_stage(spark, folder, cutoff, end).periods
    test_metrics = run_model_stage(spark, folder, regressor).fit.test_metrics
    run_load_stage(spark, folder, table)
    return StagesReport(periods, test_metrics, table.read(spark))
