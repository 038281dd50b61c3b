"""Queries that train models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendcast.models import evaluation, explanation
from spendcast.models.churn import fit_churn_model
from spendcast.models.clusters import cluster_customers
from spendcast.models.spend import batch_regressor, build_forecast_regressor
from spendcast.operators.snapshots import Snapshot, feature_snapshots
from spendcast.plans import forecasting, training
from spendcast.queries.inputs import (
    CUTOFF,
    LABEL_END,
    load_features_at_cutoff,
    load_purchases,
    load_training_table,
)
from spendcast.runtime import materialize, scratch_folder
from spendcast.schemas import DOUBLE, LABELLED_FEATURES_SCHEMA, SCORED_SNAPSHOT_SCHEMA
from spendcast.sources.csv_files import store_csv


def train_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the six-month model with a 20% holdout and write ranked, segmented predictions for all customers."""
    scratch_dir = scratch_folder(spark, "training")
    features = store_csv(
        load_training_table(spark, data_dir),
        f"{scratch_dir}/features",
        LABELLED_FEATURES_SCHEMA,
    )
    return training.write_prediction_file(
        features, f"{scratch_dir}/predictions"
    ).predictions


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for the holdout set, with its MAE, RMSE and R2 on every row."""
    fit = evaluation.fit_with_holdout(
        load_training_table(spark, data_dir), score_training=False
    )
    return fit.scored.select(
        "customer_id",
        "target_spend",
        "is_test",
        "predicted_spend",
        *(
            lit(fit.test_metrics[metric]).cast(DOUBLE).alias(metric)
            for metric in ("mae", "rmse", "r2")
        ),
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six-month model's training and test error after every ten trees."""
    fit = evaluation.fit_with_holdout(
        load_training_table(spark, data_dir), score_training=False
    )
    return evaluation.boosting_curve(fit)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six-month model's feature importances on the training and holdout sets."""
    fit = evaluation.fit_with_holdout(
        load_training_table(spark, data_dir), score_training=False
    )
    return evaluation.feature_importance(fit)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each customer's six-month prediction, relative to a typical customer."""
    fit = evaluation.fit_with_holdout(load_training_table(spark, data_dir))
    return explanation.explain_predictions(fit.model, fit.scored)


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for the batch and forecast regressors, with the name of the better model."""
    regressors = {"batch": batch_regressor(), "forecast": build_forecast_regressor()}
    result = evaluation.cross_validate(load_training_table(spark, data_dir), regressors)
    columns = (
        "customer_id",
        "target_spend",
        "fold",
        "batch_prediction",
        "forecast_prediction",
    )
    return result.predictions.select(*columns, lit(result.winner).alias("winner"))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model at the cutoff, then load it to score customers as of 2011-12-01."""
    scratch_dir = scratch_folder(spark, "saved-model")
    labelled = Snapshot(CUTOFF, CUTOFF, LABEL_END)
    latest = Snapshot.at(LABEL_END)
    snapshots = materialize(
        feature_snapshots(load_purchases(spark, data_dir), [labelled, latest])
    )
    training.train_and_save(labelled.rows_of(snapshots), f"{scratch_dir}/model")
    return training.score_snapshot(
        latest.rows_of(snapshots), f"{scratch_dir}/model", f"{scratch_dir}/predictions"
    )


def quarter_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three months from 2011-09-01 for every known customer, with the totals and the five to target."""
    return forecasting.run_forecast(load_purchases(spark, data_dir)).as_table()


def half_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six months from 2011-08-01 for every known customer, segmented by percentile."""
    page = forecasting.forecast_page(load_purchases(spark, data_dir))
    return page.customers.select(*SCORED_SNAPSHOT_SCHEMA.names, "business_segment")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the three-month forecast at three past dates, alongside actual and prior-period spend."""
    as_of_dates = [date(2011, month, 1) for month in (3, 6, 9)]
    return forecasting.backtest(
        load_purchases(spark, data_dir), as_of_dates, horizon_months=3
    ).customers


def forecast_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three, six and twelve months from 2011-08-01, each from its own model."""
    return forecasting.forecast_horizons(
        load_purchases(spark, data_dir), forecasting.PAGE_AS_OF, (3, 6, 12)
    ).customers


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known customer's probability of making no purchase in the six months after the cutoff."""
    fit = fit_churn_model(load_training_table(spark, data_dir))
    return fit.scored.select("customer_id", "churned", "is_test", "churn_probability")


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customers known at the cutoff into three clusters by their RFM features."""
    return cluster_customers(load_features_at_cutoff(spark, data_dir)).customers
