"""Jobs that train the spend model and write its predictions."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import Regressor
from pyspark.sql import DataFrame

from spendcast.models.evaluation import HoldoutFit, fit_with_holdout
from spendcast.models.spend import batch_regressor, fit_spend_model, predict_spend
from spendcast.operators.segments import decile_segments
from spendcast.schemas import PREDICTIONS_SCHEMA, SCORED_SNAPSHOT_SCHEMA
from spendcast.sources.csv_files import store_csv


@dataclass(frozen=True)
class PredictionFile:
    """Stored predictions and the holdout fit that produced them."""

    predictions: DataFrame
    fit: HoldoutFit


def write_prediction_file(
    features: DataFrame, path: str, regressor: Regressor | None = None
) -> PredictionFile:
    """Train with a holdout, then overwrite ``path`` with all predictions and segments as CSV with headers."""
    fit = fit_with_holdout(features, regressor, keep=decile_segments)
    return PredictionFile(store_csv(fit.scored, path, PREDICTIONS_SCHEMA), fit)


def train_and_save(
    features: DataFrame, model_path: str, regressor: Regressor | None = None
) -> PipelineModel:
    """Train on all labelled customers and save the model with its feature order. ``model_path`` must not exist."""
    model = fit_spend_model(features, regressor or batch_regressor())
    model.save(model_path)
    return model


def score_snapshot(snapshot: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Score customers with a saved model and overwrite ``output_path`` with the results as CSV with headers."""
    return store_csv(
        predict_spend(PipelineModel.load(model_path), snapshot),
        output_path,
        SCORED_SNAPSHOT_SCHEMA,
    )
