"""The spend model: gradient-boosted trees that predict label-period spend from the four customer features."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, Regressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spendcast.functions.numbers import safe_divide
from spendcast.functions.scores import spend_from_score
from spendcast.models.inputs import (
    boosting_tasks,
    fit_quantile_bucketizer,
    repartition_for_training,
    training_tasks,
)
from spendcast.operators.sampling import SEED
from spendcast.runtime import materialize
from spendcast.schemas import DOUBLE, FEATURE_COLUMNS, INT

# MLlib finds split candidates in a per-partition sample of ``maxBins`` squared rows. Using the largest value whose
# square fits in an integer disables that sampling; MLlib still builds only as many bins as there are distinct values.
_BINS_WITHOUT_SAMPLING = 46_340


def boosted_trees(
    trees: int, rate: float, depth: int = 5, min_leaf: int = 1, seed: int = SEED
) -> GBTRegressor:
    """Build a squared-error GBT regressor with 256-bin histograms and learning rate ``rate``.

    MLlib fits trees to the gradient of the squared error, which is twice the residual, so the step size is halved.
    It does not shrink the first tree or regularize leaf values. Increase ``min_leaf``, the minimum number of customers
    per leaf, to prevent a single high-spend outlier from getting its own leaf.
    """
    return GBTRegressor(
        lossType="squared",
        maxIter=trees,
        stepSize=rate / 2,
        maxDepth=depth,
        maxBins=256,
        minInstancesPerNode=min_leaf,
        seed=seed,
    )


def batch_regressor() -> GBTRegressor:
    """Build the regressor for batch runs, with more trees and a lower learning rate."""
    return boosted_trees(trees=150, rate=0.05)


def build_forecast_regressor() -> GBTRegressor:
    """Build a faster regressor for forecasts, which train on demand."""
    return boosted_trees(trees=100, rate=0.3)


def fit_spend_model(
    train_df: DataFrame, regressor: Regressor, side_by_side: int = 1
) -> PipelineModel:
    """Fit any MLlib regressor to labelled features and return a saveable pipeline that records the feature order.

    ``train_df`` is read several times and should be persisted or checkpointed. Squared-error boosting uses the same
    algorithm at every data size, and its model depends only on the data, not on the partitioning or the cluster.
    ``side_by_side`` is the number of models the caller trains concurrently, including this one.
    """
    # Copy the regressor so that multiple threads can share the original.
    regressor = regressor.copy()
    is_gbt = isinstance(regressor, GBTRegressor)
    task_count_fn = (
        partial(boosting_tasks, side_by_side=side_by_side) if is_gbt else training_tasks
    )
    if is_gbt and regressor.getLossType() == "squared":
        return PipelineModel(_fit_binned_stages(train_df, regressor, task_count_fn))
    return PipelineModel(
        _fit_stages(train_df, FEATURE_COLUMNS, regressor, task_count_fn)
    )


def add_raw_predictions(
    model: PipelineModel, customers: DataFrame, output_col: str
) -> DataFrame:
    """Add the model's unclipped prediction for each customer, which may be negative."""
    score = col(model.stages[-1].getPredictionCol())
    return model.transform(customers).select(
        *customers.columns, score.alias(output_col)
    )


def predict_spend(
    model: PipelineModel, customers: DataFrame, output_col: str = "predicted_spend"
) -> DataFrame:
    """Add the model's prediction for each customer, clipping negative values to 0."""
    return add_raw_predictions(model, customers, output_col).withColumn(
        output_col, spend_from_score(col(output_col))
    )


def slice_ensemble(
    gbt_model: GBTRegressionModel, start: int, stop: int
) -> GBTRegressionModel:
    """Return a model containing only the trees in ``[start, stop)``, with their original weights.

    Passing a row to a model costs several times as much as traversing a tree, so this is faster than applying trees
    individually. MLlib exposes the required constructor only in its JVM API.
    """
    jvm = SparkSession.active()._jvm
    java_model = gbt_model._java_obj
    trees = java_model.trees()[start:stop]
    weights = java_model.treeWeights()[start:stop]
    java_slice = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        f"{gbt_model.uid}_{start}_{stop}", trees, weights
    )
    return GBTRegressionModel(java_slice).setFeaturesCol(gbt_model.getFeaturesCol())


def _fit_stages(
    train_df: DataFrame,
    input_cols: Sequence[str],
    regressor: Regressor,
    task_count_fn: Callable[[int], int],
    keep: Sequence[str] = (),
) -> list[Transformer]:
    assembler = VectorAssembler(
        inputCols=list(input_cols), outputCol=regressor.getFeaturesCol()
    )
    label = col("target_spend").cast(DOUBLE).alias(regressor.getLabelCol())
    assembled_df = assembler.transform(train_df).select(
        "customer_id", assembler.getOutputCol(), label, *keep
    )
    return [
        assembler,
        regressor.fit(repartition_for_training(assembled_df, task_count_fn)),
    ]


def _fit_binned_stages(
    train_df: DataFrame, regressor: GBTRegressor, task_count_fn: Callable[[int], int]
) -> list[Transformer]:
    """Train on one weighted row per bin combination to bound the input size for the hundreds of training passes.

    Trees cannot distinguish customers who share all four bins. Under squared error, their count and mean spend
    produce the same splits and leaf values as their individual rows.
    """
    bucketizer = fit_quantile_bucketizer(train_df, regressor.getMaxBins())
    # The cast drops the bucketizer's categorical metadata, which would make trees treat the bins as unordered.
    ordinal_bins = [
        col(name).cast(INT).alias(name) for name in bucketizer.getOutputCols()
    ]
    weighted_df = (
        bucketizer.transform(train_df)
        .groupBy(*ordinal_bins)
        .agg(
            F.min("customer_id").alias("customer_id"),
            safe_divide(F.sum("target_spend"), count("*")).alias("target_spend"),
            count("*").alias("customers"),
        )
    )
    if (min_leaf := regressor.getMinInstancesPerNode()) > 1:
        regressor.setMinWeightFractionPerNode(
            min((min_leaf - 0.5) / train_df.count(), 0.49)
        )
    regressor.setParams(
        weightCol="customers", minInstancesPerNode=1, maxBins=_BINS_WITHOUT_SAMPLING
    )
    return [
        bucketizer,
        *_fit_stages(
            materialize(weighted_df),
            bucketizer.getOutputCols(),
            regressor,
            task_count_fn,
            keep=["customers"],
        ),
    ]
