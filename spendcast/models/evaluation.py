"""Out-of-sample evaluation and feature importance for the spend model."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise, product

from pyspark.ml import PipelineModel
from pyspark.ml.regression import Regressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    sqrt,
    struct,
    when,
)

from spendcast.functions.scores import spend_from_score
from spendcast.models.spend import (
    batch_regressor,
    fit_spend_model,
    predict_spend,
    slice_ensemble,
)
from spendcast.operators.accuracy import regression_metrics
from spendcast.operators.frames import select_without_inlining, union_by_name
from spendcast.operators.ranking import (
    unpartitioned_window,
    rank_rows,
    random_sort_keys,
)
from spendcast.operators.sampling import (
    SEED,
    TEST_FRACTION,
    assign_folds,
    holdout_split,
)
from spendcast.runtime import run_concurrently, materialize, log_summary
from spendcast.schemas import DOUBLE, FEATURE_COLUMNS


@dataclass(frozen=True)
class HoldoutFit:
    """A fitted model, all customers with ``is_test`` and ``predicted_spend``, and the test set metrics."""

    model: PipelineModel
    scored: DataFrame
    train_customers: int
    test_metrics: Row


@dataclass(frozen=True)
class CrossValidationResult:
    """Out-of-fold predictions as ``<name>_prediction``, metrics per setting and fold, and the best setting."""

    predictions: DataFrame
    metrics: list[Row]
    winner: str


def fit_with_holdout(
    features: DataFrame,
    regressor: Regressor | None = None,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    *,
    score_training: bool = True,
) -> HoldoutFit:
    """Fit a model on the training split, score all customers, and evaluate it on the test split.

    ``keep`` materializes the scored rows. Callers that rank or write them can pass that step to avoid an extra copy.
    If ``score_training`` is false, only test rows are scored and materialized; the rest get a null ``predicted_spend``.
    """
    customers = holdout_split(features, test_fraction, seed)
    is_test = col("is_test")
    counts_df = customers.agg(
        count_if(~is_test).alias("train_customers"),
        count_if(is_test).alias("test_customers"),
    )
    (split_counts,) = log_summary("Holdout split", counts_df)
    train_df = customers.where(~is_test)
    model = fit_spend_model(train_df, regressor or batch_regressor())
    if score_training:
        scored_df = keep(predict_spend(model, customers))
    else:
        # Repartition because the split concentrates all test rows in the first few partitions.
        test_df = customers.where(is_test).repartition("customer_id")
        # A literal flag lets the optimizer prune the training branch when filtering for test rows.
        unscored_df = train_df.withColumn("is_test", lit(False)).drop("predicted_spend")
        scored_df = union_by_name(keep(predict_spend(model, test_df)), unscored_df)
    (metrics,) = log_summary(
        "Test metrics", regression_metrics(scored_df.where(is_test))
    )
    return HoldoutFit(model, scored_df, split_counts.train_customers, metrics)


def cross_validate(
    features: DataFrame,
    regressors: Mapping[str, Regressor],
    num_folds: int = 3,
    seed: int = SEED,
) -> CrossValidationResult:
    """Run k-fold cross-validation for each named regressor, retaining the out-of-fold predictions.

    Selects the setting with the lowest total squared error, breaking ties by input order. MLlib's ``CrossValidator``
    is not used because it discards the predictions and produces unevenly sized folds.
    """
    customers = assign_folds(features, num_folds, seed)
    fold_numbers = range(1, num_folds + 1)
    jobs = list(product(regressors, fold_numbers))

    def fit_fold(job: tuple[str, int]) -> PipelineModel:
        name, fold = job
        return fit_spend_model(customers.where(col("fold") != fold), regressors[name])

    models = dict(
        zip(jobs, run_concurrently(features.sparkSession, fit_fold, jobs), strict=True)
    )

    def predict_fold(fold: int) -> DataFrame:
        fold_df = customers.where(col("fold") == fold)
        for name in regressors:
            fold_df = predict_spend(models[name, fold], fold_df, f"{name}_prediction")
        return fold_df

    predictions = materialize(union_by_name(*map(predict_fold, fold_numbers)))
    prediction_cols = [col(f"{name}_prediction").alias(name) for name in regressors]
    unpivoted_df = predictions.unpivot(
        ["fold", "target_spend"], prediction_cols, "setting", "predicted_spend"
    )
    metrics = sorted(
        log_summary(
            "Cross-validation", regression_metrics(unpivoted_df, by=["setting", "fold"])
        )
    )
    best_setting = min(
        regressors,
        key=lambda name: sum(
            m.customers * m.rmse**2 for m in metrics if m.setting == name
        ),
    )
    return CrossValidationResult(predictions, metrics, best_setting)


def boosting_curve(fit: HoldoutFit, every: int = 10) -> DataFrame:
    """Compute training and test RMSE at each multiple of ``every`` trees and for the full ensemble.

    No retraining is needed: a single pass applies the trees in batches of ``every``, and staged predictions are the
    cumulative sums of the batch outputs. MLlib's ``evaluateEachIteration`` would not clip negative predictions to 0.

    MLlib gives the first tree full weight and applies the learning rate only to later trees. The curve therefore
    starts near its final value and suggests fewer trees than a booster that shrinks every tree would need.
    """
    *feature_stages, gbt_model = fit.model.stages
    outputs_df = PipelineModel(feature_stages).transform(fit.scored)
    num_trees = gbt_model.getNumTrees
    tree_counts = [*range(every, num_trees, every), num_trees]
    for start, stop in pairwise([0, *tree_counts]):
        outputs_df = (
            slice_ensemble(gbt_model, start, stop)
            .setPredictionCol(f"step_to_{stop}")
            .transform(outputs_df)
        )
    step_scores = array(*(f"step_to_{stop}" for stop in tree_counts))
    staged_df = (
        select_without_inlining(
            outputs_df,
            ["is_test"],
            {"actual": col("target_spend").cast(DOUBLE), "steps": step_scores},
        )
        .select("*", posexplode(lit(tree_counts)).alias("step", "trees"))
        .withColumn("score", _array_sum(F.slice("steps", 1, col("step") + 1)))
    )

    is_test = col("is_test")
    squared_error = F.pow(col("actual") - spend_from_score(col("score")), 2)
    curve_df = staged_df.groupBy("trees").agg(
        count_if(~is_test).alias("train_customers"),
        count_if(is_test).alias("test_customers"),
        sqrt(avg(when(~is_test, squared_error))).alias("train_rmse"),
        sqrt(avg(when(is_test, squared_error))).alias("test_rmse"),
    )
    return curve_df.withColumn(
        "is_best", row_number().over(unpartitioned_window("test_rmse", "trees")) == 1
    )


def feature_importance(fit: HoldoutFit, seed: int = SEED) -> DataFrame:
    """Compute gain and permutation importance for each feature of a tree model, ranked by ``prediction_shift``.

    ``gain_share`` is the feature's share of the total split gain. The other metrics come from permuting the feature
    across test customers: ``prediction_shift`` is the mean absolute change in predicted spend, and ``mae_increase``
    and ``rmse_increase`` are the resulting increases in error.
    """
    test_df = fit.scored.where("is_test").select(
        "customer_id", *FEATURE_COLUMNS, "target_spend", "predicted_spend"
    )
    ranking = rank_rows(
        test_df.withColumnRenamed("predicted_spend", "undisturbed"),
        random_sort_keys(seed),
    )
    next_rank = col("rank") % ranking.count + 1
    shifted_df = ranking.rows.select(
        next_rank.alias("rank"), struct(*FEATURE_COLUMNS).alias("other")
    )
    permuted_df = (
        ranking.rows.join(shifted_df, "rank")
        .withColumn("feature", explode(lit(list(FEATURE_COLUMNS))))
        .withColumns(
            {
                name: when(col("feature") == name, col("other")[name]).otherwise(
                    col(name)
                )
                for name in FEATURE_COLUMNS
            }
        )
    )
    prediction_shift = avg(F.abs(col("predicted_spend") - col("undisturbed"))).alias(
        "prediction_shift"
    )
    permuted_metrics = regression_metrics(
        predict_spend(fit.model, permuted_df), by=["feature"], extra=[prediction_shift]
    )
    gain_by_feature = map_from_arrays(
        lit(list(FEATURE_COLUMNS)),
        lit(fit.model.stages[-1].featureImportances.toArray()),
    )
    return permuted_metrics.select(
        "feature",
        row_number()
        .over(unpartitioned_window(desc("prediction_shift"), "feature"))
        .alias("importance_rank"),
        gain_by_feature[col("feature")].alias("gain_share"),
        "prediction_shift",
        (col("mae") - fit.test_metrics.mae).alias("mae_increase"),
        (col("rmse") - fit.test_metrics.rmse).alias("rmse_increase"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
