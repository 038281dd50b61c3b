"""Tests for the models, using few trees and small synthetic datasets."""

import random
import statistics
from collections import defaultdict
from datetime import date
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel, PredictionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, when, xxhash64

from spendcast.errors import InvalidRequestError, InsufficientHistoryError
from spendcast.functions.dates import as_datetime, shift_months
from spendcast.models import evaluation, inputs
from spendcast.models.churn import fit_churn_model
from spendcast.models.clusters import cluster_customers
from spendcast.models.evaluation import (
    HoldoutFit,
    boosting_curve,
    cross_validate,
    feature_importance,
    fit_with_holdout,
)
from spendcast.models.explanation import explain_predictions
from spendcast.models.forecast import ForecastRequest, forecast
from spendcast.models.inputs import fit_quantile_bucketizer, repartition_for_training
from spendcast.models.spend import (
    batch_regressor,
    boosted_trees,
    fit_spend_model,
    build_forecast_regressor,
    predict_spend,
    add_raw_predictions,
)
from spendcast.operators.accuracy import regression_metrics
from spendcast.operators.cleaning import clean_lines
from spendcast.plans.forecasting import backtest, forecast_horizons, forecast_page
from spendcast.plans.training import score_snapshot, train_and_save
from spendcast.queries import models as model_queries
from spendcast.schemas import (
    DOUBLE,
    FEATURE_COLUMNS,
    LABELLED_FEATURES_SCHEMA,
    MONEY,
    SCORED_SNAPSHOT_SCHEMA,
    SNAPSHOT_SCHEMA,
    make_schema,
)
from tests import brute_force
from tests.comparing import assert_same_rows, column_by_key
from tests.samples import (
    CUTOFF,
    END,
    SAMPLE_INVOICE_LINES,
    create_dataframe,
    line,
    generate_churn_lines,
)

LINES = generate_churn_lines(600)


@pytest.fixture
def small(spark):
    return boosted_trees(trees=4, rate=0.3, depth=3)


@pytest.fixture(scope="module")
def features(spark):
    return create_dataframe(
        spark,
        brute_force.labelled_features(LINES, CUTOFF, END),
        LABELLED_FEATURES_SCHEMA,
    )


@pytest.fixture(scope="module")
def lines(spark):
    return clean_lines(create_dataframe(spark, LINES))


@pytest.fixture
def ledger_folder(spark, folder):
    create_dataframe(spark, LINES).write.parquet(f"{folder}/invoice_lines.parquet")
    return folder


@pytest.fixture
def scored_counts(small, monkeypatch):
    """Patch evaluation to train the small model and record the row count of each prediction call."""
    counts = []

    def predict_spend_spy(model, customers_df):
        counts.append(customers_df.count())
        return predict_spend(model, customers_df)

    monkeypatch.setattr(evaluation, "batch_regressor", lambda: small)
    monkeypatch.setattr(evaluation, "predict_spend", predict_spend_spy)
    return counts


def test_metrics(spark):
    schema = make_schema(target_spend=DOUBLE, predicted_spend=DOUBLE)
    scored_df = create_dataframe(spark, [(0, 0), (10, 12), (20, 18), (50, 40)], schema)
    assert tuple(regression_metrics(scored_df).first()) == pytest.approx(
        (4, 3.5, 5.196152, 0.922857)
    )
    assert (
        regression_metrics(create_dataframe(spark, [(0.1, 1)] * 7, schema)).first().r2
        is None
    )


def test_default_hyperparameters(spark):
    for regressor, num_trees, learning_rate in (
        (batch_regressor(), 150, 0.05),
        (build_forecast_regressor(), 100, 0.3),
    ):
        params = (
            regressor.getMaxIter(),
            2 * regressor.getStepSize(),
            regressor.getMaxDepth(),
            regressor.getSeed(),
        )
        assert params == (num_trees, learning_rate, 5, 42)


def test_learning_rate_scales_residual_correction(spark):
    # The first stump fits the large recency effect, leaving a residual of +/-10 for the second.
    rows = [
        (key, key % 2, key // 2, 1, 1, 1000 * (key % 2) + 20 * (key // 2))
        for key in range(4)
    ]
    customers_df = create_dataframe(spark, rows, LABELLED_FEATURES_SCHEMA)
    model = fit_spend_model(customers_df, boosted_trees(trees=2, rate=0.3, depth=1))
    assert column_by_key(
        predict_spend(model, customers_df), "predicted_spend"
    ) == pytest.approx({0: 7, 1: 1007, 2: 13, 3: 1013})


@pytest.mark.parametrize("min_leaf", [1, 60])
def test_training_on_aggregated_rows_matches_per_customer_training(spark, min_leaf):
    rng = random.Random(2)
    points = [
        (rng.randint(0, 5), rng.randint(1, 4), rng.randint(1, 6), 9)
        for _ in range(2000)
    ]
    rows = [
        (key, *point, 40 * point[1] * point[2] + rng.randint(0, 900))
        for key, point in enumerate(points)
    ]
    customers_df = create_dataframe(spark, rows, LABELLED_FEATURES_SCHEMA)
    regressor = boosted_trees(trees=5, rate=0.3, min_leaf=min_leaf)
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    reference_model = Pipeline(
        stages=[assembler, regressor.copy().setLabelCol("target_spend")]
    ).fit(customers_df)
    assert_same_rows(
        predict_spend(fit_spend_model(customers_df, regressor), customers_df),
        predict_spend(reference_model, customers_df),
    )


def test_model_is_independent_of_partitioning_on_large_dataset(spark, monkeypatch):
    def hash_mod(seed: int, modulus: int):
        return pmod(xxhash64("id", lit(seed)), modulus)

    # A few customers have rare frequency values and high spend, which row sampling would often miss.
    is_rare = col("id") < 40
    monetary = (exp(hash_mod(3, 10**9) / 10**8)).cast(MONEY)
    spend = (
        when(is_rare, col("id") * 10**5)
        .otherwise(monetary * hash_mod(5, 1000) / (hash_mod(1, 500) + 50))
        .cast(MONEY)
    )
    frequency = when(is_rare, col("id") + 100).otherwise(hash_mod(2, 30))
    customers_df = spark.range(140_000).select(
        "id", hash_mod(1, 500), frequency, monetary, hash_mod(4, 500), spend
    )
    customers_df = customers_df.toDF(*LABELLED_FEATURES_SCHEMA.names)

    def fit_and_predict(num_tasks: int) -> np.ndarray:
        monkeypatch.setattr(inputs, "USUAL_TASKS", num_tasks)
        assert (
            repartition_for_training(customers_df).rdd.getNumPartitions() == num_tasks
        )
        model = fit_spend_model(
            customers_df.repartition(num_tasks + 1), boosted_trees(trees=3, rate=0.3)
        )
        return (
            predict_spend(model, customers_df)
            .select("predicted_spend")
            .toArrow()[0]
            .to_numpy()
        )

    two_task_predictions = fit_and_predict(2)
    seven_task_predictions = fit_and_predict(7)
    assert len(np.unique(two_task_predictions)) > 20
    np.testing.assert_allclose(
        two_task_predictions, seven_task_predictions, rtol=1e-9, atol=1e-9
    )


def test_boosting_tasks_scale_sublinearly_without_dropping_customers(
    spark, monkeypatch
):
    def fit_stub(regressor, aggregated_df):
        return (
            aggregated_df.rdd.getNumPartitions(),
            aggregated_df.agg(F.sum("customers")).first()[0],
        )

    def get_partition_and_customer_counts(num_customers: int):
        random_columns = (
            pmod(xxhash64("id", lit(seed)), 1000)
            for seed in range(len(FEATURE_COLUMNS) + 1)
        )
        customers_df = (
            spark.range(num_customers)
            .select("id", *random_columns)
            .toDF(*LABELLED_FEATURES_SCHEMA.names)
        )
        return fit_spend_model(customers_df, batch_regressor()).stages[-1]

    monkeypatch.setattr(GBTRegressor, "fit", fit_stub)
    assert [
        get_partition_and_customer_counts(20_000),
        get_partition_and_customer_counts(320_000),
    ] == [(2, 20_000), (4, 320_000)]


@pytest.mark.parametrize("count", [1, 10**6, 10**8, 10**10])
def test_boosting_uses_multiple_tasks_and_respects_max_rows_per_task(count):
    assert inputs.boosting_tasks(count) >= max(2, count / inputs.MAX_ROWS_PER_TASK)


def test_ten_distinct_customers_get_distinct_predictions(spark):
    customers_df = create_dataframe(
        spark,
        [(key, 90 - key, key, 10 * key, 200, 7 * key) for key in range(1, 11)],
        LABELLED_FEATURES_SCHEMA,
    )
    model = fit_spend_model(customers_df, boosted_trees(trees=3, rate=0.05))
    expected = {key: 7 * key for key in range(1, 11)}
    assert column_by_key(
        predict_spend(model, customers_df), "predicted_spend"
    ) == pytest.approx(expected)


def test_feature_effects_match_brute_force_shapley_values(spark, features, small):
    model = fit_spend_model(features, small)
    rows = features.collect()
    medians = {
        name: statistics.median_low(row[name] for row in rows)
        for name in FEATURE_COLUMNS
    }
    explanations = {
        row.customer_id: row for row in explain_predictions(model, features).collect()
    }
    for name in FEATURE_COLUMNS:
        assert {
            row[f"{name}_effect"]
            for row in explanations.values()
            if row[name] == medians[name]
        } == {0}

    steps = list(
        product(
            rows[::60], permutations(FEATURE_COLUMNS), range(len(FEATURE_COLUMNS) + 1)
        )
    )
    coalition_rows = [
        medians
        | {name: row[name] for name in order[:coalition_size]}
        | {"customer_id": index}
        for index, (row, order, coalition_size) in enumerate(steps)
    ]
    scores = column_by_key(
        add_raw_predictions(
            model, create_dataframe(spark, coalition_rows, SNAPSHOT_SCHEMA), "score"
        ),
        "score",
    )
    expected = defaultdict(float)
    for index, (row, order, coalition_size) in enumerate(steps):
        if coalition_size:
            expected[row.customer_id, f"{order[coalition_size - 1]}_effect"] += (
                scores[index] - scores[index - 1]
            ) / 24
        if coalition_size in (0, len(FEATURE_COLUMNS)):
            expected[
                row.customer_id,
                "raw_prediction" if coalition_size else "base_prediction",
            ] = scores[index]
    assert {
        (key, name): explanations[key][name] for key, name in expected
    } == pytest.approx(expected)


def test_quantile_bins_have_equal_customer_counts(spark):
    customers_df = create_dataframe(
        spark, [(key, key, key % 2, key**2, 5) for key in range(100)], SNAPSHOT_SCHEMA
    )
    binned_df = fit_quantile_bucketizer(customers_df, 4).transform(customers_df)
    bin_sizes = {
        name: [
            row["count"] for row in binned_df.groupBy(f"{name}_bin").count().collect()
        ]
        for name in FEATURE_COLUMNS
    }
    assert bin_sizes == {
        "recency": [25] * 4,
        "frequency": [50] * 2,
        "monetary": [25] * 4,
        "tenure": [100],
    }


@pytest.mark.parametrize(("count", "bins"), [(1000, 7), (512, 256), (9, 256)])
def test_bucketizer_computes_exact_splits_by_sorting_only_distinct_values(
    spark, monkeypatch, count, bins
):
    rng = random.Random(3)
    sorted_row_counts = []
    original_rank_rows = inputs.rank_rows

    def rank_rows_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return original_rank_rows(df, *args, **kwargs)

    monkeypatch.setattr(inputs, "rank_rows", rank_rows_spy)
    rows = [
        (key, rng.randint(0, 40), key % 3, rng.randint(1, 10**6), rng.randint(0, 300))
        for key in range(count)
    ]
    splits = fit_quantile_bucketizer(
        create_dataframe(spark, rows, SNAPSHOT_SCHEMA), bins
    ).getSplitsArray()
    _, *columns = map(sorted, zip(*rows, strict=True))
    expected = [
        sorted({values[index * count // bins] for index in range(bins)})[1:]
        for values in columns
    ]
    assert [edges[1:-1] for edges in splits] == expected
    assert sorted_row_counts == [sum(len(set(values)) for values in columns)]


def test_supports_other_regressors_and_clips_predictions_at_zero(features):
    model = fit_spend_model(features, LinearRegression(regParam=0.01))
    assert (
        min(column_by_key(predict_spend(model, features), "predicted_spend").values())
        == 0
    )


def test_holdout_labels_do_not_leak_into_training(features, small):
    fit = fit_with_holdout(features, small)
    assert (fit.train_customers, fit.test_metrics.customers) == (480, 120)
    assert fit.test_metrics.r2 > 0.5
    corrupted_df = fit.scored.withColumn(
        "target_spend", when(col("is_test"), 10**6).otherwise(col("target_spend"))
    )
    refit = fit_with_holdout(
        corrupted_df.select(*LABELLED_FEATURES_SCHEMA.names).repartition(5), small
    )
    assert column_by_key(refit.scored, "predicted_spend") == column_by_key(
        fit.scored, "predicted_spend"
    )


def test_holdout_evaluation_returns_all_customers_and_scores_only_test_set(
    spark, features, small, ledger_folder, scored_counts
):
    result_df = model_queries.holdout_evaluation(spark, ledger_folder)
    assert scored_counts == [120] and result_df.count() == 600
    reference_fit = fit_with_holdout(features, small)
    expected = {
        row.customer_id: row.predicted_spend if row.is_test else None
        for row in reference_fit.scored.collect()
    }
    assert column_by_key(result_df, "predicted_spend") == expected
    assert column_by_key(result_df, "is_test") == column_by_key(
        reference_fit.scored, "is_test"
    )
    assert result_df.first().rmse == pytest.approx(
        reference_fit.test_metrics.rmse, rel=1e-12
    )


def test_saved_model_reproduces_predictions(features, small, folder):
    model = train_and_save(features, f"{folder}/model", small)
    reordered_df = features.select(SNAPSHOT_SCHEMA.names[::-1])
    score_snapshot(reordered_df.limit(3), f"{folder}/model", f"{folder}/scores")
    stored_df = score_snapshot(reordered_df, f"{folder}/model", f"{folder}/scores")
    assert_same_rows(
        stored_df, predict_spend(model, features).select(*SCORED_SNAPSHOT_SCHEMA.names)
    )
    assert (
        tuple(PipelineModel.load(f"{folder}/model").stages[0].getInputCols())
        == FEATURE_COLUMNS
    )


def test_boosting_curve_matches_models_trained_with_fewer_trees(features):
    fits = {
        num_trees: fit_with_holdout(
            features, boosted_trees(num_trees, rate=0.9, depth=3)
        )
        for num_trees in (2, 4, 5)
    }
    curve = {row.trees: row for row in boosting_curve(fits[5], every=2).collect()}
    assert curve.keys() == fits.keys()
    for num_trees, fit in fits.items():
        assert curve[num_trees].test_rmse == pytest.approx(fit.test_metrics.rmse)
        train_metrics = regression_metrics(fit.scored.where("NOT is_test")).first()
        assert curve[num_trees].train_rmse == pytest.approx(train_metrics.rmse)
    assert [row.trees for row in curve.values() if row.is_best] == [
        min(curve, key=lambda n: curve[n].test_rmse)
    ]


def test_boosting_curve_applies_one_model_per_step_and_uses_all_trees(
    features, monkeypatch
):
    fit = fit_with_holdout(features, boosted_trees(trees=7, rate=0.3, depth=1))
    applied_models = []
    original_transform = PredictionModel.transform

    def transform_spy(model, df):
        applied_models.append(model)
        return original_transform(model, df)

    monkeypatch.setattr(PredictionModel, "transform", transform_spy)
    curve = {row.trees: row.test_rmse for row in boosting_curve(fit, every=3).collect()}
    assert len(applied_models) == 3 and [
        model.getNumTrees for model in applied_models
    ] == [3, 3, 1]
    assert sorted(curve) == [3, 6, 7] and curve[7] == pytest.approx(
        fit.test_metrics.rmse, rel=1e-12
    )


def test_boosting_curve_final_rmse_matches_loaded_model(features, small, folder):
    fit_spend_model(features, small).save(folder)
    model = PipelineModel.load(folder)
    scored_df = predict_spend(model, features).withColumn("is_test", lit(False))
    metrics = regression_metrics(scored_df).first()
    (final_point,) = boosting_curve(
        HoldoutFit(model, scored_df, metrics.customers, metrics)
    ).collect()
    assert final_point.train_rmse == pytest.approx(metrics.rmse) and metrics.r2 > 0.5


def test_feature_importance_identifies_only_informative_feature(features, small):
    tenure_driven_df = features.withColumn(
        "target_spend", when(col("tenure") > 300, 500).otherwise(0)
    )
    top, *others = sorted(
        feature_importance(fit_with_holdout(tenure_driven_df, small)).collect(),
        key=lambda row: row[1],
    )
    assert (top.feature, top.importance_rank) == ("tenure", 1)
    assert top.gain_share > 0.9 and top.mae_increase > 100 and top.rmse_increase > 100
    assert len(others) == 3 and all(
        row.prediction_shift < top.prediction_shift / 20 for row in others
    )


def test_feature_importance_scores_only_test_set_and_its_permutations(
    spark, features, small, ledger_folder, scored_counts
):
    importance_df = model_queries.feature_importance(spark, ledger_folder)
    assert scored_counts == [120, 120 * len(FEATURE_COLUMNS)]
    assert_same_rows(
        importance_df, feature_importance(fit_with_holdout(features, small))
    )


def test_cross_validation_returns_out_of_fold_predictions(features, small):
    result = cross_validate(
        features,
        {"stump": boosted_trees(1, 0.3, depth=1), "small": small, "twin": small},
    )
    assert result.winner == "small" and len(result.metrics) == 9
    model = fit_spend_model(result.predictions.where("fold != 2"), small)
    scored_fold_df = predict_spend(model, result.predictions.where("fold = 2"))
    assert column_by_key(scored_fold_df, "small_prediction") == column_by_key(
        scored_fold_df, "predicted_spend"
    )


def test_future_lines_do_not_leak_into_forecast(spark, lines, small):
    history_df = clean_lines(
        create_dataframe(
            spark,
            [row for row in LINES if row["invoice_ts"] < as_datetime(CUTOFF)][::-1],
        )
    )
    with_future_df, without_future_df = (
        forecast(df, ForecastRequest(CUTOFF, 3), small) for df in (lines, history_df)
    )
    assert sorted(with_future_df.collect()) == sorted(without_future_df.collect())


@pytest.mark.parametrize(
    ("as_of", "months", "reason"),
    [
        (date(2009, 12, 1), 3, "nobody bought"),
        (date(2010, 1, 1), 3, "needs sales"),
        (date(2010, 6, 1), 1, "no sales"),
    ],
)
def test_forecast_raises_on_insufficient_history(spark, as_of, months, reason):
    with pytest.raises(InsufficientHistoryError, match=reason):
        forecast(
            clean_lines(create_dataframe(spark, SAMPLE_INVOICE_LINES)),
            ForecastRequest(as_of, months),
        )


def test_label_period_with_only_new_customers_is_not_empty(spark, small):
    lines_df = clean_lines(
        create_dataframe(spark, [line(1, "2011-01-01"), line(2, "2011-05-01")])
    )
    assert column_by_key(
        forecast(lines_df, ForecastRequest(CUTOFF, 1), small), "predicted_spend"
    ) == {1: 0, 2: 0}


@pytest.mark.parametrize(
    ("as_of", "months"),
    [(date(2011, 12, 2), 3), (date.min, 3), (CUTOFF, 0), (CUTOFF, 13)],
)
def test_forecast_page_rejects_out_of_range_dates_and_horizons(spark, as_of, months):
    with pytest.raises(InvalidRequestError):
        forecast_page(
            clean_lines(create_dataframe(spark, SAMPLE_INVOICE_LINES)), as_of, months
        )


def test_forecast_page_metrics_are_consistent(lines, small):
    page = forecast_page(lines, CUTOFF, 6, regressor=small)
    spend = column_by_key(page.customers, "predicted_spend")
    assert page.summary.lookback_revenue == brute_force.spend(
        LINES, shift_months(CUTOFF, -3), CUTOFF
    )
    assert (
        page.summary.customers_modelled
        == len(spend)
        == sum(row.customers for row in page.segments)
    )
    assert page.summary.forecast_total == pytest.approx(
        sum(row.predicted_revenue for row in page.segments)
    )
    assert page.summary.revenue_delta == pytest.approx(
        sum(spend.values()) - float(page.summary.lookback_revenue)
    )
    assert [row.customer_id for row in page.top] == sorted(
        spend, key=lambda key: (-spend[key], key)
    )[:10]


def test_backtest_reproduces_point_in_time_forecast(lines, small):
    result = backtest(lines, [date(2011, 3, 1), CUTOFF], 3, small)
    backtest_df = result.customers.where(col("as_of") == CUTOFF)
    forecast_df = forecast(lines, ForecastRequest(CUTOFF, 3), small)
    assert column_by_key(backtest_df, "predicted_spend") == column_by_key(
        forecast_df, "predicted_spend"
    )
    model_metrics, baseline_metrics, _ = (
        row for row in result.figures if row.as_of == CUTOFF
    )
    assert (model_metrics.method, baseline_metrics.method) == ("model", "repeat_last")
    assert baseline_metrics.predicted_total == pytest.approx(
        float(brute_force.spend(LINES, date(2011, 3, 1), CUTOFF))
    )


def test_forecast_horizons_raises_if_any_horizon_lacks_history(lines, small):
    with pytest.raises(InsufficientHistoryError, match="12-month"):
        forecast_horizons(lines, date(2010, 8, 1), [3, 12], small)


def test_concurrent_horizons_share_task_budget_and_keep_all_customers(
    lines, small, monkeypatch
):
    training_stats = []
    original_fit = GBTRegressor.fit

    def fit_spy(regressor, aggregated_df):
        training_stats.append(
            (
                aggregated_df.rdd.getNumPartitions(),
                *aggregated_df.agg(F.count("*"), F.sum("customers")).first(),
            )
        )
        return original_fit(regressor, aggregated_df)

    monkeypatch.setattr(inputs, "BOOSTING_TASK_COST", 10)
    monkeypatch.setattr(GBTRegressor, "fit", fit_spy)
    forecast_horizons(lines, CUTOFF, [1, 2, 3], small)
    expected_counts = [
        len(brute_force.labelled_features(LINES, shift_months(CUTOFF, -months), CUTOFF))
        for months in (3, 2, 1)
    ]
    assert (
        sorted(num_customers for *_, num_customers in training_stats) == expected_counts
    )
    for num_tasks, num_rows, _ in training_stats:
        assert (
            inputs.boosting_tasks(num_rows)
            > num_tasks
            == inputs.boosting_tasks(num_rows, side_by_side=3)
        )


def test_history_validation_job_count_is_independent_of_date_count(spark, lines, small):
    def count_validation_jobs(dates: list[date]) -> int:
        job_group = f"history of {len(dates)} dates"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            with pytest.raises(InsufficientHistoryError, match="nobody bought"):
                backtest(lines, [*dates, date(2005, 1, 1)], 3, small)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert (
        count_validation_jobs([date(2011, 1, 1), date(2011, 3, 1), CUTOFF])
        == count_validation_jobs([CUTOFF])
        > 0
    )


def test_churn_model_separates_classes_and_reports_roc_auc(features):
    fit = fit_churn_model(features)
    test_pdf = fit.scored.where("is_test").toPandas()
    churned_probs, retained_probs = (
        test_pdf.churn_probability[test_pdf.churned == label].to_numpy()
        for label in (True, False)
    )
    assert (
        fit.test_auc == pytest.approx(np.mean(churned_probs[:, None] > retained_probs))
        and fit.test_auc > 0.9
    )


@pytest.mark.parametrize(("spend", "probability"), [(0, 1), (5, 0)])
def test_churn_model_handles_single_class_labels(features, spend, probability):
    scored_df = fit_churn_model(features.withColumn("target_spend", lit(spend))).scored
    assert set(column_by_key(scored_df, "churn_probability").values()) == {probability}


@pytest.mark.parametrize("amounts", [[], [5], [5, 5, 900], [*[5] * 500, 70, 900]])
def test_cluster_count_does_not_exceed_distinct_points(spark, amounts):
    customers_df = create_dataframe(
        spark,
        [(key, 3, 1, amount, 3) for key, amount in enumerate(amounts)],
        SNAPSHOT_SCHEMA,
    )
    result = cluster_customers(customers_df)
    cluster_by_amount = {
        amount: cluster_no
        for cluster_no, amount in enumerate(sorted(set(amounts)), start=1)
    }
    assert column_by_key(result.customers, "cluster_no") == {
        key: cluster_by_amount[amount] for key, amount in enumerate(amounts)
    }
    assert [row.customers for row in result.profiles] == [
        amounts.count(amount) for amount in cluster_by_amount
    ]
