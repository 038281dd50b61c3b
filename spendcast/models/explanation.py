"""Per-customer prediction explanations using exact Shapley values of the four features."""

from itertools import combinations
from math import comb

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct

from spendcast.models.spend import add_raw_predictions
from spendcast.operators.distributions import unpivot_features
from spendcast.operators.frames import select_without_inlining
from spendcast.operators.ranking import rank_rows
from spendcast.schemas import DOUBLE, FEATURE_COLUMNS, SNAPSHOT_SCHEMA

_FEATURE_SUBSETS = [
    frozenset(subset)
    for size in range(len(FEATURE_COLUMNS) + 1)
    for subset in combinations(FEATURE_COLUMNS, size)
]


def compute_feature_medians(customers: DataFrame) -> dict[str, float]:
    """Return the exact median of each feature, using the lower middle value for an even row count."""
    ranking = rank_rows(
        unpivot_features(customers, ["customer_id"]),
        ["feature", "value", "customer_id"],
    )
    customer_count = ranking.count // len(FEATURE_COLUMNS)
    median_ranks = [
        index * customer_count + (customer_count + 1) // 2
        for index in range(len(FEATURE_COLUMNS))
    ]
    return {
        row.feature: row.value
        for row in ranking.rows.where(col("rank").isin(median_ranks)).collect()
    }


def explain_predictions(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Attribute the difference between each ``raw_prediction`` and ``base_prediction`` to the features.

    ``base_prediction`` is the prediction at the feature medians. ``<feature>_effect`` is the Shapley value: the
    marginal contribution of replacing the median with the actual value, averaged over all feature orderings. Four
    features have only sixteen subsets, so all are scored row by row without a shuffle. ``customers`` is read several
    times and should be persisted or checkpointed.
    """
    medians = compute_feature_medians(customers)
    df = customers.select(struct(*SNAPSHOT_SCHEMA.names).alias("own"))
    scores = {}
    for index, subset in enumerate(_FEATURE_SUBSETS):
        feature_values = {
            name: col("own")[name] if name in subset else lit(medians.get(name))
            for name in FEATURE_COLUMNS
        }
        masked_df = df.withColumns(
            {name: value.cast(DOUBLE) for name, value in feature_values.items()}
        )
        df, scores[subset] = (
            add_raw_predictions(model, masked_df, f"score_{index}"),
            col("scores")[index],
        )
    scored_df = select_without_inlining(
        df,
        ["own"],
        {
            "scores": array(
                *(f"score_{index}" for index in range(len(_FEATURE_SUBSETS)))
            )
        },
    )

    def compute_shapley_value(name: str) -> Column:
        subsets = (subset for subset in _FEATURE_SUBSETS if name not in subset)
        contributions = (
            (scores[subset | {name}] - scores[subset])
            / comb(len(FEATURE_COLUMNS) - 1, len(subset))
            for subset in subsets
        )
        return (sum(contributions) / len(FEATURE_COLUMNS)).alias(f"{name}_effect")

    return scored_df.select(
        "own.*",
        scores[frozenset(FEATURE_COLUMNS)].alias("raw_prediction"),
        scores[frozenset()].alias("base_prediction"),
        *map(compute_shapley_value, FEATURE_COLUMNS),
    )
