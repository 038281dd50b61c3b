"""Customer feature distributions: quantiles, RFM quintile cells and drift between two snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from spendcast.functions.numbers import safe_divide, total
from spendcast.functions.scores import count_thresholds_below
from spendcast.operators.ranking import exact_percentiles, rank_rows
from spendcast.runtime import materialize
from spendcast.schemas import DOUBLE, FEATURE_COLUMNS

QUINTILE_EDGES = (20, 40, 60, 80)


def unpivot_features(
    customers: DataFrame,
    keep: Sequence[str] = (),
    feature_cols: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Unpivot to one row per customer and feature, with the ``keep`` columns, ``feature`` and ``value``."""
    numeric_features = customers.select(
        *keep, *(col(name).cast(DOUBLE) for name in feature_cols)
    )
    return numeric_features.unpivot(list(keep), list(feature_cols), "feature", "value")


def approx_feature_quantiles(
    customers: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 80, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate quantiles of each feature, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    quantiles = (
        unpivot_features(customers)
        .groupBy("feature")
        .agg(count("*").alias("customers"), estimates.alias("all"))
    )
    pairs = explode(map_from_arrays(lit(list(percents)), "all")).alias(
        "pct", "estimate"
    )
    return quantiles.select("feature", "customers", pairs).select(
        "feature", "pct", "customers", "estimate"
    )


def rfm_cells(features: DataFrame) -> DataFrame:
    """Aggregate labelled customers and their target spend by exact recency, frequency and monetary quintile.

    5 is the best score, which for recency is the lowest value. Equal values share a score.
    """
    rfm_cols = ("recency", "frequency", "monetary")
    features = materialize(features.select("customer_id", *rfm_cols, "target_spend"))
    ranking = rank_rows(
        unpivot_features(features, ["customer_id"], rfm_cols),
        ["feature", "value", "customer_id"],
    )
    percentiles = exact_percentiles(ranking, "value", QUINTILE_EDGES, by=["feature"])
    thresholds = {feature: values for feature, *values in percentiles.collect()}
    buckets = {
        name: count_thresholds_below(col(name).cast(DOUBLE), thresholds.get(name, ()))
        for name in rfm_cols
    }
    rfm_scores = features.select(
        (len(QUINTILE_EDGES) + 1 - buckets["recency"]).alias("r_score"),
        (1 + buckets["frequency"]).alias("f_score"),
        (1 + buckets["monetary"]).alias("m_score"),
        "target_spend",
    )
    return rfm_scores.groupBy("r_score", "f_score", "m_score").agg(
        count("*").alias("customers"),
        count_if(col("target_spend") > 0).alias("returned"),
        F.sum("target_spend").alias("target_spend"),
    )


def feature_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Measure the drift of each feature between the training and scoring datasets.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov distance. ``beyond_training`` counts the customers above
    the training maximum, where tree models cannot extrapolate. Returns no rows if either dataset is empty.
    """
    combined = unpivot_features(training).withColumn("trains", lit(True))
    combined = combined.unionByName(
        unpivot_features(scoring).withColumn("trains", lit(False))
    )
    counts = combined.groupBy("feature", "value").agg(
        count_if(col("trains")).alias("training"),
        count_if(~col("trains")).alias("scoring"),
    )
    cumulative_counts = rank_rows(
        counts, ["feature", "value"], running=["training", "scoring"]
    ).rows
    # One row per feature. Cumulative counts do not reset between features, so record each starting offset.
    feature_stats = cumulative_counts.groupBy("feature").agg(
        F.max(when(col("training") > 0, col("value"))).alias("training_max"),
        *(
            F.min(f"{dataset}_before").alias(f"{dataset}_start")
            for dataset in ("training", "scoring")
        ),
        *(
            F.sum(dataset).alias(f"{dataset}_size")
            for dataset in ("training", "scoring")
        ),
    )
    feature_stats = feature_stats.where(
        (col("training_size") > 0) & (col("scoring_size") > 0)
    )
    training_cdf, scoring_cdf = (
        safe_divide(
            col(f"{dataset}_before") + col(dataset) - col(f"{dataset}_start"),
            col(f"{dataset}_size"),
        )
        for dataset in ("training", "scoring")
    )
    return (
        cumulative_counts.join(broadcast(feature_stats), "feature")
        .groupBy("feature")
        .agg(
            safe_divide(F.sum(col("value") * col("training")), F.sum("training")).alias(
                "training_mean"
            ),
            safe_divide(F.sum(col("value") * col("scoring")), F.sum("scoring")).alias(
                "scoring_mean"
            ),
            total("scoring", where=col("value") > col("training_max")).alias(
                "beyond_training"
            ),
            F.max(F.abs(training_cdf - scoring_cdf)).alias("max_gap"),
        )
    )
