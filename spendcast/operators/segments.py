"""Customer segmentation by decile (exact or approximate) or by percentile.

* By decile: 20% VIP, 40% medium, 40% at risk, by rank. Ties are broken by customer id. Used by the batch run.
* By percentile: VIP above the 80th, medium above the median. Ties share a segment. Used by forecasts.

All functions take one row per ``customer_id`` with ``predicted_spend``, which is null for an unscored customer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spendcast.errors import InvalidRequestError
from spendcast.functions.scores import (
    DECILES,
    rank_to_decile,
    last_rank_in_decile,
    decile_to_segment,
    spend_to_segment,
    spend_from_score,
    count_thresholds_below,
)
from spendcast.operators.ranking import Ranking, exact_percentiles, rank_rows
from spendcast.schemas import DOUBLE

MEDIUM_PERCENTILE = 50
VIP_PERCENTILE = 80


def predictions_from_scores(scores: DataFrame) -> DataFrame:
    """Convert an external model's raw ``score`` per customer to ``predicted_spend``."""
    return scores.select(
        "customer_id", spend_from_score(col("score")).alias("predicted_spend")
    )


def filter_scored(predictions: DataFrame) -> DataFrame:
    """Drop customers with a null prediction."""
    return predictions.where(col("predicted_spend").isNotNull())


def decile_segments(
    predictions: DataFrame, *, keep_unscored: bool = False
) -> DataFrame:
    """Add ``score_rank`` (1 is lowest), its decile ``ltv_segment_rank`` and ``business_segment``.

    Unscored customers are not ranked. They are dropped, or assigned to the unknown segment with ``keep_unscored``.
    """
    ranked = _with_deciles(_rank_by_spend(predictions))
    if keep_unscored:
        ranked = ranked.unionByName(
            predictions.where(col("predicted_spend").isNull()), allowMissingColumns=True
        )
    return ranked.withColumn(
        "business_segment", decile_to_segment(col("ltv_segment_rank"))
    )


def percentile_segments(
    predictions: DataFrame, medium: int = MEDIUM_PERCENTILE, vip: int = VIP_PERCENTILE
) -> DataFrame:
    """Add the two exact thresholds, named ``p50`` and ``p80`` by default, and ``business_segment``."""
    if not 0 <= medium < vip <= 100:
        raise InvalidRequestError(
            f"percentiles must rise within 0 to 100, got {medium} and {vip}"
        )
    ranking = _rank_by_spend(predictions)
    return _with_percentile_segment(ranking.rows.drop("rank"), ranking, medium, vip)


def approx_decile_segments(
    predictions: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Assign deciles and segments from approximate quantiles, without sorting or shuffling customers.

    ``relative_error`` bounds each threshold's relative rank error. Unlike with exact deciles, ties share a decile.
    """
    scored = filter_scored(predictions)
    count = max(scored.count(), 1)
    # Target the midpoint of each rank so that floating-point error cannot select an adjacent rank.
    probabilities = [
        (last_rank_in_decile(decile, count) - 0.5) / count
        for decile in range(1, DECILES)
    ]
    thresholds = scored.approxQuantile("predicted_spend", probabilities, relative_error)
    decile = count_thresholds_below(col("predicted_spend"), thresholds) + 1
    return scored.withColumns(
        {"ltv_segment_rank": decile, "business_segment": decile_to_segment(decile)}
    )


def segment_rule_agreement(predictions: DataFrame) -> DataFrame:
    """Cross-tabulate customers and predicted revenue by decile segment and percentile segment, using a single sort."""
    ranking = _rank_by_spend(predictions)
    segmented = _with_percentile_segment(
        _with_deciles(ranking), ranking, MEDIUM_PERCENTILE, VIP_PERCENTILE
    )
    return segmented.groupBy(
        decile_to_segment(col("ltv_segment_rank")).alias("decile_segment"),
        col("business_segment").alias("percentile_segment"),
    ).agg(
        F.count("*").alias("customers"),
        F.sum("predicted_spend").alias("predicted_revenue"),
    )


def _rank_by_spend(predictions: DataFrame) -> Ranking:
    return rank_rows(filter_scored(predictions), ["predicted_spend", "customer_id"])


def _with_deciles(ranking: Ranking) -> DataFrame:
    deciles = ranking.rows.withColumn(
        "ltv_segment_rank", rank_to_decile(col("rank"), ranking.count)
    )
    return deciles.withColumnRenamed("rank", "score_rank")


def _with_percentile_segment(
    df: DataFrame, ranking: Ranking, medium: int, vip: int
) -> DataFrame:
    percentiles = exact_percentiles(ranking, "predicted_spend", (medium, vip)).first()
    thresholds = {
        name: lit(value).cast(DOUBLE) for name, value in percentiles.asDict().items()
    }
    segment = spend_to_segment(
        col("predicted_spend"), thresholds[f"p{medium}"], thresholds[f"p{vip}"]
    )
    return df.withColumns({**thresholds, "business_segment": segment})
