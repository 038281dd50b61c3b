"""Scores uploaded by an external model over successive runs, with string customer keys.

An upload has an ``upload_id`` that increases in arrival order, a ``run_date``, a ``customer_ref`` and a ``score``.
Rows that share an ``upload_id`` are duplicate deliveries of the same upload.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from spendcast.functions.scores import spend_to_segment, spend_from_score
from spendcast.functions.text import customer_key, key_defect
from spendcast.operators.ranking import (
    unpartitioned_window,
    exact_percentiles,
    rank_rows,
)
from spendcast.operators.segments import MEDIUM_PERCENTILE, VIP_PERCENTILE

ABSENT = "Absent"


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add ``customer_key``, ``predicted_spend`` and a rejection ``reason``, which is null for valid uploads."""
    key = customer_key(col("customer_ref"))
    spend = spend_from_score(col("score"))
    reason = coalesce(
        concat(lit("key_"), key_defect(key)), when(spend.isNull(), "score_not_finite")
    )
    return uploads.withColumns(
        {"customer_key": key, "predicted_spend": spend, "reason": reason}
    )


def filter_valid_uploads(uploads: DataFrame) -> DataFrame:
    """Keep the uploads with a valid serving table key and a finite score."""
    valid_uploads = validate_uploads(uploads).where(col("reason").isNull())
    return valid_uploads.select(
        "customer_key", "run_date", "upload_id", "predicted_spend"
    )


def get_latest_uploads(
    valid_uploads: DataFrame, per: Sequence[str] = ("customer_key",)
) -> DataFrame:
    """Return the latest upload in each ``per`` group, by ``run_date`` and then ``upload_id``."""
    value_cols = [name for name in valid_uploads.columns if name not in per]
    latest = valid_uploads.groupBy(*per).agg(
        max_by(struct(*value_cols), struct("run_date", "upload_id")).alias("latest")
    )
    return latest.select(*per, "latest.*")


def find_key_violations(uploads: DataFrame) -> DataFrame:
    """Return the keys in each run that violate serving table constraints: ``missing``, ``too_long``, ``duplicate``."""
    key_counts = uploads.groupBy(
        "run_date", customer_key(col("customer_ref")).alias("customer_key")
    ).agg(count_distinct("upload_id").alias("uploads"))
    violation = coalesce(
        key_defect(col("customer_key")), when(col("uploads") > 1, "duplicate")
    )
    return key_counts.where(violation.isNotNull()).select(
        "run_date", "customer_key", violation.alias("violation"), "uploads"
    )


def segment_migration(uploads: DataFrame) -> DataFrame:
    """Count customer transitions between percentile segments across consecutive runs."""
    scores = get_latest_uploads(
        filter_valid_uploads(uploads), per=["run_date", "customer_key"]
    ).drop("upload_id")
    ranking = rank_rows(scores, ["run_date", "predicted_spend", "customer_key"])
    run_window = unpartitioned_window("run_date")
    # One row per run date.
    runs = exact_percentiles(
        ranking, "predicted_spend", (MEDIUM_PERCENTILE, VIP_PERCENTILE), by=["run_date"]
    )
    runs = runs.toDF("run_date", "medium_above", "vip_above").withColumns(
        {
            "arrives_in": when(row_number().over(run_window) > 1, col("run_date")),
            "leaves_for": lead("run_date").over(run_window),
        }
    )
    segment = spend_to_segment(
        col("predicted_spend"), col("medium_above"), col("vip_above")
    )

    def build_endpoint(date_col: str, is_origin: bool) -> Column:
        return struct(
            col(date_col).alias("run_date"),
            lit(is_origin).alias("is_origin"),
            segment.alias("segment"),
        )

    def get_segment(condition: Column) -> Column:
        return coalesce(F.max(when(condition, col("segment"))), lit(ABSENT))

    transitions = (
        ranking.rows.join(broadcast(runs), "run_date")
        .select(
            "customer_key",
            inline(
                array(
                    build_endpoint("leaves_for", True),
                    build_endpoint("arrives_in", False),
                )
            ),
        )
        .where(col("run_date").isNotNull())
        .groupBy("run_date", "customer_key")
        .agg(
            get_segment(col("is_origin")).alias("from_segment"),
            get_segment(~col("is_origin")).alias("to_segment"),
        )
    )
    return transitions.groupBy("run_date", "from_segment", "to_segment").agg(
        count("*").alias("customers")
    )
