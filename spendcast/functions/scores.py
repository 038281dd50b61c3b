"""Convert raw model scores to predicted spend, deciles and business segments."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit, when

from spendcast.functions.numbers import is_finite
from spendcast.schemas import INT

# Business segments from highest to lowest value, plus the label for customers with no prediction.
VIP = "High Value VIP"
MEDIUM = "Medium Value"
CHURN_RISK = "Low Value / Churn Risk"
UNKNOWN = "Unknown"

DECILES = 10
LOWEST_VIP_DECILE = 9
LOWEST_MEDIUM_DECILE = 5


def spend_from_score(score: Column) -> Column:
    """Clamp negative scores to 0, since spend cannot be negative. Non-finite scores become null."""
    return when(is_finite(score), when(score > 0, score).otherwise(0.0))


def rank_to_decile(rank: Column, count: int) -> Column:
    """Map ``rank`` to one of ten equal-width bins from 1 to ``count``, with inclusive upper bounds.

    Integer arithmetic keeps boundary ranks exact. This differs from ``ntile``, which puts extra rows in the first tiles.
    """
    span = max(count - 1, 1)
    decile = call_function("div", (rank - 1) * DECILES + (span - 1), lit(span))
    return greatest(decile, lit(1)).cast(INT)


def last_rank_in_decile(decile: int, count: int) -> int:
    """Return the highest of ``count`` ranks that :func:`rank_to_decile` assigns to ``decile`` or below."""
    return decile * (count - 1) // DECILES + 1


def count_thresholds_below(value: Column, thresholds: Iterable[float | None]) -> Column:
    """Count the ``thresholds`` that are strictly less than ``value``."""
    return sum(((value > lit(threshold)).cast(INT) for threshold in thresholds), lit(0))


def decile_to_segment(decile: Column) -> Column:
    """Map deciles 9-10 to VIP, 5-8 to medium value and 1-4 to churn risk."""
    return (
        when(decile >= LOWEST_VIP_DECILE, VIP)
        .when(decile >= LOWEST_MEDIUM_DECILE, MEDIUM)
        .when(decile >= 1, CHURN_RISK)
        .otherwise(UNKNOWN)
    )


def spend_to_segment(
    spend: Column, medium_threshold: Column, vip_threshold: Column
) -> Column:
    """Return the highest segment whose threshold ``spend`` strictly exceeds, so that ties share a segment."""
    return (
        when(spend > vip_threshold, VIP)
        .when(spend > medium_threshold, MEDIUM)
        .otherwise(CHURN_RISK)
    )
