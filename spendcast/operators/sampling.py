"""Deterministic sampling of customers: holdout sets, folds and stratified samples.

Each sample has an exact size and depends only on the seed and the set of ids. ``randomSplit`` and ``sample``
guarantee neither, because they depend on the partitioning.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from spendcast.errors import InvalidRequestError
from spendcast.functions.scores import CHURN_RISK, MEDIUM, UNKNOWN, VIP
from spendcast.operators.frames import union_by_name
from spendcast.operators.ranking import rank_rows, random_sort_keys
from spendcast.runtime import materialize
from spendcast.schemas import INT

SEED = 42
TEST_FRACTION = 0.2


def holdout_split(
    customers: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for ``test_fraction`` of the customers, rounded up. The result is checkpointed."""
    if not 0 < test_fraction < 1:
        raise InvalidRequestError(
            f"the test fraction must lie between 0 and 1, got {test_fraction}"
        )
    ranking = rank_rows(customers, random_sort_keys(seed))
    test_size = math.ceil(ranking.count * Fraction(str(test_fraction)))
    return ranking.rows.withColumn("is_test", col("rank") <= test_size).drop("rank")


def assign_folds(customers: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Assign ``fold`` (1 to ``num_folds``) round-robin, so sizes differ by at most one. The result is checkpointed."""
    if num_folds < 2:
        raise InvalidRequestError(f"at least two folds are needed, got {num_folds}")
    ranking = rank_rows(customers, random_sort_keys(seed))
    return ranking.rows.withColumn(
        "fold", ((col("rank") - 1) % num_folds + 1).cast(INT)
    ).drop("rank")


def sample_segments(segmented: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample up to ``size`` customers per segment; ``weight`` is the number of customers each row represents."""
    if size < 1:
        raise InvalidRequestError(f"the sample size must be positive, got {size}")
    segmented = materialize(segmented)
    segment_conditions = [
        col("business_segment") == name for name in (VIP, MEDIUM, CHURN_RISK, UNKNOWN)
    ]
    counts = segmented.agg(*map(count_if, segment_conditions)).first()
    samples = [
        segmented.where(condition)
        .orderBy(*random_sort_keys(seed))
        .limit(size)
        .withColumn("weight", lit(max(count / size, 1.0)))
        for condition, count in zip(segment_conditions, counts, strict=True)
    ]
    return union_by_name(*samples)
