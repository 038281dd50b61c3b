"""Feature preprocessing and partitioning for MLlib's iterative training."""

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p, pmod

from spendcast.errors import InsufficientHistoryError
from spendcast.operators.distributions import unpivot_features
from spendcast.operators.ranking import rank_rows
from spendcast.runtime import materialize
from spendcast.schemas import FEATURE_COLUMNS

# Training makes hundreds of passes, so partitions should be large enough to justify a task but small enough to cache.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000
USUAL_TASKS = 64
# Approximate per-task overhead, expressed as the number of rows that could be added to histograms in the same time.
BOOSTING_TASK_COST = 20_000


def log_features() -> Column:
    """Return the feature vector with ``log1p`` applied to compress long tails."""
    return array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))


def fit_quantile_bucketizer(customers: DataFrame, max_bins: int) -> Bucketizer:
    """Fit a bucketizer with at most ``max_bins`` equal-frequency bins per feature, output as ``<feature>_bin``.

    Uses exact bin edges because those of MLlib's ``QuantileDiscretizer`` are nondeterministic. Values are aggregated
    before ranking, so day and invoice count features each add only a few hundred rows to the sort.
    """
    value_counts = (
        unpivot_features(customers)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("customers"))
    )
    ranking = rank_rows(value_counts, ["feature", "value"], running=["customers"])
    if ranking.count == 0:
        raise InsufficientHistoryError("there are no customers to train on")
    # After scaling the counts by ``total_bins``, a bin starts at each multiple of the unscaled total.
    total_bins = max_bins * len(FEATURE_COLUMNS)
    distance_to_next_bin = pmod(
        -col("customers_before") * total_bins, lit(ranking.totals["customers"])
    )
    edges = (
        ranking.rows.where(distance_to_next_bin < col("customers") * total_bins)
        .select("feature", "value")
        .collect()
    )
    splits = [
        sorted({edge.value for edge in edges if edge.feature == name})
        for name in FEATURE_COLUMNS
    ]
    # The first bin has no lower bound. A constant feature keeps its only edge because Bucketizer requires one.
    return Bucketizer(
        splitsArray=[
            [-math.inf, *(values[1:] or values), math.inf] for values in splits
        ],
        inputCols=list(FEATURE_COLUMNS),
        outputCols=[f"{name}_bin" for name in FEATURE_COLUMNS],
    )


def training_tasks(count: int) -> int:
    """Return the number of tasks for training on ``count`` rows with a solver that makes a few dozen passes."""
    return _clamp_task_count(count / MIN_ROWS_PER_TASK, count)


def boosting_tasks(count: int, side_by_side: int = 1) -> int:
    """Return the number of tasks for boosting on ``count`` rows, which runs one job per level of each tree.

    In each job, every task shuffles full histograms and reports to the driver regardless of its row count. This
    overhead grows with the task count while rows per task shrink, so total cost is minimized near the square root.
    The ``side_by_side`` concurrent models compete for the same cores, so they split the task count that their
    combined rows would get.
    """
    return _clamp_task_count(
        math.sqrt(count / (BOOSTING_TASK_COST * side_by_side)), count
    )


def repartition_for_training(
    df: DataFrame, task_count_fn: Callable[[int], int] = training_tasks
) -> DataFrame:
    """Repartition and sort deterministically by ``customer_id``, then checkpoint for iterative training.

    MLlib samples and sums per partition, so the layout must not depend on the input partitioning or cluster size.
    ``df`` must have one row per customer. It is read twice and should be cheap to compute.
    """
    row_count = df.count()
    if row_count == 0:
        raise InsufficientHistoryError("there are no customers to train on")
    return materialize(
        df.repartition(task_count_fn(row_count), "customer_id").sortWithinPartitions(
            "customer_id"
        )
    )


def _clamp_task_count(target_tasks: float, count: int) -> int:
    return max(
        min(math.ceil(target_tasks), USUAL_TASKS),
        math.ceil(count / MAX_ROWS_PER_TASK),
        2,
    )
