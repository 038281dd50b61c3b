"""Accuracy metrics for predicted versus actual spend. Inputs have ``predicted_spend`` and ``target_spend``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    sqrt,
    var_pop,
    when,
)

from spendcast.functions.numbers import safe_divide
from spendcast.operators.ranking import (
    unpartitioned_window,
    exact_percentiles,
    rank_rows,
)
from spendcast.schemas import DOUBLE


def regression_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the customer count, MAE, RMSE and R2 of ``predicted_spend`` against ``target_spend`` per group.

    R2 is null where all targets are equal. ``extra`` aggregates are computed in the same pass.
    """
    actual = col("target_spend").cast(DOUBLE)
    error = actual - col("predicted_spend")
    mse = avg(error * error)
    return scored_df.groupBy(*by).agg(
        count("*").alias("customers"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        when(
            F.min(actual) < F.max(actual), 1 - safe_divide(mse, var_pop(actual))
        ).alias("r2"),
        *extra,
    )


def compare_with_baselines(
    scored_df: DataFrame, horizon_days: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics and totals per ``method`` for the ``model`` and two naive baselines it should outperform.

    ``repeat_last`` predicts ``previous_spend``. ``run_rate`` extrapolates the average daily spend over the customer's
    tenure, treating a tenure shorter than the horizon as one full horizon.
    """
    run_rate = (
        col("monetary").cast(DOUBLE) * horizon_days / greatest("tenure", horizon_days)
    )
    unpivoted_df = scored_df.select(
        *by,
        "target_spend",
        col("predicted_spend").alias("model"),
        col("previous_spend").cast(DOUBLE).alias("repeat_last"),
        run_rate.alias("run_rate"),
    ).unpivot([*by, "target_spend"], None, "method", "predicted_spend")
    totals = [
        F.sum("predicted_spend").alias("predicted_total"),
        F.sum("target_spend").alias("actual_total"),
    ]
    return regression_metrics(unpivoted_df, by=[*by, "method"], extra=totals)


def decile_gains(segmented_df: DataFrame) -> DataFrame:
    """Compute cumulative gains and lift of ``target_spend`` for each predicted decile.

    ``captured_share`` is the cumulative share of actual spend from the top decile down; ``lift`` is the decile's mean
    spend divided by the overall mean.
    """
    deciles = segmented_df.groupBy("ltv_segment_rank").agg(
        count("*").alias("customers"),
        count_if(col("target_spend") > 0).alias("returned"),
        F.sum("predicted_spend").alias("predicted_revenue"),
        F.sum("target_spend").alias("actual_revenue"),
    )
    cumulative_window = unpartitioned_window(desc("ltv_segment_rank"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    revenue = col("actual_revenue")
    customers = col("customers")
    total_revenue = F.sum(revenue).over(total_window)
    return deciles.withColumns(
        {
            "captured_share": safe_divide(
                F.sum(revenue).over(cumulative_window), total_revenue
            ),
            "lift": safe_divide(
                safe_divide(revenue, customers),
                safe_divide(total_revenue, F.sum(customers).over(total_window)),
            ),
        }
    )


def decile_spend_ranges(
    segmented_df: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute exact percentiles of actual spend per predicted decile, giving its customers' expected spend range."""
    actuals_df = segmented_df.select(
        "ltv_segment_rank", col("target_spend").cast(DOUBLE), "customer_id"
    )
    return exact_percentiles(
        rank_rows(actuals_df, actuals_df.columns),
        "target_spend",
        percentiles,
        by=["ltv_segment_rank"],
    )
