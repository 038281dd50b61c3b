"""Spend forecasts for any as-of date and horizon.

For an ``h``-month horizon, a model is trained on features from ``h`` months before the as-of date, labelled with the
spend between the two dates. It then scores the features at the as-of date. No data from that date onward leaks into
a prediction.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import Regressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, map_from_arrays

from spendcast.errors import InvalidRequestError, InsufficientHistoryError
from spendcast.functions.dates import timestamp_ntz_literal, shift_months
from spendcast.models.spend import (
    fit_spend_model,
    build_forecast_regressor,
    predict_spend,
)
from spendcast.operators.reports import LOOKBACK_MONTHS
from spendcast.operators.snapshots import Snapshot, feature_snapshots
from spendcast.runtime import MAX_CONCURRENT_JOBS, run_concurrently, materialize
from spendcast.schemas import SNAPSHOT_SCHEMA


@dataclass(frozen=True)
class ForecastRequest:
    """A request to forecast ``horizon_months`` from ``as_of`` and report spend over the prior ``lookback_months``."""

    as_of: date
    horizon_months: int
    lookback_months: int = LOOKBACK_MONTHS

    def __post_init__(self) -> None:
        if self.horizon_months < 1:
            raise InvalidRequestError(
                f"the horizon must be at least one month, got {self.horizon_months}"
            )

    @property
    def train_cutoff(self) -> date:
        """The cutoff date for the training features."""
        return shift_months(self.as_of, -self.horizon_months)

    @property
    def training(self) -> Snapshot:
        """The training snapshot. Its label window ends at ``as_of``, which at month end can exceed cutoff + horizon."""
        return Snapshot(self.train_cutoff, self.train_cutoff, self.as_of)


def build_training_sets(
    lines: DataFrame, as_of: date, horizons: Sequence[int]
) -> DataFrame:
    """Build the labelled training set for a forecast from ``as_of`` for each of ``horizons``."""
    requests = [ForecastRequest(as_of, horizon) for horizon in dict.fromkeys(horizons)]
    horizon_by_cutoff = map_from_arrays(
        array(*(timestamp_ntz_literal(request.train_cutoff) for request in requests)),
        lit([request.horizon_months for request in requests]),
    )
    return feature_snapshots(lines, [request.training for request in requests]).select(
        horizon_by_cutoff[col("snapshot.cutoff")].alias("horizon_months"),
        "customer_id",
        col("snapshot.cutoff").cast("date").alias("train_cutoff"),
        *SNAPSHOT_SCHEMA.names[1:],
        "target_spend",
    )


def forecast(
    lines: DataFrame, request: ForecastRequest, regressor: Regressor | None = None
) -> DataFrame:
    """Return features, ``previous_spend`` and ``predicted_spend`` for every customer known at the as-of date."""
    (predictions,) = forecast_many(lines, [request], regressor)
    return predictions


def forecast_many(
    lines: DataFrame,
    requests: Sequence[ForecastRequest],
    regressor: Regressor | None = None,
    *,
    with_actuals: bool = False,
) -> list[DataFrame]:
    """Return a checkpointed :func:`forecast` per request, scanning ``lines`` once and training models concurrently.

    ``with_actuals`` adds ``actual_spend``, the customer's observed spend over the horizon. If any request lacks
    history, :class:`InsufficientHistoryError` is raised before any training starts.
    """
    regressor = regressor or build_forecast_regressor()

    def build_scoring_snapshot(request: ForecastRequest) -> Snapshot:
        label_months = request.horizon_months if with_actuals else 0
        return Snapshot.at(
            request.as_of,
            lookback_months=request.lookback_months,
            label_months=label_months,
        )

    required_snapshots = [
        snapshot
        for request in requests
        for snapshot in (request.training, build_scoring_snapshot(request))
    ]
    snapshots_df = materialize(feature_snapshots(lines, required_snapshots))
    history_counts = snapshots_df.agg(
        *(
            _history_counts(request, build_scoring_snapshot(request))
            for request in requests
        )
    ).first()
    for request, counts in zip(requests, history_counts, strict=True):
        _validate_history(request, *counts)
    concurrency = min(len(requests), MAX_CONCURRENT_JOBS)

    def fit_and_predict(request: ForecastRequest) -> DataFrame:
        model = fit_spend_model(
            request.training.rows_of(snapshots_df), regressor, concurrency
        )
        actual_cols = (
            [col("target_spend").alias("actual_spend")] if with_actuals else []
        )
        customers = (
            build_scoring_snapshot(request)
            .rows_of(snapshots_df)
            .select(*SNAPSHOT_SCHEMA.names, "previous_spend", *actual_cols)
        )
        return materialize(predict_spend(model, customers))

    return run_concurrently(lines.sparkSession, fit_and_predict, requests)


def _history_counts(request: ForecastRequest, scoring_snapshot: Snapshot) -> Column:
    """Count the snapshot's customers: in total, with purchases before the training cutoff, and with purchases since."""
    in_snapshot = col("snapshot") == scoring_snapshot.as_column()
    cutoff = timestamp_ntz_literal(request.train_cutoff)
    bought_before = col("first_ts") < cutoff
    bought_since = col("last_ts") >= cutoff
    return array(
        count_if(in_snapshot),
        count_if(in_snapshot & bought_before),
        count_if(in_snapshot & bought_since),
    )


def _validate_history(
    request: ForecastRequest,
    customer_count: int,
    buyers_before_cutoff: int,
    buyers_since_cutoff: int,
) -> None:
    if not customer_count:
        raise InsufficientHistoryError(f"nobody bought before {request.as_of}")
    if not buyers_before_cutoff:
        raise InsufficientHistoryError(
            f"a {request.horizon_months}-month forecast needs sales before {request.train_cutoff}"
        )
    if not buyers_since_cutoff:
        raise InsufficientHistoryError(
            f"there are no sales to learn from between {request.train_cutoff} and {request.as_of}"
        )
