"""Forecast jobs: a single forecast with summary metrics, the full forecast page, backtests and horizon sweeps."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import Regressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, datediff, lit, when

from spendcast.errors import InvalidRequestError
from spendcast.functions.dates import as_datetime
from spendcast.functions.lines import invoice_day
from spendcast.models.forecast import ForecastRequest, forecast, forecast_many
from spendcast.operators.accuracy import compare_with_baselines
from spendcast.operators.frames import union_by_name
from spendcast.operators.reports import (
    forecast_totals,
    revenue_by_segment,
    top_customers,
)
from spendcast.operators.requests import MAX_HORIZON_MONTHS
from spendcast.operators.segments import percentile_segments
from spendcast.runtime import log_summary
from spendcast.schemas import MONEY

DEFAULT_AS_OF = date(2011, 9, 1)
DEFAULT_HORIZON_MONTHS = 3
PAGE_AS_OF = date(2011, 8, 1)
PAGE_HORIZON_MONTHS = 6


@dataclass(frozen=True)
class ForecastReport:
    """Forecasts for all known customers, summary metrics, and the top customers to target."""

    customers: DataFrame
    summary: Row
    top: list[Row]

    def as_table(self) -> DataFrame:
        """Return one row per customer, with ``top_rank`` set for top customers and the totals repeated on each row."""
        rank_exprs = [
            when(col("customer_id") == row.customer_id, row.top_rank)
            for row in self.top
        ]
        return self.customers.select(
            "customer_id",
            "predicted_spend",
            coalesce(*rank_exprs).alias("top_rank"),
            lit(self.summary.forecast_total).alias("forecast_total"),
            lit(self.summary.lookback_revenue).cast(MONEY).alias("lookback_revenue"),
        )


@dataclass(frozen=True)
class ForecastPage(ForecastReport):
    """Forecast report with a percentile segment per customer and the expected revenue per segment."""

    segments: list[Row]


@dataclass(frozen=True)
class ForecastSeries:
    """Customer-level results of multiple forecasts in one DataFrame, with summary metrics for each forecast."""

    customers: DataFrame
    figures: list[Row]


def run_forecast(
    lines: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
    top: int = 5,
    regressor: Regressor | None = None,
) -> ForecastReport:
    """Forecast spend from any date with enough history in clean ``lines``, including dates after the last sale."""
    if top < 1:
        raise InvalidRequestError(
            f"at least one top customer must be asked for, got {top}"
        )
    customers = forecast(lines, ForecastRequest(as_of, horizon_months), regressor)
    (summary,) = log_summary(
        f"Forecast of {horizon_months} months from {as_of}", forecast_totals(customers)
    )
    return ForecastReport(
        customers, summary, log_summary("Top customer", top_customers(customers, top))
    )


def forecast_page(
    lines: DataFrame,
    as_of: date = PAGE_AS_OF,
    horizon_months: int = PAGE_HORIZON_MONTHS,
    top: int = 10,
    regressor: Regressor | None = None,
) -> ForecastPage:
    """Build the forecast page data. Requires ``as_of`` within the sales date range and a horizon of up to a year."""
    if not 1 <= horizon_months <= MAX_HORIZON_MONTHS:
        raise InvalidRequestError(
            f"the horizon must be 1 to {MAX_HORIZON_MONTHS} months, got {horizon_months}"
        )
    date_range = lines.select(invoice_day()).agg(
        F.min("invoice_day").alias("first"), F.max("invoice_day").alias("last")
    )
    ((min_date, max_date),) = log_summary("Days to forecast from", date_range)
    if min_date and not min_date <= as_datetime(as_of).date() <= max_date:
        raise InvalidRequestError(
            f"{as_of} lies outside the sales, which run from {min_date} to {max_date}"
        )
    report = run_forecast(lines, as_of, horizon_months, top, regressor)
    customers = percentile_segments(report.customers)
    return ForecastPage(
        customers,
        report.summary,
        report.top,
        log_summary("Segment", revenue_by_segment(customers)),
    )


def backtest(
    lines: DataFrame,
    as_of_dates: Sequence[date],
    horizon_months: int,
    regressor: Regressor | None = None,
) -> ForecastSeries:
    """Forecast from historical ``as_of_dates`` and evaluate the model and naive baselines against actual spend."""
    requests = [
        ForecastRequest(as_of, horizon_months, horizon_months)
        for as_of in dict.fromkeys(as_of_dates)
    ]
    forecasts = zip(
        requests,
        forecast_many(lines, requests, regressor, with_actuals=True),
        strict=True,
    )
    results = union_by_name(
        *(df.withColumn("as_of", lit(request.as_of)) for request, df in forecasts)
    )
    horizon_days = datediff(add_months("as_of", horizon_months), "as_of")
    metrics = compare_with_baselines(
        results.withColumnRenamed("actual_spend", "target_spend"),
        horizon_days,
        ["as_of"],
    )
    customers = results.select(
        "as_of", "customer_id", "previous_spend", "actual_spend", "predicted_spend"
    )
    return ForecastSeries(
        customers, log_summary("Backtest", metrics.orderBy("as_of", "method"))
    )


def forecast_horizons(
    lines: DataFrame,
    as_of: date,
    horizons: Sequence[int],
    regressor: Regressor | None = None,
) -> ForecastSeries:
    """Forecast multiple horizons from one date, each with its own model and a lookback window of equal length."""
    requests = [
        ForecastRequest(as_of, horizon, horizon) for horizon in dict.fromkeys(horizons)
    ]
    forecasts = zip(requests, forecast_many(lines, requests, regressor), strict=True)
    columns = ("customer_id", "previous_spend", "predicted_spend")
    customers = union_by_name(
        *(
            df.select(lit(request.horizon_months).alias("horizon_months"), *columns)
            for request, df in forecasts
        )
    )
    totals = customers.groupBy("horizon_months").agg(
        F.sum("predicted_spend").alias("forecast_total")
    )
    return ForecastSeries(
        customers, log_summary("Horizon", totals.orderBy("horizon_months"))
    )
