"""Customer spend forecasts and segments from raw invoice lines, on Apache Spark.

The top-level API covers the pipeline from raw lines to a published table; see the subpackages for everything else.
"""

from spendcast.errors import SpendcastError
from spendcast.models.evaluation import fit_with_holdout
from spendcast.models.spend import boosted_trees, fit_spend_model, predict_spend
from spendcast.operators.accuracy import regression_metrics
from spendcast.operators.cleaning import clean_lines, conform_lines
from spendcast.operators.features import labelled_features, rfm_snapshot
from spendcast.operators.reports import revenue_by_segment, top_customers
from spendcast.operators.segments import decile_segments, percentile_segments
from spendcast.plans.batch_run import Run, run_batch
from spendcast.plans.forecasting import forecast_page, run_forecast
from spendcast.sources.databases import DatabaseTable

__all__ = [
    "DatabaseTable",
    "Run",
    "SpendcastError",
    "boosted_trees",
    "clean_lines",
    "conform_lines",
    "decile_segments",
    "fit_spend_model",
    "fit_with_holdout",
    "forecast_page",
    "labelled_features",
    "percentile_segments",
    "predict_spend",
    "regression_metrics",
    "revenue_by_segment",
    "rfm_snapshot",
    "run_batch",
    "run_forecast",
    "top_customers",
]
