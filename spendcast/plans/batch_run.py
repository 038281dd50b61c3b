"""Batch pipeline: clean, features, score, publish. An interrupted run resumes after its last completed stage."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import Regressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from spendcast.functions.numbers import total
from spendcast.models.evaluation import fit_with_holdout
from spendcast.operators.cleaning import clean_lines, cleaning_summary
from spendcast.operators.features import (
    labelled_features,
    retention_rate,
    window_summary,
)
from spendcast.operators.frames import union_by_name
from spendcast.operators.segments import decile_segments
from spendcast.plans.publishing import publish
from spendcast.runtime import log, log_summary
from spendcast.schemas import MONEY, PREDICTIONS_SCHEMA
from spendcast.sources.csv_files import write_csv
from spendcast.sources.folders import Folder, require_consistent_settings
from spendcast.sources.serving import ServingTable
from spendcast.sources.workbooks import (
    decode_workbooks,
    unusable_workbooks,
    workbook_lines,
)

# Adds a ``predicted_spend`` column to labelled features.
Scorer = Callable[[DataFrame], DataFrame]


def make_model_scorer(regressor: Regressor | None = None) -> Scorer:
    """Return a scorer that trains a spend model on 80% of customers and reports metrics on the holdout set."""
    return lambda features: fit_with_holdout(features, regressor).scored


def make_external_scorer(predictions: DataFrame) -> Scorer:
    """Return a scorer that joins external predictions. Customers without a prediction are not published."""
    return lambda features: features.join(predictions, "customer_id")


class Run:
    """A single attempt of the batch job, checkpointed in ``folder``. Use a new folder for new input.

    Each attempt writes to its own paths and marks a stage complete only after its output is fully written, so
    partial output from an interrupted attempt is never read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, cutoff: date, end: date
    ) -> None:
        require_consistent_settings(spark, folder, cutoff=cutoff, end=end)
        self.spark = spark
        self.folder = folder
        self.cutoff = cutoff
        self.end = end
        attempts = Folder(spark, f"{folder}/_runs")
        self.number = len(attempts.markers()) + 1
        attempts.mark(str(self.number))
        self._progress = Folder(spark, f"{folder}/_finished")
        self.finished_in = {
            stage: int(run)
            for stage, run in (marker.split("=") for marker in self._progress.markers())
        }

    def path(self, stage: str) -> str:
        """Return the existing output path if ``stage`` is complete, otherwise the path for this attempt."""
        return f"{self.folder}/{stage}/run-{self.finished_in.get(stage, self.number)}"

    def once(self, stage: str, action: Callable[[], object]) -> None:
        """Run ``action`` and mark ``stage`` complete, unless any attempt has already completed it."""
        if stage in self.finished_in:
            log.info("Stage %s: reused from run %d", stage, self.finished_in[stage])
            return
        action()
        self._progress.mark(f"{stage}={self.number}")
        self.finished_in[stage] = self.number
        log.info("Stage %s: finished in run %d", stage, self.number)

    def output(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the output of ``stage``, computing and writing it first if the stage is not complete."""
        self.once(stage, lambda: compute().write.parquet(self.path(stage)))
        return self.spark.read.parquet(self.path(stage))


@dataclass(frozen=True)
class BatchOutputs:
    """Outputs of the four stages and the attempt number in which each completed."""

    clean: DataFrame
    features: DataFrame
    score: DataFrame
    publish: DataFrame
    finished_in: dict[str, int]

    def reconcile(self) -> DataFrame:
        """Return row count, customer count and historical revenue per stage, to show where data was dropped."""
        revenue_cols = {
            "clean": "revenue",
            "features": "monetary",
            "score": "monetary",
            "publish": "monetary",
        }
        stage_metrics = (
            getattr(self, stage).agg(
                lit(stage).alias("stage"),
                lit(self.finished_in[stage]).alias("finished_in_run"),
                count("*").alias("row_count"),
                count_distinct("customer_id").alias("customers"),
                total(col(revenue_col).cast(MONEY)).alias("revenue"),
            )
            for stage, revenue_col in revenue_cols.items()
        )
        return union_by_name(*stage_metrics)


def run_batch(
    raw: DataFrame, run: Run, table: ServingTable, scorer: Scorer | None = None
) -> BatchOutputs:
    """Run the pipeline on raw invoice lines and publish the predictions to ``table``.

    Predictions are also written as CSV with headers to ``predictions`` under the run's folder. If a stage fails, the
    exception propagates and nothing is published.
    """
    scorer = scorer or make_model_scorer()

    def clean() -> DataFrame:
        log_summary("Cleaning", cleaning_summary(raw))
        return clean_lines(raw)

    def build_features() -> DataFrame:
        log_summary("Period", window_summary(lines, run.cutoff, run.end))
        return labelled_features(lines, run.cutoff, run.end)

    def export_and_publish() -> None:
        write_csv(segmented.to(PREDICTIONS_SCHEMA), f"{run.folder}/predictions")
        publish(segmented, table)

    lines = run.output("clean", clean)
    features = run.output("features", build_features)
    log_summary("Baseline retention", retention_rate(features))
    segmented = run.output("score", lambda: decile_segments(scorer(features)))
    run.once("publish", export_and_publish)
    return BatchOutputs(
        lines, features, segmented, table.read(run.spark), dict(run.finished_in)
    )


def run_batch_from_workbooks(
    workbooks: DataFrame, run: Run, table: ServingTable, scorer: Scorer | None = None
) -> BatchOutputs:
    """Decode workbooks in an initial stage that records each one's status, then call :func:`run_batch`."""
    decoded = run.output("decode", lambda: decode_workbooks(workbooks))
    log_summary(
        "Workbooks set aside", unusable_workbooks(decoded).groupBy("reason").count()
    )
    return run_batch(workbook_lines(decoded), run, table, scorer)
