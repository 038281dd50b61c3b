"""Refresh published predictions with late-arriving data, reusing the model trained on the initial ledger."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import Regressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from spendcast.errors import InvalidRequestError
from spendcast.models.evaluation import fit_with_holdout
from spendcast.models.spend import predict_spend
from spendcast.operators.segments import decile_segments
from spendcast.plans.batch_run import Run
from spendcast.plans.incremental import (
    LEDGER_BATCH,
    FeatureStore,
    iter_delivery_batches,
)
from spendcast.plans.publishing import publish
from spendcast.runtime import log_summary
from spendcast.schemas import LABELLED_FEATURES_SCHEMA, SNAPSHOT_SCHEMA
from spendcast.sources.serving import ServingTable


class PublishedPredictions:
    """Manages the features, model and releases backing ``table``, all stored under ``folder``.

    Each release is versioned by the number of batches it includes. Completed steps are checkpointed, so methods are
    idempotent: calling one again resumes interrupted work and is otherwise a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cutoff: date,
        end: date,
        table: ServingTable,
    ) -> None:
        self._run = Run(spark, folder, cutoff, end)
        self._store = FeatureStore(spark, f"{folder}/merged_features", cutoff, end)
        self._table = table

    @property
    def is_started(self) -> bool:
        """Whether the initial release has been published, after which the ledger is no longer needed."""
        return "publish-1" in self._run.finished_in

    def start(self, ledger: DataFrame, regressor: Regressor | None = None) -> None:
        """Store the ledger's features, train and save a model on an 80% split, and publish its predictions."""

        def train() -> None:
            fit_with_holdout(self._features(1), regressor).model.save(
                self._run.path("model")
            )

        self._store.apply(LEDGER_BATCH, ledger)
        self._run.once("model", train)
        self._release(1)

    def take_in(self, late_lines: DataFrame) -> DataFrame:
        """Merge new deliveries, rescore with the saved model, publish, and return old and new results per customer.

        Old values come from the initial ledger-only release and are null for customers who were not in it.
        """
        if not self.is_started:
            raise InvalidRequestError(
                "the ledger must be published before late deliveries can be"
            )
        for batch_name, lines in iter_delivery_batches(late_lines):
            self._store.apply(batch_name, lines)

        def get_results(num_batches: int, prefix: str, *columns: str) -> DataFrame:
            renames = {
                "predicted_spend": f"{prefix}_prediction",
                "business_segment": f"{prefix}_segment",
            }
            return (
                self._release(num_batches)
                .select(*columns, *renames)
                .withColumnsRenamed(renames)
            )

        old = get_results(1, "old", "customer_id")
        new = get_results(len(self._store.applied), "new", *SNAPSHOT_SCHEMA.names)
        joined = new.join(old, "customer_id", "left")
        change_counts = joined.agg(
            count_if(col("old_prediction").isNull()).alias("new_customers"),
            count_if(col("old_prediction") != col("new_prediction")).alias(
                "changed_predictions"
            ),
            count_if(col("old_segment") != col("new_segment")).alias(
                "changed_segments"
            ),
        )
        log_summary("Since the ledger", change_counts)
        return joined.select(
            *SNAPSHOT_SCHEMA.names,
            "old_prediction",
            "new_prediction",
            "old_segment",
            "new_segment",
        )

    def _features(self, num_batches: int) -> DataFrame:
        return self._store.features(
            through=self._store.applied[num_batches - 1]
        ).select(*LABELLED_FEATURES_SCHEMA.names)

    def _release(self, num_batches: int) -> DataFrame:
        def score() -> DataFrame:
            return decile_segments(
                predict_spend(
                    PipelineModel.load(self._run.path("model")),
                    self._features(num_batches),
                )
            )

        segmented = self._run.output(f"score-{num_batches}", score)
        self._run.once(
            f"publish-{num_batches}", lambda: publish(segmented, self._table)
        )
        return segmented
