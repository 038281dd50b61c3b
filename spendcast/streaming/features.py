"""Incrementally update customer features from a stream of raw invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions.lines import sold_before
from spendcast.operators.cleaning import clean_lines
from spendcast.operators.features import aggregate_by_customer
from spendcast.operators.frames import union_by_name
from spendcast.plans.incremental import CustomerStore
from spendcast.sources.batches import TableWriter
from spendcast.streaming.sinks import state_on_disk, stream_into


class LiveFeatures(CustomerStore):
    """Customer feature store that deduplicates (customer, invoice) pairs in Spark's state store.

    Each batch looks up only its own invoices. There is no watermark, so late data is never dropped. State is stored
    on disk and distributed by invoice.
    """

    def follow(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that updates the features from raw lines."""
        lines_df = clean_lines(raw_df).where(sold_before(self._end))
        is_before_cutoff = sold_before(self._cutoff)
        amounts_df = lines_df.select(
            "customer_id",
            when(is_before_cutoff, col("invoice_ts")).alias("first_ts"),
            when(is_before_cutoff, col("invoice_ts")).alias("last_ts"),
            when(is_before_cutoff, col("revenue")).alias("monetary"),
            when(~is_before_cutoff, col("revenue")).alias("target_spend"),
        )
        invoices_df = lines_df.where(
            is_before_cutoff & col("invoice").isNotNull()
        ).select("customer_id", "invoice")
        new_invoices_df = invoices_df.dropDuplicates().select(
            "customer_id", lit(1).alias("frequency")
        )
        with state_on_disk(raw_df.sparkSession):
            return stream_into(
                self, union_by_name(amounts_df, new_invoices_df), interval
            )

    def _take_in(self, batch_df: DataFrame, write: TableWriter) -> None:
        self._add_totals(self._hold(aggregate_by_customer(batch_df)), write)
