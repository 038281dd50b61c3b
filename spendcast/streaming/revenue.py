"""Running revenue totals from a stream of raw invoice lines: per day, and per segment and month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions.lines import (
    invoice_day,
    invoice_month,
    is_clean,
    line_amount,
    sold_between,
)
from spendcast.functions.numbers import safe_divide, total
from spendcast.functions.scores import UNKNOWN
from spendcast.operators.cleaning import clean_lines
from spendcast.operators.frames import union_by_name
from spendcast.schemas import DAY, LONG, MONEY, STRING, make_schema
from spendcast.sources.batches import BatchStore, Table, TableWriter
from spendcast.sources.folders import require_consistent_settings
from spendcast.streaming.sinks import stream_into


class DailyRevenue(BatchStore):
    """Track line counts and clean revenue per invoice day.

    Spark keeps the totals in its state store and emits only updated days. There is no watermark, so late data always
    updates its day; state is still limited to one row per calendar day.
    """

    DAYS = Table(
        "days",
        make_schema(invoice_day=DAY, raw_lines=LONG, clean_lines=LONG, revenue=MONEY),
        key=("invoice_day",),
    )

    def follow(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that updates the daily totals from raw lines."""
        daily_totals_df = (
            raw_df.where(col("invoice_ts").isNotNull())
            .groupBy(invoice_day())
            .agg(
                count("*").alias("raw_lines"),
                count_if(is_clean()).alias("clean_lines"),
                total(line_amount(), where=is_clean()).alias("revenue"),
            )
        )
        return stream_into(self, daily_totals_df, interval)

    def totals(self) -> DataFrame:
        """Return one row for each day with at least one invoice line."""
        return self.read(self.DAYS)

    def _take_in(self, batch_df: DataFrame, write: TableWriter) -> None:
        write(self.DAYS, batch_df)


class SegmentActuals(BatchStore):
    """Track monthly actual revenue against each segment's forecast. Consumes raw lines.

    ``segmented_df`` contains the forecast from ``start`` until ``end`` and must not change between runs on the same
    folder. Each batch is pre-aggregated by customer and month before the segment join to avoid skew: joining the
    stream directly would send all lines of a high-volume customer to one task.
    """

    TOTALS = Table(
        "totals",
        make_schema(
            business_segment=STRING,
            invoice_month=DAY,
            line_count=LONG,
            actual_revenue=MONEY,
        ),
        key=("business_segment", "invoice_month"),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        segmented_df: DataFrame,
        start: date,
        end: date,
    ) -> None:
        require_consistent_settings(spark, folder, start=start, end=end)
        super().__init__(spark, folder)
        self._segmented = segmented_df
        self._period = (start, end)

    def progress(self) -> DataFrame:
        """Return the running totals with ``forecast_share``, each total's fraction of its segment's full forecast."""
        # Safe to broadcast: one row per business segment, so four at most.
        forecasts_df = self._segmented.groupBy("business_segment").agg(
            F.sum("predicted_spend").alias("forecast")
        )
        totals_df = self.read(self.TOTALS).join(
            broadcast(forecasts_df), "business_segment", "left"
        )
        return totals_df.withColumn(
            "forecast_share", safe_divide(col("actual_revenue"), col("forecast"))
        ).drop("forecast")

    def _take_in(self, batch_df: DataFrame, write: TableWriter) -> None:
        customer_totals_df = (
            clean_lines(batch_df)
            .where(sold_between(*self._period))
            .groupBy("customer_id", invoice_month())
            .agg(
                count("*").alias("line_count"), F.sum("revenue").alias("actual_revenue")
            )
        )
        updates_df = self._hold(customer_totals_df)
        segments_df = self._segmented.select("customer_id", "business_segment").join(
            updates_df, "customer_id", "left_semi"
        )
        enriched_df = updates_df.join(segments_df, "customer_id", "left").fillna(
            {"business_segment": UNKNOWN}
        )
        sums = [F.sum(name).alias(name) for name in ("line_count", "actual_revenue")]
        write(
            self.TOTALS,
            union_by_name(self.read(self.TOTALS), enriched_df)
            .groupBy(*self.TOTALS.key)
            .agg(*sums),
        )
