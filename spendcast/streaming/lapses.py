"""Customer inactivity alerts that are updated or retracted when late data arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lead,
    lit,
    make_dt_interval,
    struct,
    unix_date,
)

from spendcast.errors import InvalidRequestError
from spendcast.functions.dates import timestamp_ntz_literal
from spendcast.functions.lines import invoice_day, sold_before
from spendcast.operators.cleaning import clean_lines
from spendcast.operators.frames import union_by_name
from spendcast.schemas import BOOLEAN, LONG, TIMESTAMP_NTZ, make_schema
from spendcast.sources.batches import BatchStore, Table, TableWriter
from spendcast.sources.folders import require_consistent_settings

LAPSE_DAYS = 180


class LapseAlerts(BatchStore):
    """Track gaps longer than ``lapse_days`` between a purchase and the next one (or ``as_of``). Consumes raw lines.

    Purchases are bucketed into tumbling windows of ``lapse_days`` (the ``stretch`` column). A lapse cannot fit within
    one window, so only each customer's first and last purchase per window are stored: a few rows per year, regardless
    of purchase frequency. Each batch recomputes lapses for its customers and writes only new, changed or withdrawn
    alerts.

    ``as_of`` may advance between runs; see :meth:`recheck`. Lines on or after ``until`` are permanently dropped.
    """

    STRETCHES = Table(
        "stretches",
        make_schema(
            customer_id=LONG,
            stretch=LONG,
            first_ts=TIMESTAMP_NTZ,
            last_ts=TIMESTAMP_NTZ,
        ),
        key=("customer_id", "stretch"),
    )
    ALERTS = Table(
        "alerts",
        make_schema(
            customer_id=LONG,
            last_purchase_ts=TIMESTAMP_NTZ,
            returned_ts=TIMESTAMP_NTZ,
            withdrawn=BOOLEAN,
        ),
        key=("customer_id", "last_purchase_ts"),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        *,
        lapse_days: int = LAPSE_DAYS,
        until: date = date.max,
    ) -> None:
        if lapse_days < 1:
            raise InvalidRequestError(
                f"a lapse must last at least a day, got {lapse_days}"
            )
        require_consistent_settings(spark, folder, lapse_days=lapse_days, until=until)
        super().__init__(spark, folder)
        self._as_of = as_of
        self._lapse_days = lapse_days
        self._until = until

    def lapses(self, customers_df: DataFrame | None = None) -> DataFrame:
        """Return non-withdrawn lapses, optionally only for ``customers_df``. ``returned_ts`` is null while ongoing."""
        return (
            self.read(self.ALERTS, matching=customers_df)
            .where(~col("withdrawn"))
            .drop("withdrawn")
        )

    def withdrawn(self) -> DataFrame:
        """Return previously raised alerts that were invalidated by late data."""
        return self.read(self.ALERTS).where("withdrawn").select(*self.ALERTS.key)

    def recheck(self) -> None:
        """Raise alerts that became due because ``as_of`` advanced, even without new data."""

        def recompute_all_alerts(write: TableWriter) -> None:
            windows_df = self.read(self.STRETCHES)
            write(self.STRETCHES, windows_df.where(lit(False)))
            write(
                self.ALERTS, self._changes(self.lapses(), self._find_lapses(windows_df))
            )

        self._once(f"recheck-{self._as_of}", recompute_all_alerts)

    def _take_in(self, batch_df: DataFrame, write: TableWriter) -> None:
        window_index = floor(unix_date(invoice_day()) / self._lapse_days).alias(
            "stretch"
        )
        batch_windows_df = (
            clean_lines(batch_df)
            .where(sold_before(self._until))
            .groupBy("customer_id", window_index)
            .agg(
                F.min("invoice_ts").alias("first_ts"),
                F.max("invoice_ts").alias("last_ts"),
            )
        )
        updates_df = self._hold(batch_windows_df)
        customers_df = updates_df.select("customer_id")
        merged_df = (
            union_by_name(self.read(self.STRETCHES, matching=customers_df), updates_df)
            .groupBy(*self.STRETCHES.key)
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        )
        recomputed_df = self._find_lapses(write(self.STRETCHES, merged_df))
        write(self.ALERTS, self._changes(self.lapses(customers_df), recomputed_df))

    def _find_lapses(self, windows_df: DataFrame) -> DataFrame:
        next_purchase = lead("first_ts").over(
            Window.partitionBy("customer_id").orderBy("stretch")
        )
        gaps_df = windows_df.select(
            "customer_id",
            col("last_ts").alias("last_purchase_ts"),
            next_purchase.alias("returned_ts"),
        )
        gap_duration = coalesce(
            "returned_ts", timestamp_ntz_literal(self._as_of)
        ) - col("last_purchase_ts")
        return gaps_df.where(gap_duration > make_dt_interval(lit(self._lapse_days)))

    def _changes(self, existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
        join_keys = list(self.ALERTS.key)
        before_df = existing_df.select(
            *join_keys, struct("returned_ts").alias("before")
        )
        after_df = recomputed_df.select(
            *join_keys, struct("returned_ts").alias("after")
        )
        changed_df = before_df.join(after_df, join_keys, "full").where(
            ~col("before").eqNullSafe(col("after"))
        )
        return changed_df.select(
            *join_keys, "after.returned_ts", col("after").isNull().alias("withdrawn")
        )
