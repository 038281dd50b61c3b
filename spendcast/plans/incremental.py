"""Tables that are updated incrementally, one batch at a time, instead of being rebuilt.

Batches are idempotent by name: a name that has already been applied is skipped. An interrupted batch is safe to
retry, and batches may arrive in any order.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from spendcast.errors import InvalidRequestError
from spendcast.functions.dates import timestamp_ntz_literal, validate_date_order
from spendcast.functions.lines import invoice_month
from spendcast.functions.numbers import total
from spendcast.operators.cleaning import clean_lines
from spendcast.operators.features import (
    aggregate_by_customer,
    aggregate_by_invoice,
    filter_known_customers,
    with_recency_and_tenure,
)
from spendcast.operators.frames import union_by_name
from spendcast.operators.uploads import (
    get_latest_uploads,
    filter_valid_uploads,
    validate_uploads,
)
from spendcast.schemas import (
    DAY,
    DOUBLE,
    INPUT_SCHEMAS,
    LABELLED_FEATURES_SCHEMA,
    LONG,
    MONEY,
    MONTHLY_LINES_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from spendcast.sources.batches import BatchStore, Table, TableWriter
from spendcast.sources.folders import get_or_init_setting, require_consistent_settings

LEDGER_BATCH = "ledger"


def iter_delivery_batches(late_lines: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield one named batch of late-arriving lines per ``delivered_on`` date, oldest first."""
    delivery_dates = sorted(
        row.delivered_on
        for row in late_lines.select("delivered_on").distinct().collect()
    )
    for delivery_date in delivery_dates:
        yield f"delivery-{delivery_date}", late_lines.where(
            col("delivered_on") == delivery_date
        )


def iter_upload_batches(
    uploads: DataFrame, max_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split all uploads into at most ``max_batches`` named batches by ``upload_id`` range, in arrival order."""
    min_id, max_id = uploads.agg(F.min("upload_id"), F.max("upload_id")).first()
    if min_id is None:
        return
    step = (max_id - min_id) // max_batches + 1
    for start_id in range(min_id, max_id + 1, step):
        end_id = min(start_id + step - 1, max_id)
        yield f"uploads-{start_id}-{end_id}", uploads.where(
            col("upload_id").between(start_id, end_id)
        )


class LineStore(BatchStore):
    """Append-only store of clean lines, partitioned by month. Ingests raw lines, resolving columns by name."""

    LINES = Table(
        "lines",
        make_schema(MONTHLY_LINES_SCHEMA, delivered_on=DAY, channel=STRING),
        partition_by="invoice_month",
        no_dictionary=("invoice", "invoice_ts", "customer_id"),
    )

    def lines(self) -> DataFrame:
        """Return all stored lines. Filtering on ``invoice_month`` enables partition pruning."""
        return self.read(self.LINES)

    def monthly_totals(self) -> DataFrame:
        """Return monthly line count, customer count and revenue, plus the lines and revenue from late deliveries."""
        is_late = col("delivered_on").isNotNull()
        return (
            self.lines()
            .groupBy("invoice_month")
            .agg(
                count("*").alias("line_count"),
                count_distinct("customer_id").alias("customers"),
                F.sum("revenue").alias("revenue"),
                count_if(is_late).alias("added_lines"),
                total("revenue", where=is_late).alias("added_revenue"),
            )
        )

    def _take_in(self, batch_df: DataFrame, write: TableWriter) -> None:
        write(
            self.LINES,
            clean_lines(batch_df).withColumn("invoice_month", invoice_month()),
        )


class CustomerStore(BatchStore):
    """Incrementally maintained customer features, equivalent to a full rebuild from all raw lines ingested so far.

    With ``cutoff`` and ``end`` the features are labelled; without them, they cover all lines and stay up to date.

    Timestamps and amounts are merged with min, max and sum. Frequency is not additive because an invoice can span
    batches, so subclasses must track the invoices already seen. Customers first seen after the cutoff are also
    tracked, since a late-arriving line may reveal a purchase before it.
    """

    CUSTOMERS = Table(
        "customers",
        make_schema(
            customer_id=LONG,
            first_ts=TIMESTAMP_NTZ,
            last_ts=TIMESTAMP_NTZ,
            monetary=MONEY,
            target_spend=MONEY,
            frequency=LONG,
        ),
        key=("customer_id",),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cutoff: date = date.max,
        end: date = date.max,
    ) -> None:
        validate_date_order(cutoff, end)
        require_consistent_settings(spark, folder, cutoff=cutoff, end=end)
        super().__init__(spark, folder)
        self._cutoff, self._end = cutoff, end

    def features(
        self, *, as_of: date | None = None, through: str | None = None
    ) -> DataFrame:
        """Return the features, including ``first_ts`` and ``last_ts``, as of batch ``through`` (default: latest).

        Recency and tenure are computed relative to ``as_of``, which is required if the store has no cutoff.
        """
        as_of = as_of or self._cutoff
        if as_of == date.max:
            raise InvalidRequestError(
                "a store without a cutoff needs a date to measure recency and tenure up to"
            )
        return with_recency_and_tenure(
            filter_known_customers(self.read(self.CUSTOMERS, through=through)),
            timestamp_ntz_literal(as_of),
        )

    def changes_since(self, batch_name: str) -> DataFrame:
        """Return labelled features with ``change_kind``: ``new``, ``updated`` or ``unchanged`` since ``batch_name``."""
        values = struct(*LABELLED_FEATURES_SCHEMA.names[1:])
        previous = self.features(through=batch_name).select(
            "customer_id", values.alias("before")
        )
        change_kind = (
            when(col("before").isNull(), "new")
            .when(col("before") == values, "unchanged")
            .otherwise("updated")
        )
        joined = self.features().join(previous, "customer_id", "left")
        return joined.select(
            *LABELLED_FEATURES_SCHEMA.names, change_kind.alias("change_kind")
        )

    def _add_totals(self, partial_aggs: DataFrame, write: TableWriter) -> None:
        """Merge materialized partial aggregates into the customer table. ``frequency`` must count only new invoices."""
        existing = self.read(
            self.CUSTOMERS, matching=partial_aggs.select("customer_id").distinct()
        )
        write(
            self.CUSTOMERS, aggregate_by_customer(union_by_name(existing, partial_aggs))
        )


class FeatureStore(CustomerStore):
    """Customer features built from an initial ledger and subsequent deliveries of raw lines.

    Distinct (customer, invoice) pairs are bucketed so deliveries can be joined without shuffling the stored side. A
    customer's invoices are never collected in a single task. A new store defaults to one bucket per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cutoff: date = date.max,
        end: date = date.max,
        buckets: int = 0,
    ) -> None:
        super().__init__(spark, folder, cutoff, end)
        buckets = get_or_init_setting(
            spark, folder, "buckets", buckets or spark.sparkContext.defaultParallelism
        )
        self.invoices = Table(
            "invoices", make_schema(customer_id=LONG, invoice=STRING), buckets=buckets
        )

    def unseen(self, invoices: DataFrame) -> DataFrame:
        """Return the (``customer_id``, ``invoice``) pairs not seen in any previous batch."""
        return invoices.join(
            self.read(self.invoices, matching=invoices), invoices.columns, "left_anti"
        )

    def _take_in(self, batch_df: DataFrame, write: TableWriter) -> None:
        incoming = self._hold(
            aggregate_by_invoice(clean_lines(batch_df), self._cutoff, self._end)
        )
        invoices = incoming.select("customer_id", "invoice").where(
            col("invoice").isNotNull()
        )
        new_invoices = write(self.invoices, self.unseen(invoices))
        self._add_totals(
            union_by_name(incoming, new_invoices.withColumn("frequency", lit(1))), write
        )


class ScoreStore(BatchStore):
    """Latest prediction per customer key. Upserts valid score uploads and quarantines invalid ones.

    Precedence depends on run date and upload ID, not processing order, so replays are idempotent even under a new name.
    """

    SCORES = Table(
        "scores",
        make_schema(
            customer_key=STRING, run_date=DAY, upload_id=LONG, predicted_spend=DOUBLE
        ),
        key=("customer_key",),
    )
    QUARANTINE = Table(
        "quarantine",
        make_schema(INPUT_SCHEMAS["score_uploads"], reason=STRING),
        key=("upload_id",),
    )

    def scores(self) -> DataFrame:
        """Return the latest score for each customer key with a valid upload."""
        return self.read(self.SCORES)

    def quarantine(self) -> DataFrame:
        """Return one row per invalid upload, with its rejection ``reason``."""
        return self.read(self.QUARANTINE)

    def _take_in(self, batch_df: DataFrame, write: TableWriter) -> None:
        invalid_uploads = validate_uploads(batch_df).where(col("reason").isNotNull())
        write(
            self.QUARANTINE,
            invalid_uploads.select(*self.QUARANTINE.schema.names).distinct(),
        )
        incoming = self._hold(get_latest_uploads(filter_valid_uploads(batch_df)))
        existing = self.read(self.SCORES, matching=incoming.select("customer_key"))
        write(self.SCORES, get_latest_uploads(union_by_name(existing, incoming)))
