"""Jobs that ingest raw data, write clean invoice lines and quarantine invalid input."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when

from spendcast.functions.dates import timestamp_ntz_literal, truncate_to_month
from spendcast.functions.lines import invoice_month, sold_between
from spendcast.operators.cleaning import clean_lines, cleaning_summary, rejected_lines
from spendcast.runtime import log, log_summary
from spendcast.schemas import (
    CLEAN_LINES_SCHEMA,
    MONTHLY_LINES_SCHEMA,
    STRING,
    make_schema,
)
from spendcast.sources import exports
from spendcast.sources.csv_files import read_csv, read_header, store_csv, write_csv
from spendcast.sources.tables import read_parquet, write_parquet, write_partitioned
from spendcast.sources.workbooks import (
    decode_workbooks,
    unusable_workbooks,
    workbook_lines,
)


@dataclass(frozen=True)
class CleanedWorkbooks:
    """Clean lines, quarantined workbooks, and the cleaning summary."""

    lines: DataFrame
    unusable: DataFrame
    summary: Row


def ingest_workbooks(workbooks: DataFrame, folder: str) -> CleanedWorkbooks:
    """Ingest workbooks, overwriting ``clean_lines`` (CSV with headers) and ``unusable_workbooks`` under ``folder``.

    Decoding is by far the most expensive step, so its output is materialized as ``decoded`` and reused downstream.
    """
    decoded = write_parquet(decode_workbooks(workbooks), f"{folder}/decoded")
    quarantined = write_parquet(
        unusable_workbooks(decoded).hint("rebalance"), f"{folder}/unusable_workbooks"
    )
    raw = workbook_lines(decoded)
    lines = clean_lines(raw)
    write_csv(lines, f"{folder}/clean_lines")
    (summary,) = log_summary("Cleaning", cleaning_summary(raw))
    log.info("Workbooks set aside: %d", quarantined.count())
    return CleanedWorkbooks(lines, quarantined, summary)


def ingest_exports(parsed_records: DataFrame, path: str) -> DataFrame:
    """Write parsed CSV records in a single pass, partitioned by ``status``.

    Partitions other than ``ok`` hold quarantined records; only those retain the original CSV text.
    """
    original_text = when(col("status") != exports.OK, col("csv_text"))
    return write_parquet(
        parsed_records.withColumn("csv_text", original_text), path, "status"
    )


def store_clean_lines(raw: DataFrame, path: str) -> DataFrame:
    """Clean ``raw`` and overwrite the table at ``path``, partitioned by ``invoice_month``."""
    return write_partitioned(
        clean_lines(raw).withColumn("invoice_month", invoice_month()),
        path,
        "invoice_month",
    )


def read_clean_lines(
    spark: SparkSession, path: str, period: tuple[date, date] | None = None
) -> DataFrame:
    """Read the clean lines, optionally filtered to a (start, end) ``period`` with partition pruning by month."""
    lines = read_parquet(spark, path, MONTHLY_LINES_SCHEMA)
    if period is None:
        return lines
    first_month, last_month = (
        truncate_to_month(timestamp_ntz_literal(bound)) for bound in period
    )
    return lines.where(
        col("invoice_month").between(first_month, last_month) & sold_between(*period)
    )


def hand_off_clean_lines(raw: DataFrame, path: str) -> DataFrame:
    """Clean ``raw``, write it as CSV with headers, overwriting ``path``, and read the result back."""
    return store_csv(clean_lines(raw), path, CLEAN_LINES_SCHEMA, free_text=True)


def is_clean_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the CSV header has all clean-line columns, indicating library output rather than a shop export."""
    return set(CLEAN_LINES_SCHEMA.names) <= set(read_header(spark, path))


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read clean lines written by :func:`hand_off_clean_lines` or :func:`ingest_workbooks`, dropping extra columns."""
    column_types = {field.name: field.dataType for field in CLEAN_LINES_SCHEMA}
    schema = make_schema(
        **{name: column_types.get(name, STRING) for name in read_header(spark, path)}
    )
    return read_csv(spark, path, schema, free_text=True).select(
        *CLEAN_LINES_SCHEMA.names
    )


def quarantine_rejected_lines(raw: DataFrame, path: str) -> DataFrame:
    """Write all lines rejected during cleaning, partitioned by the rule that rejected them."""
    return write_partitioned(rejected_lines(raw), path, "outcome")
