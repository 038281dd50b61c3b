"""Queries that ingest and clean source data."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import cleaning
from spendcast.operators.frames import union_with_origin
from spendcast.plans import ingest
from spendcast.queries.inputs import CUTOFF, ledger
from spendcast.runtime import scratch_folder
from spendcast.sources.exports import parse_records
from spendcast.sources.tables import read_table
from spendcast.sources.workbooks import (
    YEARLY_SHEETS,
    audit_workbooks,
    decode_workbooks,
    find_sheet_overlap,
)


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source workbook and summarize its contents."""
    return audit_workbooks(decode_workbooks(read_table(spark, data_dir, "workbooks")))


def clean_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean lines of all valid workbooks to CSV files with headers and return them."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return ingest.ingest_workbooks(workbooks, scratch_folder(spark, "workbooks")).lines


def workbook_sheet_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines present in both yearly sheets of a workbook, with the revenue a union would double-count."""
    count_columns = dict(
        zip(YEARLY_SHEETS, ("rows_2009_2010", "rows_2010_2011"), strict=True)
    )
    return find_sheet_overlap(
        decode_workbooks(read_table(spark, data_dir, "workbooks")), count_columns
    )


def read_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the web shop's CSV records into typed columns with a status, and quarantine malformed records."""
    parsed = parse_records(read_table(spark, data_dir, "export_records"))
    return ingest.ingest_exports(parsed, scratch_folder(spark, "exports")).drop(
        "file_name", "csv_text"
    )


def stack_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw and late-arriving invoice lines by column name, tagged with their origin but not cleaned."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("invoice_lines", "late_lines")
    }
    return union_with_origin(tables)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales to known customers, with revenue, partitioned by month and return the stored rows."""
    return ingest.store_clean_lines(
        ledger(spark, data_dir), scratch_folder(spark, "clean-lines")
    )


def clean_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean lines to CSV files with headers and read them back as the next stage would."""
    return ingest.hand_off_clean_lines(
        ledger(spark, data_dir), scratch_folder(spark, "clean-csv")
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the line count, customer count, revenue and date range after cleaning."""
    return cleaning.cleaning_summary(ledger(spark, data_dir))


def rejected_lines_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines and aggregate all raw lines by month and cleaning outcome."""
    raw_lines = ledger(spark, data_dir)
    ingest.quarantine_rejected_lines(raw_lines, scratch_folder(spark, "rejected-lines"))
    return cleaning.outcomes_by_month(raw_lines)


def monetary_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose monetary value at the cutoff includes duplicate lines or ignores cancellations."""
    return cleaning.monetary_overstatement(ledger(spark, data_dir), CUTOFF)
