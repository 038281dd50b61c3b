"""Read invoice lines from xlsx workbooks. Python tasks extract the cells; casting and later steps use Spark SQL."""

import math
from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    length,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendcast.functions.dates import from_serial_days
from spendcast.functions.lines import is_clean, line_amount
from spendcast.functions.numbers import total
from spendcast.operators.cleaning import conform_lines
from spendcast.schemas import DOUBLE, LINE_HEADERS, MONEY, RAW_LINES_SCHEMA, STRING
from spendcast.sources import xlsx
from spendcast.sources.tables import get_input_bytes

# Names of the sheets that contain invoice lines.
YEARLY_SHEETS = ("Year 2009-2010", "Year 2010-2011")

# Roughly 30 seconds of decoding per task.
BYTES_PER_TASK = 16 << 20
# Each split re-parses the file's XML (about a third of the work), so more splits give diminishing returns.
MAX_SPLITS_PER_FILE = 8

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the xlsx files at ``path`` into ``workbook_id``, ``file_name`` and ``content`` columns."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    )
    return files_df.select(
        xxhash64("path").alias("workbook_id"), col("path").alias("file_name"), "content"
    )


def decode_workbooks(
    workbooks_df: DataFrame, sheets: Sequence[str] = YEARLY_SHEETS
) -> DataFrame:
    """Decode each workbook in one pass into a status row (``file_name``, ``status``) and one row per ``sheet`` line.

    Workbooks with status ``unreadable`` or ``missing_sheet`` produce no lines. Columns are matched by header in each
    sheet. Missing cells and columns become null, as do text and invalid numbers in numeric or date columns.
    """
    numeric_columns = [
        field.name for field in RAW_LINES_SCHEMA if field.dataType != STRING
    ]
    decoder = xlsx.SheetDecoder(tuple(sheets), LINE_HEADERS, numeric_columns)
    cells_df = _repartition_workbooks(workbooks_df).mapInArrow(
        decoder, from_arrow_schema(decoder.schema)
    )
    invoice_ts = from_serial_days(
        col("invoice_ts").try_cast(DOUBLE) + col("day_offset")
    )
    return conform_lines(
        cells_df.withColumn("invoice_ts", invoice_ts).drop("day_offset")
    )


def workbook_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the raw lines of all valid workbooks, with their ``workbook_id``."""
    return decoded_df.where(col("status").isNull()).select(
        "workbook_id", *RAW_LINES_SCHEMA.names
    )


def unusable_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return the workbooks that failed to decode, with the failure ``reason``."""
    return decoded_df.where(col("status") != xlsx.OK).select(
        "workbook_id", "file_name", col("status").alias("reason")
    )


def audit_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return each workbook's status and, if it is valid, its row counts, customer count and purchase time range."""
    clean_ts = when(is_clean(), col("invoice_ts"))
    metrics = {
        "raw_rows": count_if(col("status").isNull()),
        "clean_rows": count_if(is_clean()),
        "customers": count_distinct(when(is_clean(), col("customer_id"))),
        "first_ts": F.min(clean_ts),
        "last_ts": F.max(clean_ts),
    }
    status = F.max("status")
    return decoded_df.groupBy("workbook_id").agg(
        status.alias("status"),
        *(
            when(status == xlsx.OK, metric).alias(name)
            for name, metric in metrics.items()
        ),
    )


def find_sheet_overlap(
    decoded_df: DataFrame, count_columns: Mapping[str, str]
) -> DataFrame:
    """Return the distinct lines that appear on both sheets of a workbook, which a union would double-count.

    ``count_columns`` maps each of the two sheets to the output column for a line's occurrence count on that sheet.
    ``doubled_revenue`` is the clean revenue of the occurrences common to both. Country is excluded from the comparison
    because some sheets lack it.
    """
    key_columns = [name for name in RAW_LINES_SCHEMA.names if name != "country"]
    sheet_filters = {
        column: col("sheet") == sheet for sheet, column in count_columns.items()
    }
    revenues = (
        total(line_amount(), where=is_on_sheet & is_clean())
        for is_on_sheet in sheet_filters.values()
    )
    counts_df = decoded_df.groupBy("workbook_id", *key_columns).agg(
        *(
            count_if(is_on_sheet).alias(column)
            for column, is_on_sheet in sheet_filters.items()
        ),
        least(*revenues).cast(MONEY).alias("doubled_revenue"),
    )
    return counts_df.where(least(*sheet_filters) > 0)


def _repartition_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Repartition the files across tasks, splitting any file that exceeds the target size per task.

    Decoding a file costs far more than shuffling it, so this is worthwhile for any input layout. Workbooks are
    already compressed, so the input's size on disk approximates their total size without a scan.
    """
    file_size = length("content")
    total_bytes = (
        get_input_bytes(workbooks_df) or workbooks_df.agg(total(file_size)).first()[0]
    )
    num_tasks = max(
        workbooks_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / BYTES_PER_TASK),
    )
    target_bytes = total_bytes // num_tasks + 1
    files_df = workbooks_df.select(
        "workbook_id",
        "file_name",
        "content",
        least(floor(file_size / target_bytes) + 1, lit(MAX_SPLITS_PER_FILE)).alias(
            "shares"
        ),
    )
    return files_df.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    ).repartition(num_tasks)
