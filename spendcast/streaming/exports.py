"""Parse and clean a stream of CSV records.

All records go to a single file sink partitioned by ``outcome``, so clean lines and quarantined records are written in
the same pass and committed by the same entry in the sink's metadata log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions.lines import KEPT, line_amount, line_outcome
from spendcast.schemas import CLEAN_LINES_SCHEMA, INPUT_SCHEMAS, STRING, make_schema
from spendcast.sources.exports import BAD_VALUE, FIELD_COUNT, OK, parse_records
from spendcast.sources.tables import read_parquet
from spendcast.streaming.sinks import stream_writer

RECORDS_SCHEMA = make_schema(
    INPUT_SCHEMAS["export_records"], CLEAN_LINES_SCHEMA, outcome=STRING
)


def start_export_ingest(
    records_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of export records to the table under ``folder``."""
    is_well_formed = col("status") == OK
    classified_df = parse_records(records_df).withColumns(
        {
            "revenue": line_amount(),
            "csv_text": when(~is_well_formed, col("csv_text")),
            "outcome": when(is_well_formed, line_outcome()).otherwise(col("status")),
        }
    )
    writer = stream_writer(
        classified_df.select(*RECORDS_SCHEMA.names), folder, interval
    )
    return writer.format("parquet").partitionBy("outcome").start(f"{folder}/records")


def read_ingested_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the clean lines ingested so far, with their ``record_id``."""
    records_df = read_parquet(spark, f"{folder}/records", RECORDS_SCHEMA)
    return records_df.where(col("outcome") == KEPT).select(
        "record_id", *CLEAN_LINES_SCHEMA.names
    )


def read_quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the malformed records ingested so far, with their source file, original text and failure reason."""
    records_df = read_parquet(spark, f"{folder}/records", RECORDS_SCHEMA)
    return records_df.where(col("outcome").isin(FIELD_COUNT, BAD_VALUE)).drop(
        *CLEAN_LINES_SCHEMA.names
    )
