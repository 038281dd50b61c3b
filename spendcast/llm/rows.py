"""Select and normalize the columns that operators need, isolating them from other input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

ROW_KEY = ["doc_id", "text_hash"]
"""Composite key that identifies a row even when ids are not unique. Rows that match on both columns are duplicates."""


def text_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``text`` (empty if null), plus the original row as the struct ``row``."""
    text = text_or_empty("text")
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        struct("*").alias("row"),
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return to_keyed_rows(documents).select("doc_id", "text")
