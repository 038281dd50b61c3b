"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is persisted.

A stage takes ``(spark, docs, sf_dir)``. All but the last preserve their input columns, including arbitrary extra
columns and their nulls. Every stage processes texts without truncation and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from spendcast.llm.exact_copies import drop_exact_duplicates
from spendcast.llm.jaccard_join import drop_near_duplicates
from spendcast.llm.language import fit_language_model, filter_by_language
from spendcast.llm.packing import pack_documents
from spendcast.llm.passages import remove_repeated_passages
from spendcast.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_VOCABULARY,
    SEQUENCE_LENGTH,
    is_held_out,
    read_corpus_table,
)
from spendcast.llm.tokenizing import resolve_tokenizer_path
from spendcast.runtime import scratch_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter to documents that match a language learned from the labelled documents.

    Texts that are null, empty or have no letters are dropped. Labels and ids are optional; if no document is labelled,
    all texts with a letter are kept. Duplicate rows get the same result, and a tie between languages never drops a row.
    """
    return filter_by_language(docs, fit_language_model(docs.where(~is_held_out())))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep a single row with the largest id.

    Null text is treated as empty. Rows with a null id are kept.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the smallest id in each cluster of near duplicates.

    The similarity threshold of 0.75 is inclusive. Rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages seen in an earlier document, drop documents this empties, and recompute ``n_chars``.

    Rows with a null id keep their text, and duplicate rows get the same edits. Null text stays null, as does its length.
    """
    return remove_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a training sequence.

    Every row is packed, including duplicates. Null or empty text produces only the end-of-document token.
    """
    chunks = pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_VOCABULARY),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LENGTH,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, writing each output as Parquet to the shared scratch folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
