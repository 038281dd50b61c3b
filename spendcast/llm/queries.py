"""Queries that run the corpus operators with production settings. Each takes ``(spark, data_dir)``.

Input tables are read from ``data_dir`` and vocabularies from ``TOKENIZER_DIR``. Token ids and decoded bytes are
reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from spendcast.llm.byte_pairs import encode_and_decode
from spendcast.llm.exact_copies import find_exact_duplicates
from spendcast.llm.html_text import extract_main_text
from spendcast.llm.jaccard_join import jaccard_join
from spendcast.llm.language import fit_language_model, identify_languages
from spendcast.llm.near_vectors import find_near_duplicate_vectors
from spendcast.llm.packing import pack_documents
from spendcast.llm.passages import find_repeated_passages
from spendcast.llm.token_files import read_token_store, write_token_store
from spendcast.llm.tokenizing import resolve_tokenizer_path
from spendcast.llm.url_filter import UrlRule, apply_url_rules
from spendcast.runtime import scratch_folder

END_OF_DOCUMENT_ID = 2
SEQUENCE_LENGTH = 1024
PACKING_VOCABULARY = "byte_bpe_50k.json"
STORE_VOCABULARY = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    UrlRule.for_site("allow", "com"),
    UrlRule.for_site("block", "example.com", "/en/"),
    UrlRule.for_site("allow", "www.example.com", "/en/"),
    UrlRule.for_site("block", "net", "/es/"),
    UrlRule.for_site("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from language model training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL rules and return an allow or block verdict for each page."""
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        documents,
        resolve_tokenizer_path(PACKING_VOCABULARY),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LENGTH,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store and read them back."""
    documents = read_corpus_table(spark, data_dir, "documents")
    store_dir = scratch_folder(spark, "tokens")
    write_token_store(
        documents,
        store_dir,
        resolve_tokenizer_path(STORE_VOCABULARY),
        END_OF_DOCUMENT_ID,
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual BPE vocabulary."""
    documents = read_corpus_table(spark, data_dir, "documents")
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS)
    return encode_and_decode(documents, ranks_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that also occur in a lower-id document and report the removed spans."""
    return find_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster and whether deduplication retains it."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))
