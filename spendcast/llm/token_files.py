"""Store a corpus as a single stream of token ids in compressed binary files, with random access for training.

A store is a directory of shard files plus a Parquet manifest of each shard's offset in the stream. Shard layout::

    magic: 8 bytes | documents: u64 | blocks: u64
    block start offsets, then the final end offset: u64 | per document, id: i64, has id: u8, token count: u64
    patched frame-of-reference blocks (see :mod:`spendcast.llm.frame_of_reference`)

Each task attempt writes to unique file names and the manifest lists only output that Spark committed, so lost executors
and speculative tasks can leave orphaned files but cannot corrupt the store.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from spendcast.errors import InvalidRequestError, ConfigConflictError
from spendcast.llm.arrays import RaggedArray, slice_batches
from spendcast.llm.frame_of_reference import BLOCK_SIZE, decode_blocks, encode_blocks
from spendcast.llm.jobs import Columns, resolve_arrow_uri, map_batches
from spendcast.llm.rows import select_id_and_text
from spendcast.llm.tokenizing import DocumentEncoder
from spendcast.operators.ranking import rank_rows
from spendcast.runtime import materialize
from spendcast.sources.folders import Folder

MANIFEST_SCHEMA = (
    "file string, start long, n_tokens long, n_documents long, n_bytes long"
)
SHARD_TOKENS = 1 << 21
TOKENS_PER_READER = 1 << 25

_MAGIC = b"PFORTOK1"
_HEADER_DTYPE = np.dtype([("magic", "S8"), ("documents", "<i8"), ("blocks", "<i8")])
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


class ShardReader:
    """Random-access reader for an open shard file. Reads only the requested ranges."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        magic, self._documents, num_blocks = self._read(0, 1, _HEADER_DTYPE)[0].tolist()
        if magic != _MAGIC:
            raise InvalidRequestError("not a token shard")
        self._documents_at = (
            _HEADER_DTYPE.itemsize + (num_blocks + 1) * _OFFSET_DTYPE.itemsize
        )
        self._blocks_at = (
            self._documents_at + self._documents * _DOCUMENT_DTYPE.itemsize
        )

    def documents(self) -> tuple[pa.Array, RaggedArray]:
        """Read the id and tokens of every document."""
        table = self._read(self._documents_at, self._documents, _DOCUMENT_DTYPE)
        tokens = RaggedArray.of_lengths(
            self.tokens(0, int(table["n_tokens"].sum())), table["n_tokens"]
        )
        return pa.array(table["doc_id"].copy(), mask=~table["has_id"]), tokens

    def tokens(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` token ids from token offset ``start`` in the shard, using the block index to seek."""
        first_block, skip = divmod(start, BLOCK_SIZE)
        offsets = self._read(
            _HEADER_DTYPE.itemsize + first_block * _OFFSET_DTYPE.itemsize,
            -(-(skip + count) // BLOCK_SIZE) + 1,
            _OFFSET_DTYPE,
        )
        content = self._read(
            self._blocks_at + int(offsets[0]),
            int(offsets[-1] - offsets[0]),
            np.dtype(np.uint8),
        )
        return decode_blocks(RaggedArray(content, offsets - offsets[0]))[
            skip : skip + count
        ]

    def _read(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * dtype.itemsize, offset), dtype, count
        )


def serialize_shard(doc_ids: pa.Array, tokens: RaggedArray, percentile: float) -> bytes:
    """Serialize the documents to the shard file format."""
    blocks = encode_blocks(tokens.values, percentile)
    table = np.zeros(len(tokens), _DOCUMENT_DTYPE)
    table["doc_id"], table["n_tokens"] = doc_ids.fill_null(0).to_numpy(), tokens.lengths
    table["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    header = np.array([(_MAGIC, len(tokens), len(blocks))], _HEADER_DTYPE)
    return b"".join(
        part.tobytes()
        for part in (header, blocks.offsets.astype(_OFFSET_DTYPE), table, blocks.values)
    )


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new store in ascending ``doc_id`` order.

    ``folder`` must be empty and on a file system that all executors can access through Arrow (a shared mount, HDFS, S3
    or GCS). A shard is closed once it reaches ``shard_tokens`` tokens; documents are never split across shards.

    Null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first. Rows with duplicate ids are all
    written, ordered by a hash of their text. Empty input produces a store with no shards. Other columns are ignored,
    regardless of name.
    """
    spark = documents.sparkSession
    if not 0 < percentile <= 100:
        raise InvalidRequestError(
            f"percentile must be above 0 and at most 100, not {percentile}"
        )
    if Folder(spark, folder).names():
        raise ConfigConflictError(f"{folder} is not empty and will not be written to")
    encoder = spark.sparkContext.broadcast(DocumentEncoder(tokenizer_path, end_id))
    shards_uri = resolve_arrow_uri(spark, f"{folder}/shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = FileSystem.from_uri(shards_uri)
        fs.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        encoded = (
            (batch["doc_id"], encoder.value.encode(batch["text"]))
            for batch in slice_batches(batches, "text")
        )
        for shard_index, (doc_ids, tokens) in enumerate(
            _coalesce_parts(encoded, shard_tokens)
        ):
            name = f"{partition_id:07d}-{shard_index:05d}-{attempt_id}.tok"
            content = serialize_shard(doc_ids, tokens, percentile)
            with fs.open_output_stream(f"{path}/{name}") as file:
                file.write(content)
            yield [[name], [len(tokens.values)], [len(tokens)], [len(content)]]

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = materialize(
        map_batches(
            sorted_docs,
            write_shards,
            "file string, n_tokens long, n_documents long, n_bytes long",
        )
    )
    manifest = rank_rows(shards, ["file"], running=["n_tokens"]).rows.withColumnRenamed(
        "n_tokens_before", "start"
    )
    manifest.select(
        "file", "start", "n_tokens", "n_documents", "n_bytes"
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per shard, with its start offset in the token stream."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (its stream offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers and, like ``n_tokens``, includes the end-of-document token.
    """
    shards_uri = resolve_arrow_uri(spark, f"{folder}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = FileSystem.from_uri(shards_uri)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                doc_ids, tokens = ShardReader(file).documents()
            yield [
                doc_ids,
                shard["start"] + tokens.offsets[:-1],
                tokens.lengths,
                tokens.to_binary(),
            ]

    manifest = read_manifest(spark, folder)
    total_tokens = manifest.agg(F.sum("n_tokens")).first()[0] or 0
    num_partitions = max(
        total_tokens // TOKENS_PER_READER, spark.sparkContext.defaultParallelism
    )
    shards = manifest.select("file", "start").repartition(num_partitions)
    return map_batches(
        shards, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _coalesce_parts(
    parts: Iterator[tuple[pa.Array, RaggedArray]], min_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Concatenate consecutive parts until each has at least ``min_tokens`` tokens or the input is exhausted."""
    for doc_ids, tokens in parts:
        while len(tokens.values) < min_tokens and (next_part := next(parts, None)):
            doc_ids = pa.concat_arrays([doc_ids, next_part[0]])
            tokens = tokens.followed_by(next_part[1])
        yield doc_ids, tokens
