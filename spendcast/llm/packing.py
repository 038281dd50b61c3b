"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its own documents as a stream, so tokens are never shuffled and memory is bounded by the
number of open sequences. A task processes thousands of documents, so very little sequence capacity is wasted.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from spendcast.errors import InvalidRequestError
from spendcast.llm.arrays import RaggedArray, concat_ranges, slice_batches
from spendcast.llm.jobs import Columns, map_batches
from spendcast.llm.rows import select_id_and_text
from spendcast.llm.tokenizing import DocumentEncoder

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
MIN_TASK_BYTES = 4 << 20

_SEQUENCE_BITS = 36


class BestFitPacker:
    """Online best-fit bin packer that closes the fullest bin when more than ``max_open`` are open.

    Free space is tracked in a bitmask: bit ``f`` is set if an open bin has ``f`` free slots. The best fit for an item
    is the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._open = 0
        self.bins_used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self.bins_used
            self.bins_used += 1
        if free_space > length:
            self._bins_by_space[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self._open += 1
        if self._open > self._max_open:
            self._take(_lowest_set_bit(self._free_spaces))
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 1024,
    open_sequences: int = 2048,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``sequence_length`` are
    split; the first piece may be shorter and the rest are full length. ``start`` is the piece's token offset in the
    document, and ``ids`` holds its token ids as little-endian uint32. Sequence ids are unique but not consecutive.

    Null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Pieces of equal length are placed in id order. Empty input returns an empty result. Other columns are ignored,
    regardless of name.
    """
    if sequence_length < 1 or open_sequences < 1:
        raise InvalidRequestError(
            "sequence_length and open_sequences must be at least 1"
        )
    encoder = documents.sparkSession.sparkContext.broadcast(
        DocumentEncoder(tokenizer_path, end_id)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packer = BestFitPacker(sequence_length, open_sequences)
        base_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for batch in slice_batches(batches, "text"):
            token_ids = encoder.value.encode(batch["text"])
            row, piece, start, length = _split_into_pieces(
                token_ids.lengths, sequence_length
            )
            longest_first = np.argsort(-length, kind="stable")
            placements = np.empty((len(length), 2), np.int64)
            placements[longest_first] = [
                packer.place(size) for size in length[longest_first].tolist()
            ]
            bin_id, offset = placements.T
            token_bytes = RaggedArray.of_lengths(token_ids.values, length).to_binary()
            yield [
                batch["doc_id"].take(row),
                piece,
                start,
                length,
                token_bytes,
                base_sequence_id + bin_id,
                offset,
            ]

    # Sort within partitions so that a retried task produces the same sequences.
    texts = (
        select_id_and_text(documents)
        .coalesce(_max_task_count(documents))
        .sortWithinPartitions("doc_id", "text")
    )
    return map_batches(texts, pack_partition, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, piece index, start offset and length of each piece."""
    piece_counts = -(-doc_lengths // max_length)
    row = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = doc_lengths[row] - (piece_counts[row] - 1 - piece) * max_length
    start = np.maximum(end - max_length, 0)
    return row, piece, start, end - start


def _max_task_count(documents: DataFrame) -> int:
    """Return a task limit based on the estimated input size.

    Every task leaves some sequences partially filled, so very small partitions pack better when coalesced.
    """
    estimated_bytes = int(
        documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return min(estimated_bytes // MIN_TASK_BYTES + 1, 1 << (63 - _SEQUENCE_BITS))


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
