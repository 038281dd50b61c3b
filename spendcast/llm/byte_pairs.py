"""Byte-level byte-pair encoding and decoding as relational queries, run by an embedded DuckDB in each task.

A word starts as one row per byte. Each step of a recursive query joins neighbouring tokens with the table of merges
and contracts, in every word at once, the leftmost pair of the lowest rank, until no word has a pair left. A task
encodes each distinct word once. Decoding joins ids with the vocabulary and concatenates the bytes in order.
"""

import base64
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import accumulate, chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendcast.errors import InvalidRequestError
from spendcast.llm.arrays import RaggedArray, slice_batches
from spendcast.llm.jobs import Columns, map_batches
from spendcast.llm.rows import select_id_and_text
from spendcast.llm.tokenizing import TOKEN_DTYPE, WordEncodingCache

# How the common byte-level vocabularies split text into words: contractions, letters, digits, signs and white space.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKENS_PER_QUERY = 1 << 19
# A word takes one step per merge, so a longer one than this is merged in overlapping windows, side by side.
WINDOW_BYTES = 128

_DECODED_SCHEMA = "doc_id long, ids array<int>, decoded binary"

# ``merge`` is the best pair of the token's word: its rank in the upper half and its position in the lower.
_MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, position, token, is_final) AS (
    SELECT word, position, token, false FROM single_bytes
    UNION ALL (
        WITH current AS (SELECT word, position, token FROM tokens WHERE NOT is_final),
        best AS (
            SELECT word, (merge >> 32)::INTEGER AS merged, (merge & 4294967295)::INTEGER AS position
            FROM (
                SELECT one.word, min((merges.merged::BIGINT << 32) + one.position) AS merge
                FROM current AS one
                JOIN current AS other ON other.word = one.word AND other.position = one.position + 1
                JOIN merges ON merges.head = one.token AND merges.tail = other.token
                GROUP BY one.word
            )
        )
        SELECT
            word,
            CASE WHEN current.position > best.position THEN current.position - 1 ELSE current.position END,
            CASE WHEN current.position = best.position THEN merged ELSE token END,
            merged IS NULL
        FROM current LEFT JOIN best USING (word)
        WHERE current.position IS DISTINCT FROM best.position + 1
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY word, position
"""

_CONCAT_TOKENS_SQL = """
SELECT text, count(*) AS known, unhex(string_agg(digits, '' ORDER BY position)) AS content
FROM ids JOIN vocabulary USING (token)
GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, which has a token in base 64 and its rank on each line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise InvalidRequestError(
            f"{path} is not a byte-level vocabulary: it lacks a token for some byte"
        )
    return ranks


class BytePairCodec:
    """A vocabulary made ready for broadcasting. Its database is built on first use, in the process that uses it."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORD_PATTERN) -> None:
        self._ranks = ranks
        self._pattern = pattern

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text. A word that is a token itself is that token, whatever merging would make of it."""
        if self._pattern == WORD_PATTERN:
            return self._memory.encode_texts(texts)
        return self._encode_each(texts.fill_null("").to_pylist())

    def decode(self, ids: RaggedArray) -> list[bytes | None]:
        """The bytes of each row of ids; None for a row with an id that the vocabulary lacks."""
        rows = pa.table(
            {
                "text": ids.rows().astype(np.int32),
                "position": ids.places(),
                "token": ids.values,
            }
        )
        found = _execute_query(self._decoder, _CONCAT_TOKENS_SQL, ids=rows)
        lengths = ids.lengths.tolist()
        decoded = [None if length else b"" for length in lengths]
        for text, known, content in zip(*found.to_pydict().values(), strict=True):
            decoded[text] = content if known == lengths[text] else None
        return decoded

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        split = list(map(regex.compile(self._pattern).findall, texts))
        coded = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        words = RaggedArray.of_lengths(
            coded.indices.to_numpy(), np.fromiter(map(len, split), np.int64)
        )
        return self._encode_words(distinct).take(words.values).joined(words.offsets)

    def _encode_words(self, words: list[bytes]) -> RaggedArray:
        rows = np.arange(len(words))
        own_token = np.array([self._ranks.get(word, -1) for word in words], np.int64)
        is_long = np.fromiter(map(len, words), np.int64) > WINDOW_BYTES
        whole = rows[own_token >= 0]
        short = rows[(own_token < 0) & ~is_long]
        long = rows[(own_token < 0) & is_long]
        ids = RaggedArray(
            own_token[whole].astype(TOKEN_DTYPE), np.arange(len(whole) + 1)
        )
        ids = ids.followed_by(self._merge([words[row] for row in short]))
        ids = ids.followed_by(self._merge_in_windows([words[row] for row in long]))
        return ids.take(np.argsort(np.concatenate((whole, short, long))))

    def _merge(self, words: list[bytes]) -> RaggedArray:
        content = RaggedArray.of_binary(pa.array(words, pa.binary()))
        columns = [content.rows(), content.places(), self._byte_tokens[content.values]]
        single_bytes = pa.table(
            [column.astype(np.int32) for column in columns],
            names=["word", "position", "token"],
        )
        tokens = _execute_query(
            self._encoder, _MERGE_PAIRS_SQL, single_bytes=single_bytes
        )
        return RaggedArray.of_rows(
            tokens["token"].to_numpy().astype(TOKEN_DTYPE),
            tokens["word"].to_numpy(),
            len(words),
        )

    def _merge_in_windows(self, words: list[bytes]) -> RaggedArray:
        """Splice each window's tokens to those before it at a token that both have in the same place.

        That is exact, because tokens are a word's encoding as soon as every two neighbours are the encoding of their
        own bytes. A window that agrees nowhere is merged again from ever further back.
        """
        overlap = WINDOW_BYTES // 4
        starts = {
            word: range(0, len(word) - overlap, WINDOW_BYTES - overlap)
            for word in words
        }
        windows = list(
            {
                word[start : start + WINDOW_BYTES]
                for word in words
                for start in starts[word]
            }
        )
        merged = (
            dict(zip(windows, self._merge(windows).to_lists().to_pylist(), strict=True))
            if windows
            else {}
        )

        def placed(word: bytes, start: int, end: int) -> list[tuple[int, int]]:
            if (window := word[start:end]) not in merged:
                merged[window] = self._merge([window])[0].tolist()
            lengths = (self._token_lengths[token] for token in merged[window][:-1])
            return list(
                zip(accumulate(lengths, initial=start), merged[window], strict=True)
            )

        def spliced(word: bytes) -> list[int]:
            tokens = placed(word, 0, WINDOW_BYTES)
            for start in starts[word][1:]:
                end, back = start + WINDOW_BYTES, 2
                while not _splice_window(tokens, placed(word, start, end)):
                    start = tokens[max(len(tokens) - back, 0)][0]
                    back = 2 * back
            return [token for _, token in tokens]

        return RaggedArray.of_lists(
            pa.array(map(spliced, words), pa.list_(pa.uint32()))
        )

    @cached_property
    def _token_lengths(self) -> dict[int, int]:
        return {rank: len(token) for token, rank in self._ranks.items()}

    @cached_property
    def _memory(self) -> WordEncodingCache:
        return WordEncodingCache(self._encode_each)

    @cached_property
    def _byte_tokens(self) -> np.ndarray:
        return np.array([self._ranks[bytes([value])] for value in range(256)], np.int32)

    @cached_property
    def _encoder(self) -> duckdb.DuckDBPyConnection:
        """Two tokens merge if their bytes together are a token, so every way to split a token is a merge."""
        ranks = self._ranks
        merges = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        return _create_database(
            "merges", pa.table(list(columns), names=["head", "tail", "merged"])
        )

    @cached_property
    def _decoder(self) -> duckdb.DuckDBPyConnection:
        tokens = pa.array(self._ranks.values(), pa.int32())
        return _create_database(
            "vocabulary",
            pa.table(
                {"token": tokens, "digits": [token.hex() for token in self._ranks]}
            ),
        )


def encode_documents(
    documents: DataFrame, ranks_path: str, pattern: str = WORD_PATTERN
) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each row, with every match of ``pattern`` encoded on its own.

    There are no special tokens. A null or empty text has no ids. Texts and words of any length are encoded whole. Each
    row is encoded alone: null ids and repeated rows pass through, and an empty table gives an empty result. Nothing is
    shuffled. Other columns are ignored, whatever their names.
    """
    codec = documents.sparkSession.sparkContext.broadcast(
        BytePairCodec(read_ranks(ranks_path), pattern)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            yield [batch["doc_id"], codec.value.encode(batch["text"]).to_lists()]

    return map_batches(
        select_id_and_text(documents), encode, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the bytes that they stand for, as ``decoded``.

    Null or empty ``ids`` give no bytes; a null or unknown id among them makes ``decoded`` null.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(
        BytePairCodec(read_ranks(ranks_path))
    )
    rows = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return map_batches(
        rows, lambda batches: _decode_batches(batches, codec.value), _DECODED_SCHEMA
    )


def encode_and_decode(
    documents: DataFrame, ranks_path: str, pattern: str = WORD_PATTERN
) -> DataFrame:
    """:func:`encode_documents` and then :func:`decode_documents`, with one Python worker per task instead of two."""
    codec = documents.sparkSession.sparkContext.broadcast(
        BytePairCodec(read_ranks(ranks_path), pattern)
    )

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": codec.value.encode(batch["text"]).to_lists(),
                }
            )
            yield from _decode_batches([encoded], codec.value)

    return map_batches(select_id_and_text(documents), round_trip, _DECODED_SCHEMA)


def _decode_batches(
    batches: Iterable[pa.RecordBatch], codec: BytePairCodec
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "ids", TOKENS_PER_QUERY):
        yield [*batch.columns, codec.decode(RaggedArray.of_lists(batch["ids"]))]


def _splice_window(
    tokens: list[tuple[int, int]], window: list[tuple[int, int]]
) -> bool:
    """Continue ``tokens`` with ``window`` from a place and token that they share, or from place 0, if there is one."""
    for number, item in enumerate(window):
        found = bisect_left(tokens, item[:1])
        if item[0] == 0 or tokens[found : found + 1] == [item]:
            tokens[found:] = window[number:]
            return True
    return False


def _create_database(name: str, rows: pa.Table) -> duckdb.DuckDBPyConnection:
    """An in-process database with one table. It takes one core, like the task that runs it, and writes no files."""
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    connection.from_arrow(rows).create(name)
    return connection


def _execute_query(
    connection: duckdb.DuckDBPyConnection, sql: str, **tables: pa.Table
) -> pa.Table:
    for name, rows in tables.items():
        connection.register(name, rows)
    return connection.sql(sql).to_arrow_table()
