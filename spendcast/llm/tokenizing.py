"""Tokenization with a word-level cache, so encoding cost scales with the number of distinct words.

BPE tokenizers never merge across word boundaries, so a text can be split there, each distinct piece encoded once and
the token ids concatenated. The result is identical to encoding the whole text, but several times faster.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from spendcast.errors import InvalidRequestError
from spendcast.llm.arrays import RaggedArray

TOKEN_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000
MAX_CACHED_BYTES = 16 << 20

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Cannot occur inside a piece, because texts are split between a letter and a control character.
_PIECE_SEPARATOR = "Q\0"
# Tokenizer pipeline steps known not to operate across word boundaries.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_SPLIT_KEEPING_SPACE = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_SPLIT_DROPPING_SPACE = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidRequestError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts and return a flat array of pieces, plus each text's offsets into that array.

    Splits occur before a space followed by non-whitespace, and between an ASCII letter and a following ASCII
    non-letter.
    """
    content = RaggedArray.of_binary(texts)
    is_boundary = np.zeros(len(content.values) + 1, bool)
    is_letter = (content.values | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (content.values[1:] < 0x80)
    spaces = np.flatnonzero(content.values[:-1] == ord(" "))
    is_boundary[spaces] |= ~_MAY_START_SPACE[content.values[spaces + 1]]
    is_boundary[content.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(content.values, boundaries).to_binary().view(
        pa.string()
    ), np.searchsorted(boundaries, content.offsets)


class WordEncodingCache:
    """Caches token ids per word, calling ``encode`` only on cache misses. Evicts the newer half when full.

    Frequent words tend to appear early, so the older entries are more likely to be reused.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], RaggedArray],
        capacity: int = MAX_CACHED_WORDS,
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._row_of: dict[str, int] = {}
        self._ids = RaggedArray(np.zeros(0, TOKEN_DTYPE), np.zeros(1, np.int64))

    def encode_texts(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Null texts produce no tokens."""
        words, text_offsets = split_at_word_boundaries(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        rows = np.fromiter(
            map(self._row_of.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        misses = np.flatnonzero(rows < 0)
        if len(misses):
            new_words = distinct_words[misses].tolist()
            rows[misses] = len(self._ids) + np.arange(len(misses))
            self._ids = self._ids.followed_by(self._encode(new_words))
            self._row_of.update(zip(new_words, rows[misses].tolist(), strict=True))
        ids = (
            self._ids.take(rows)
            .take(dict_encoded.indices.to_numpy())
            .joined(text_offsets)
        )
        while (
            len(self._ids) > self._capacity
            or self._ids.values.nbytes > MAX_CACHED_BYTES
        ):
            self._forget_from(len(self._ids) // 2)
        return ids

    def _forget_from(self, row: int) -> None:
        while len(self._row_of) > row:
            self._row_of.popitem()
        self._ids = RaggedArray(
            self._ids.values[: self._ids.offsets[row]], self._ids.offsets[: row + 1]
        )


class DocumentEncoder:
    """Broadcastable encoder for a ``tokenizers`` file. Special-token strings in the input are encoded as plain text.

    Tokenizers not known to support word-level encoding fall back to encoding whole texts, which affects only speed.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._is_wordwise = _supports_wordwise_encoding(json.loads(self._definition))
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, with the end-of-document token appended."""
        if self._is_wordwise:
            ids = self._memory.encode_texts(texts)
        else:
            ids = self._encode_each(texts.fill_null("").to_pylist())
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], self._end_id), ids.lengths + 1
        )

    @cached_property
    def _memory(self) -> WordEncodingCache:
        return WordEncodingCache(self._encode_pieces)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._is_wordwise:
            tokenizer.add_tokens([AddedToken(_PIECE_SEPARATOR, normalized=False)])
        return tokenizer

    def _encode_pieces(self, pieces: list[str], batch_size: int = 32) -> RaggedArray:
        """Encode pieces in batches joined by a separator token, since per-call overhead exceeds the cost of one word."""
        starts = range(0, len(pieces), batch_size)
        ids = self._encode_each(
            [
                _PIECE_SEPARATOR.join([*pieces[start : start + batch_size], ""])
                for start in starts
            ]
        ).values
        is_separator = ids == self._tokenizer.token_to_id(_PIECE_SEPARATOR)
        return RaggedArray.of_lengths(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE),
            np.fromiter(map(len, ids), np.int64),
        )


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    def matches_any(step: dict, *specs: dict) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    if config["model"].get("dropout") or not all(
        token["special"] for token in config["added_tokens"]
    ):
        return False
    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    first_pre_tokenizer = (pre_tokenizers or [{}])[0]
    other_steps = normalizers + pre_tokenizers[1:]
    if matches_any(first_pre_tokenizer, _SPLIT_DROPPING_SPACE):
        return all(matches_any(step, *_WORDWISE_NORMALIZERS) for step in other_steps)
    return matches_any(first_pre_tokenizer, _SPLIT_KEEPING_SPACE) and not other_steps
