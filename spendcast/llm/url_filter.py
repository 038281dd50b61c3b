"""Allow or block URLs using glob rules, all evaluated at once by a bit-parallel automaton.

Each rule character maps to one bit in a vector of 64-bit words (Shift-And). For each URL byte, the automaton shifts the
vector by one, keeps the states whose next character matches, and applies self-loops for wildcards. The cost is one
pass over the URL at a few word operations per 64 rule characters, with no backtracking and no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, translate

from spendcast.errors import InvalidRequestError
from spendcast.llm.arrays import RaggedArray
from spendcast.llm.jobs import Columns, apply_struct_udf
from spendcast.llm.rows import text_or_empty

Verdict = Literal["allow", "block"]

# The masks are broadcast and take 64 bytes per state.
MAX_STATES = 1 << 20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_STATE_WORDS_PER_CHUNK = 1 << 18

_ALL_BYTES = np.arange(256)
_SEGMENT_BYTES = _ALL_BYTES[_ALL_BYTES != ord("/")]
_CONTINUATION_BYTES = _ALL_BYTES[_ALL_BYTES >> 6 == 0b10]
_LEADING_BYTES = np.setdiff1d(_SEGMENT_BYTES, _CONTINUATION_BYTES)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs whose canonical form, ``.<host><path>``, fully matches ``glob``.

    ``?`` matches one non-slash character, ``*`` zero or more of them, and ``**`` anything. A backslash escapes the next
    character. The leading dot lets ``*.shop.org/**`` match both the host and its subdomains.
    """

    name: str
    glob: str
    verdict: Verdict

    @classmethod
    def for_site(cls, verdict: Verdict, host: str, path: str = "/") -> Self:
        """Build a rule for the ``path`` prefix on ``host`` and all its subdomains. Both are matched literally."""
        if not path.startswith("/"):
            raise InvalidRequestError(
                f"a rule's path must start with a slash, unlike {path!r}"
            )
        name = host.encode().lower().decode() + path
        return cls(name, "*." + re.sub(r"[*?\\]", r"\\\g<0>", name) + "**", verdict)


class GlobAutomaton:
    """Finds the first of several globs that matches a text."""

    def __init__(self, globs: Sequence[str]) -> None:
        patterns = [
            re.findall(rb"\\.|\*+|.", glob.encode(), re.DOTALL) for glob in globs
        ]
        num_states = sum(len(pattern) + 1 for pattern in patterns)
        if num_states > MAX_STATES:
            raise InvalidRequestError(
                f"the rules need {num_states} states; at most {MAX_STATES} are supported"
            )
        num_words = num_states // 64 + 1
        self._initial = np.zeros(num_words, np.uint64)
        self._enter, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._final = np.zeros(len(patterns), np.int64)
        state = 0
        for index, pattern in enumerate(patterns):
            self._final[index] = state = self._add(pattern, state)
            state += 1
        self._undecided = ~np.bitwise_and.reduce(self._stay)
        for word in range(num_words):
            final_bits = self._final[self._final // 64 == word] % 64
            self._undecided[word] |= ~np.bitwise_or.reduce(
                np.uint64(1) << final_bits.astype(np.uint64)
            )

    def first_match(self, texts: RaggedArray) -> np.ndarray:
        """Return the index of the first matching glob for each row of UTF-8 bytes, or the glob count if none matches."""
        match_indices = np.empty(len(texts), np.int64)
        chunk_size = max(1, _STATE_WORDS_PER_CHUNK // len(self._initial))
        for start in range(0, len(texts), chunk_size):
            rows = np.arange(start, min(start + chunk_size, len(texts)))
            states = self._run(texts.take(rows))
            matched = (
                states[:, self._final // 64] >> (self._final % 64).astype(np.uint64)
            ) & 1 == 1
            match_indices[rows] = np.column_stack(
                (matched, np.ones(len(rows), bool))
            ).argmax(axis=1)
        return match_indices

    def _add(self, pattern: list[bytes], state: int) -> int:
        """Compile ``pattern`` into consecutive states starting at ``state`` and return its accepting state."""

        def add_transition(masks: np.ndarray, symbols: np.ndarray | int) -> None:
            masks[symbols, state // 64] |= np.uint64(1 << state % 64)

        self._initial[state // 64] |= np.uint64(1 << state % 64)
        for symbol in pattern:
            if symbol.startswith(b"*"):
                add_transition(
                    self._stay, _SEGMENT_BYTES if symbol == b"*" else _ALL_BYTES
                )
                continue
            state += 1
            if symbol == b"?":
                add_transition(self._enter, _LEADING_BYTES)
                add_transition(self._stay, _CONTINUATION_BYTES)
            else:
                add_transition(self._enter, symbol[-1])
        return state

    def _run(self, texts: RaggedArray) -> np.ndarray:
        """Run the automaton on all texts in lockstep, stopping each at its end or once its state can no longer change."""
        states = np.tile(self._initial, (len(texts), 1))
        lengths = texts.lengths
        active, position = np.flatnonzero(lengths), 0
        while len(active):
            prev_states = states[active]
            symbols = texts.values[texts.offsets[active] + position]
            shifted = prev_states << 1
            shifted[:, 1:] |= prev_states[:, :-1] >> 63
            states[active] = next_states = (shifted & self._enter[symbols]) | (
                prev_states & self._stay[symbols]
            )
            position += 1
            active = active[
                (lengths[active] > position)
                & (next_states & self._undecided).any(axis=1)
            ]
        return states


def extract_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowercased."""
    return translate(
        regexp_extract(url, _URL_PATTERN, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?``, ``#`` or the end."""
    return regexp_extract(url, _URL_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: Verdict = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` name and the ``verdict`` for each row of ``pages``.

    The matching rule with the longest name takes precedence, and block rules win ties. If no rule matches, ``rule`` is
    null and the verdict is ``default``. A null URL, or one without ``://``, has an empty host and path. URLs are never
    truncated. Rows are evaluated independently, so null ids and duplicate rows are preserved, and empty input produces
    an empty result. Other columns are ignored, regardless of name.
    """
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    names = pa.array([*(rule.name for rule in ranked), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in ranked), default])
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(
        (GlobAutomaton([rule.glob for rule in ranked]), names, verdicts)
    )

    def match_rules(batch: pa.RecordBatch) -> Columns:
        automaton, *rule_columns = broadcast_rules.value
        match_indices = automaton.first_match(RaggedArray.of_binary(batch["canonical"]))
        return [column.take(match_indices) for column in rule_columns]

    url = text_or_empty("url")
    url_parts = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    canonical = concat(lit("."), "host", "path")
    match_result = apply_struct_udf(
        pages.sparkSession,
        match_rules,
        "rule string, verdict string",
        canonical=canonical,
    )
    return url_parts.withColumn("judged", match_result).select(
        *url_parts.columns, "judged.*"
    )
