"""Synthetic test data and reference implementations of logic shared by several operators."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = """row id number size digest keys group hash text_hash keep_id group_size kept component_id n_links
host path rule verdict score lang_pred found ids piece start length offset removed n_removed_words cut a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "it's they'll I'M we'd've ''s",
    "  two  spaces   three \n\n new\u00a0line \u00a0 \u2003x \u3000",
    "Ünïcödé e\u0301 ΣΊΣΥΦΟΣ İstanbul ß 日本語のテキスト 👩‍👩‍👧 \U0010ffff",
    "1234567 3.14 a1b2 ½ ...!!! <|endoftext|> Q\0 QQ\0\0 \x1c\x1f \x85",
    "a" * 300,
]

_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'stQa.1é\0\x1c\x85\xa0́ 　日",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
edge_case_text = st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


def words(count: int, seed: Hashable) -> list[str]:
    """Generate deterministic random words that are effectively unique to ``seed``."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def random_text(count: int, seed: Hashable) -> str:
    return " ".join(words(count, seed))


def apply_random_edits(text: str, num_edits: int, seed: Hashable) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for new_word in words(num_edits, ("edit", seed)):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [
                [new_word],
                [new_word, tokens[index]],
                [] if len(tokens) > 1 else [new_word],
            ]
        )
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with extra columns that must not affect results."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_shingles(text: str | None, size: int = 5) -> set[tuple]:
    tokens = reference_words(text)
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def reference_connected_components(nodes: Iterable, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
