import hashlib
import math
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendcast.llm import exact_copies
from spendcast.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from spendcast.llm.golomb import decode_sorted, encode_sorted
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

LONG_TEXT = random_text(300_000, 0)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "X",
    "É",
    "é",
    "x ",
    "\u212a",
    "k",
    LONG_TEXT,
    LONG_TEXT.upper(),
    LONG_TEXT + ".",
]
TEXTS += [*["Hot"] * 200, *map(str, range(400))]


@pytest.fixture(autouse=True)
def several_senders_and_owners(monkeypatch):
    monkeypatch.setattr(exact_copies, "FINGERPRINTS_PER_TASK", 200)


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


@given(st.lists(st.integers(0, 2**60) | st.integers(0, 40)).map(sorted))
def test_golomb_round_trip(values):
    assert decode_sorted(encode_sorted(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize("mean_gap", [700, 1000, 1400, 10**9])
def test_golomb_encoded_size_is_near_entropy(mean_gap):
    values = np.sort(np.random.default_rng(0).integers(10_000 * mean_gap, size=10_000))
    assert 8 * len(encode_sorted(values)) / len(values) < math.log2(mean_gap) + 1.6


def test_duplicate_groups_match_reference(spark):
    rows = [(i * 2**33 - 2**40, text) for i, text in enumerate(TEXTS)]
    result = find_exact_duplicates(table(spark, rows))
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert_same_rows(result, reference_exact_duplicates(rows))


def test_fingerprint_collisions_do_not_drop_documents(spark, as_if_large):
    rows = list(enumerate(TEXTS))
    assert_same_rows(
        find_exact_duplicates(table(spark, rows), false_suspect_rate=50),
        reference_exact_duplicates(rows),
    )


def test_only_candidates_are_compared_bytewise(spark, monkeypatch):
    monkeypatch.setattr(
        exact_copies,
        "_group_by_bytes",
        group_by_bytes_spy := Mock(wraps=exact_copies._group_by_bytes),
    )
    find_exact_duplicates(table(spark, enumerate(map(str, [*range(3000), *range(10)]))))
    assert 20 <= group_by_bytes_spy.call_args.args[0].count() < 40


def test_shuffles_under_two_bytes_per_distinct_text(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "FINGERPRINTS_PER_TASK", 20_000)
    monkeypatch.setattr(
        exact_copies,
        "map_groups",
        map_groups_spy := Mock(wraps=exact_copies.map_groups),
    )
    skewed_text_expr = "if(id % 3 = 0, 'hot', string(id)) AS text"
    find_exact_duplicates(
        spark.range(0, 30_000, numPartitions=4).selectExpr(
            "id AS doc_id", skewed_text_expr
        )
    )
    codes = [row.code for row in map_groups_spy.call_args.args[0].collect()]
    assert len(codes) <= 4 * 8 and sum(map(len, codes)) < 2 * 20_000


def test_handles_partition_spanning_multiple_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    rows = [(doc_id, str(doc_id % 900)) for doc_id in range(1000)]
    assert_same_rows(
        find_exact_duplicates(table(session, rows).coalesce(1)),
        reference_exact_duplicates(rows),
    )


def test_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (3, "b"), (4, None), (4, None)]
    documents = table(spark, [*rows, (None, "a")])
    null_id_row = (None, None, 1, True, hashlib.sha256(b"a").hexdigest())
    assert_same_rows(
        find_exact_duplicates(documents),
        [*reference_exact_duplicates(rows), null_id_row],
    )
    assert_same_rows(
        drop_exact_duplicates(documents),
        table(spark, [(2, "A"), (3, "b"), (4, None), (None, "a")]),
    )


def test_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
