import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from spendcast.errors import InvalidRequestError
from spendcast.llm import minhash
from spendcast.llm.arrays import RaggedArray
from spendcast.llm.minhash import Banding
from spendcast.llm.passages import (
    PassageDedupConfig,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.comparing import assert_same_rows, column_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    reference_connected_components,
    reference_shingles,
    reference_words,
    get_physical_plan,
    random_text,
    table,
    words,
)

PASSAGE = random_text(51, "passage")


def replace_every_thirtieth_word(text, seed):
    """Return a near-duplicate of ``text`` that shares no 50-word span with it."""
    tokens = text.split(" ")
    tokens[29::30] = words(len(tokens[29::30]), seed)
    return " ".join(tokens)


def reference_remaining_words(rows):
    """Return each document's words after brute-force deduplication of similar paragraphs and exact 50-word spans."""
    removed_positions = {doc_id: set() for doc_id, _ in rows}
    first_doc_by_hash = {}
    paragraphs = {}
    for doc_id, text in sorted(rows):
        doc_words, offset = reference_words(text), 0
        for start in range(len(doc_words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(doc_words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                removed_positions[doc_id].update(range(start, start + 50))
        for line in (text or "").split("\n"):
            if (num_words := len(reference_words(line))) >= 50:
                paragraphs[doc_id, offset, num_words] = reference_shingles(line)
            offset += num_words
    pairs = combinations(paragraphs.items(), 2)
    edges = [
        (left, right)
        for (left, a), (right, b) in pairs
        if 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]
    for (doc_id, offset, num_words), root in reference_connected_components(
        paragraphs, edges
    ).items():
        if root[0] < doc_id:
            removed_positions[doc_id].update(range(offset, offset + num_words))
    return {
        key: [
            word
            for n, word in enumerate(reference_words(text))
            if n not in removed_positions[key]
        ]
        for key, text in rows
    }


@pytest.fixture(scope="module")
def rows():
    base_text = random_text(200, "base")
    chain_words = words(300, "chain")
    passages = [
        *[PASSAGE, PASSAGE.upper(), PASSAGE.replace(" ", "\n")] * 15,
        *[random_text(49, "short")] * 5,
        *(f"\n{apply_random_edits(base_text, seed % 9, seed)}\n" for seed in range(50)),
        *(
            f"\n{replace_every_thirtieth_word(random_text(59, 'pair'), seed)}\n"
            for seed in range(3)
        ),
        *(
            f"\n{' '.join(chain_words[start : start + 52])}\n"
            for start in range(0, 200, 5)
        ),
        *[""] * 20,
    ]
    texts = [
        f"é {random_text(n % 90, ('before', n))} {text} {random_text(n % 70, ('after', n))}"
        for n, text in enumerate(passages)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{random_text(280_000, 'long')} {PASSAGE}",
        "\n".join([random_text(60, "chorus")] * 3),
    ]
    texts += ["a " * 200, "a " * 70]
    return list(
        zip(
            random.Random(0).sample(range(-(2**40), 2**40), len(texts)),
            texts,
            strict=True,
        )
    )


def test_bands_are_tuned_for_recall():
    banding = Banding.tuned(0.75, 0.99)
    hashes = np.random.default_rng(0).integers(2**64, size=(3000, 80), dtype=np.uint64)
    assert (
        banding.recall(0.75)
        >= 0.99
        > Banding(banding.bands - 1, banding.rows).recall(0.75)
    )

    def measure_collision_rate(set_size):
        overlapping = hashes[:, :set_size], hashes[:, -set_size:]
        left_keys, right_keys = (
            banding.keys(RaggedArray.of_lengths(sets.ravel(), [set_size] * 3000))
            for sets in overlapping
        )
        return (left_keys == right_keys).any(axis=1).mean()

    assert measure_collision_rate(70) > 0.98
    assert measure_collision_rate(44) < 0.01


def assert_matches_reference(result, rows):
    expected = reference_remaining_words(rows)
    texts = dict(rows)
    actual_rows = result.collect()
    assert sorted(row.doc_id for row in actual_rows) == sorted(texts)
    for doc_id, text, n_removed_words, removed_spans in actual_rows:
        assert reference_words(text) == expected[doc_id]
        assert n_removed_words == len(reference_words(texts[doc_id])) - len(
            expected[doc_id]
        )
        expected_text = texts[doc_id]
        for start, end in reversed(removed_spans):
            expected_text = expected_text[:start] + expected_text[end:]
        assert text == expected_text


def test_removals_match_reference(spark, rows):
    assert_matches_reference(find_repeated_passages(table(spark, rows)), rows)


def test_removals_match_reference_with_small_tiles(spark, rows, as_if_large):
    assert_matches_reference(
        find_repeated_passages(table(spark, rows), block_paragraphs=8), rows
    )


def test_frequent_passage_produces_few_candidates_to_verify(spark, monkeypatch):
    monkeypatch.setattr(
        minhash,
        "connect_groups",
        connect_groups_spy := Mock(wraps=minhash.connect_groups),
    )
    rows = [
        (doc_id, f"{random_text(10 + doc_id % 30, doc_id)} {PASSAGE}")
        for doc_id in range(3000)
    ]
    removed_counts = column_by_key(
        find_repeated_passages(table(spark, rows)), "n_removed_words", "doc_id"
    )
    assert removed_counts == dict.fromkeys(range(3000), 51) | {0: 0}
    assert 0 < connect_groups_spy.call_args.args[0].count() < 30


def test_removal_preserves_line_breaks_and_other_columns(spark):
    passage = f"{random_text(25, 1)}\n{random_text(25, 2)}"
    cases = [
        (1, f"first {passage} holder", f"first {passage} holder"),
        (2, f"in {passage} between", "in between"),
        (2, f"in {passage} between", "in between"),
        (2, "same id", "same id"),
        (3, f"ends {passage}\nline", "ends\nline"),
        (4, f"own\n{passage}\nrow\n", "own\nrow\n"),
        (5, f"{passage} begins", "begins"),
        (6, f"closes {passage}", "closes"),
        (None, passage, passage),
        (7, None, None),
        (8, " ", " "),
    ]
    documents = table(spark, [*(case[:2] for case in cases), (9, f" {passage}\n")])
    result = remove_repeated_passages(documents)
    assert (
        result.dtypes == documents.dtypes
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        result,
        table(spark, [(doc_id, expected_text) for doc_id, _, expected_text in cases]),
    )


def test_removes_near_duplicate_paragraphs_when_long_texts_fill_batch_slices(spark):
    paragraph = random_text(59, "pair")
    unique_texts = {
        doc_id: random_text(280_000 if doc_id % 20 == 10 else 20, doc_id)
        for doc_id in range(60)
    }
    rows = [
        (doc_id, f"{text}\n{replace_every_thirtieth_word(paragraph, doc_id)}")
        for doc_id, text in unique_texts.items()
    ]
    actual_rows = find_repeated_passages(table(spark, rows)).collect()
    assert {row.doc_id: row.n_removed_words for row in actual_rows} == dict.fromkeys(
        unique_texts, 59
    ) | {0: 0}
    assert {row.doc_id: row.text for row in actual_rows} == unique_texts | dict(
        rows[:1]
    )


def test_threshold_is_exact_and_inclusive(spark):
    words_a, words_b = words(9, 1), words(9, 2)
    texts = [words_a[:8], words_a[1:], words_b[:7], words_b[1:8]]
    config = PassageDedupConfig(min_words=7, shingle_words=2, recall=0.999999)
    result = find_repeated_passages(
        table(spark, enumerate(map(" ".join, texts))), config
    )
    assert column_by_key(result, "n_removed_words", "doc_id") == {
        0: 0,
        1: 8,
        2: 0,
        3: 0,
    }


def test_empty_input_and_invalid_config(spark):
    assert find_repeated_passages(table(spark, [])).collect() == []
    with pytest.raises(InvalidRequestError):
        PassageDedupConfig(min_words=3)
