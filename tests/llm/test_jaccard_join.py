import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm.arrays import RaggedArray
from spendcast.llm.jaccard_join import drop_near_duplicates, jaccard_join
from spendcast.llm.linking import link_groups
from spendcast.llm.set_index import InvertedSetIndex
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    reference_connected_components,
    reference_shingles,
    random_text,
    table,
    words,
)


def build_index(sets, threshold, unshared_counts=0):
    tokens = RaggedArray.of_lengths(
        np.concatenate([sorted(token_set) for token_set in sets]),
        [len(token_set) for token_set in sets],
    )
    return InvertedSetIndex(tokens, tokens.lengths + unshared_counts, threshold)


def find_all_pairs(index, count):
    return sorted(
        zip(
            *index.join(range(count), lambda probe: np.arange(count) > probe),
            strict=True,
        )
    )


def reference_jaccard_join(rows, threshold=Fraction(3, 4), shingle_size=5):
    shingles_by_doc = {
        doc_id: reference_shingles(text, shingle_size) for doc_id, text in rows
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles_by_doc.items(), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]
    roots = reference_connected_components(shingles_by_doc, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in shingles_by_doc.items()
    ]


@pytest.fixture(scope="module")
def rows():
    chain_words = words(400, "chain")
    boilerplate = random_text(30, "notice")
    long_text = random_text(40_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "One two",
            "one\tTWO ",
            "one two three",
            "a b c d e",
            "a b c d e a b c d e",
            "a " * 5,
            "a " * 50,
            "É",
            "é",
        ],
        *(" ".join(chain_words[:length]) for length in (7, 8, 9)),
        *(" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)),
        *(
            apply_random_edits(random_text(120, "hot"), seed % 5, seed)
            for seed in range(150)
        ),
        *(
            apply_random_edits(
                random_text(20 + 9 * (seed % 12), seed % 12), seed % 3, seed
            )
            for seed in range(70)
        ),
        *(
            f"{boilerplate} {random_text(seed % 12, ('own', seed))}"
            for seed in range(60)
        ),
        *[
            long_text,
            apply_random_edits(long_text, 700, 1),
            long_text[:200_000] + " " + random_text(15_000, "other end"),
        ],
    ]
    return list(
        zip(
            random.Random(0).sample(range(-(2**40), 2**40), len(texts)),
            texts,
            strict=True,
        )
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 11), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(3, 4), Fraction(1)]),
)
def test_candidate_pruning_has_no_false_negatives(set_specs, threshold):
    sets, unshared_counts = zip(*set_specs, strict=True)
    expected = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if len(sets[i] & sets[j])
        >= threshold
        * (len(sets[i] | sets[j]) + unshared_counts[i] + unshared_counts[j])
    ]
    assert (
        find_all_pairs(
            build_index(sets, threshold, np.array(unshared_counts)), len(sets)
        )
        == expected
    )


def test_positional_and_length_filters_prune_candidates():
    probe = set(range(10, 30))
    early_overlap = {1, 2, *range(10, 28)}
    late_overlap = {1, 2, 3, *range(10, 27)}
    oversized = set(range(10, 40))
    assert build_index(
        [probe, early_overlap, late_overlap, oversized], Fraction(3, 4)
    ).candidates(0).tolist() == [1]


def test_near_duplicates_reuse_single_index_probe():
    index = build_index(
        [set(range(100)) - {missing} for missing in range(40)], Fraction(3, 4)
    )
    with patch.object(index, "candidates", wraps=index.candidates) as candidates_spy:
        assert find_all_pairs(index, 40) == list(combinations(range(40), 2))
    assert candidates_spy.call_count == 1


def test_join_matches_reference(spark, rows):
    result = jaccard_join(table(spark, rows))
    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(result, reference_jaccard_join(rows))


def test_join_matches_reference_with_small_tiles_and_custom_settings(
    spark, rows, as_if_large
):
    result = jaccard_join(
        table(spark, rows), threshold=0.85, shingle_words=3, block_sets=16
    )
    assert_same_rows(result, reference_jaccard_join(rows, Fraction(17, 20), 3))


def test_components_match_reference_without_link_counts(spark, rows, as_if_large):
    result = jaccard_join(
        table(spark, rows), threshold=0.85, count_links=False, block_sets=4
    )
    assert_same_rows(
        result, [row[:3] for row in reference_jaccard_join(rows, Fraction(17, 20))]
    )


def test_concatenated_document_is_not_replicated_per_source(spark):
    source_texts = [random_text(60, seed) for seed in range(300)]
    rows = list(
        enumerate([*source_texts, " ".join(source_texts), " ".join(source_texts[1:])])
    )
    with patch(
        "spendcast.llm.jaccard_join.link_groups", wraps=link_groups
    ) as link_groups_spy:
        assert_same_rows(
            jaccard_join(table(spark, rows)).where("n_links > 0"),
            reference_jaccard_join(rows[-2:]),
        )
    assert link_groups_spy.call_args.args[0].count() == 2


def test_keeps_one_document_per_component(spark, rows):
    root_ids = {root for _, _, root, _ in reference_jaccard_join(rows)}
    assert_same_rows(
        drop_near_duplicates(table(spark, rows)),
        table(spark, [row for row in rows if row[0] in root_ids]),
    )


def test_duplicate_rows_duplicate_ids_and_null_ids(spark):
    documents = table(
        spark,
        [
            (5, "a"),
            (5, "a"),
            (6, "a"),
            (6, "b"),
            (7, "b"),
            (None, "a"),
            (8, None),
            (8, None),
        ],
    )
    linked_rows = [(5, 1, 5, 2), (5, 1, 5, 2), (6, 1, 5, 2), (6, 1, 5, 1), (7, 1, 5, 1)]
    assert_same_rows(
        jaccard_join(documents),
        [*linked_rows, (None, 1, None, 0), (8, 0, 8, 0), (8, 0, 8, 0)],
    )


def test_empty_input(spark):
    assert jaccard_join(table(spark, [])).collect() == []
