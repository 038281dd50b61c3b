import math
from unittest.mock import Mock

import numpy as np
import pytest

from spendcast.llm import bucket_screen, near_vectors
from spendcast.llm.bucket_screen import BucketPrefilter
from spendcast.llm.near_vectors import (
    PStableLsh,
    collision_probability,
    find_near_duplicate_vectors,
)
from tests.comparing import assert_same_rows, column_by_key
from tests.llm.corpus import reference_connected_components, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, seed):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = np.random.default_rng(seed).standard_normal(vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * unit(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )


def random_vectors(count):
    return unit(np.random.default_rng(0).standard_normal((count, 64)))


def reference_near_duplicates(vectors):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize("count", [100, 10**5, 10**8])
def test_lsh_meets_target_recall_across_dataset_sizes(count):
    lsh = PStableLsh.tuned(count, 0.9, 0.95, 42)
    vectors = random_vectors(1000)
    base, near, far = (
        lsh.buckets(rotate_to_cosine(vectors, cosine, 1), range(lsh.tables))
        for cosine in (1, 0.9, 0)
    )
    assert 0.92 < (base == near).any(axis=1).mean() < 0.99
    assert (base == far).mean() < 2 * collision_probability(
        math.sqrt(2), lsh.width
    ) ** lsh.hashes + 1e-4


def test_counts_links_once_in_skewed_group(spark, as_if_large):
    base = random_vectors(300)
    cluster = rotate_to_cosine(np.repeat(base[:1], 200, axis=0), 0.99, 1)
    above_threshold = rotate_to_cosine(base[1:40], 0.96, 2)
    below_threshold = rotate_to_cosine(base[40:80], 0.8999, 3)
    vectors = np.concatenate(
        [
            base,
            cluster,
            cluster[:30],
            cluster[:10] * 3,
            above_threshold,
            below_threshold,
        ]
    )
    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), block_vectors=50
    )
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_same_rows(result, reference_near_duplicates(vectors))


def test_finds_pairs_just_above_threshold(spark):
    vectors = np.concatenate(
        [random_vectors(1000), rotate_to_cosine(random_vectors(1000), 0.9001, 1)]
    )
    float32_embeddings = table(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    link_counts = column_by_key(
        find_near_duplicate_vectors(float32_embeddings), "n_links", "vec_id"
    )
    assert max(link_counts.values()) == 1
    assert sum(link_counts.values()) >= 0.99 * 2000


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.9, 0.9), (0.9, 0.9999), (0.6, 0.99), (1, 0.9999)]
)
def test_prefilter_meets_target_recall_and_rejects_unrelated_pairs(threshold, recall):
    prefilter = BucketPrefilter.tuned(threshold, recall, 42)
    vectors = random_vectors(20_000)
    base, near, far = (
        prefilter.sketches(rotate_to_cosine(vectors, cosine, 1))
        for cosine in (1, threshold, 0)
    )
    assert (
        np.unpackbits(base ^ near, axis=1).sum(axis=1) > prefilter.most_differing
    ).mean() <= 1.5 * (1 - recall) + 2e-4
    assert (
        np.unpackbits(base ^ far, axis=1).sum(axis=1) > prefilter.most_differing
    ).mean() > 0.999


def test_only_candidate_vectors_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(
        near_vectors,
        "link_groups",
        link_groups_spy := Mock(wraps=near_vectors.link_groups),
    )
    vectors = np.concatenate(
        [random_vectors(2000), rotate_to_cosine(random_vectors(10), 0.99, 1)]
    )
    find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )
    shuffled_ids = {
        row.id
        for call in link_groups_spy.call_args_list
        for row in call.args[0].select("id").collect()
    }
    assert shuffled_ids == {*range(10), *range(2000, 2010)}


def test_splits_skewed_bucket_without_losing_cross_partition_links(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(bucket_screen, "CROWDED_BUCKET", 100)
    monkeypatch.setattr(bucket_screen, "ENTRIES_PER_OWNER", 40)
    monkeypatch.setattr(
        bucket_screen,
        "map_groups",
        map_groups_spy := Mock(wraps=bucket_screen.map_groups),
    )
    base = random_vectors(400)
    cluster, neighbors = (
        rotate_to_cosine(np.repeat(base[:1], n, axis=0), cosine, n)
        for n, cosine in ((600, 0.9999), (3, 0.96))
    )
    vectors = np.concatenate([base, cluster, neighbors])
    assert_same_rows(
        find_near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
        ),
        reference_near_duplicates(vectors),
    )
    bytes_by_owner = (
        map_groups_spy.call_args.args[0]
        .selectExpr("owner", "length(entries) AS size")
        .groupBy("owner")
        .sum("size")
    )
    assert (
        max(size for _, size in bytes_by_owner.collect())
        < len(cluster) * bucket_screen.SKETCH_BYTES
    )


def test_invalid_and_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    extreme = [[1e300, 1e300], [1e-300, 1e-300]]
    at_threshold = [[3.0, 1.0, 0.0], [3.0, 0.0, 1.0]]
    rows = [
        *enumerate(invalid),
        *enumerate(extreme + at_threshold, 20),
        (30, [-1.0]),
        (30, [-1.0]),
        (31, [1.0]),
        (None, [1.0]),
    ]
    linked_rows = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
        *[(30, 1, 30, True)] * 2,
    ]
    singleton_rows = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 31, None)
    ]
    assert_same_rows(
        find_near_duplicate_vectors(table(spark, rows, EMBEDDINGS_SCHEMA)),
        linked_rows + singleton_rows,
    )


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )
