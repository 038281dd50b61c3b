import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from spendcast.llm.components import connected_components
from spendcast.llm.linking import connect_groups, link_groups
from tests.comparing import column_by_key


@pytest.fixture
def search(spark):
    """Return a function that links one group in blocks of 20 and returns its components and comparison count."""

    def run(link_fn, num_rows, are_linked):
        comparisons = spark.sparkContext.accumulator(0)

        def find_edges(tile):
            ids = tile.rows["id"].to_pylist()
            assert len(ids) < 100
            pairs = [
                (i, j)
                for i in range(tile.boundary, len(ids))
                for j in range(tile.partner_count(i))
            ]
            comparisons.add(len(pairs))
            edges = [
                pair for pair in pairs if are_linked(*sorted(ids[i] for i in pair))
            ]
            return np.array(edges, np.int64).reshape(-1, 2).T

        columns = {
            "digest": col("id").cast("string").cast("binary"),
            "weight": lit(1),
            "group": lit(7),
        }
        result = link_fn(
            spark.range(num_rows).withColumns(columns), lit(1 / 20), find_edges
        )
        return (
            column_by_key(
                connected_components(result.select("id", "root")), "root", "node"
            ),
            comparisons.value,
        )

    return run


def test_tiles_cover_each_pair_exactly_once(search):
    assert search(link_groups, 300, lambda low, high: False) == ({}, 300 * 299 // 2)


def test_connects_large_clique_in_linear_comparisons_and_keeps_outlier_edges(search):
    outlier_edges = {(555, 1990), (1990, 1991), (1995, 1996)}
    roots, comparisons = search(
        connect_groups,
        2000,
        lambda low, high: high < 1990 or (low, high) in outlier_edges,
    )
    assert roots == dict.fromkeys(range(1, 1992), 0) | {1996: 1995}
    assert comparisons < 50 * 2000


@pytest.mark.parametrize("step", [1, 199, 500])
def test_large_sparse_group_is_searched_exhaustively(search, step):
    roots, _ = search(connect_groups, 200, lambda low, high: high - low == step)
    assert roots == {node: node % step for node in range(step, 200)}
