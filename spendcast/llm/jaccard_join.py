"""Exact Jaccard similarity self-join of documents on their word shingles.

1. A key exchange finds which of each document's shingles occur in other documents, and how frequent they are. Documents
   with too few shared shingles cannot match and are pruned, which eliminates most of them.
2. With shingles sorted rarest first, similar documents must share a prefix shingle. A second exchange groups similarly
   sized documents that do so by leader, which avoids shuffling a document once per shingle.
3. Each leader's group is joined using set-relation skipping (:mod:`spendcast.llm.set_index`), in tiles if it is large.
   A pair with several leaders in common is counted only under the smallest.

Shingles are compared by their 64-bit hashes. Exact duplicates, and documents that differ only in shingles unique to
them, are compared once. For a cluster of otherwise distinct near-duplicates, counting every link takes time quadratic
in the cluster size, distributed across tiles; computing only the connected components does not.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendcast.errors import InvalidRequestError
from spendcast.llm.arrays import RaggedArray
from spendcast.llm.jobs import with_join_hint, checkpoint_and_cleanup
from spendcast.llm.key_exchange import exchange_keys, total_bytes
from spendcast.llm.linking import (
    Edges,
    Tile,
    build_equivalence_classes,
    connect_groups,
    link_groups,
    assign_components,
)
from spendcast.llm.rows import ROW_KEY, to_keyed_rows
from spendcast.llm.set_index import InvertedSetIndex, as_fraction, min_candidate_size
from spendcast.llm.shared_sets import (
    SHARED_SET_SCHEMA,
    block_load,
    group_by_leaders,
    is_self_linked,
    sets_of,
    shared_set_columns,
)
from spendcast.llm.shingles import (
    BYTES_PER_WORD,
    HASH_DTYPE,
    combine,
    build_shingles,
    split_words,
)

SETS_PER_BLOCK = 1024


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links`` for each row.

    Each document is represented by the distinct shingles of its full text; a text shorter than ``shingle_words`` is a
    single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component.

    Null, empty and blank texts have an empty set and no links. Rows with a null id have no links and a null component.
    Duplicate rows link to each other, and rows with the same id share a component. Empty input gives an empty result.
    ``block_sets`` bounds memory use per task and does not affect the result. Other columns are ignored, regardless of
    their names.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise InvalidRequestError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    min_similarity = as_fraction(threshold)
    texts = to_keyed_rows(documents).select(*ROW_KEY, "text")
    shared_sets = exchange_keys(
        texts,
        lambda batch: build_shingles(split_words(batch["text"]).hashes, shingle_words),
        total_bytes(texts, "text") // BYTES_PER_WORD,
        lambda shared: [
            shared.rows["doc_id"],
            *shared_set_columns(shared, min_similarity),
        ],
        f"id long, {SHARED_SET_SCHEMA}",
    )
    sets = checkpoint_and_cleanup(shared_sets)
    classes = build_equivalence_classes(sets, "size", "shingles")
    expected_keys = int(
        2
        * (1 - min_similarity)
        * total_bytes(classes, "shingles")
        / HASH_DTYPE.itemsize
    )
    members = group_by_leaders(
        classes, lambda batch: _prefix_keys(batch, min_similarity), expected_keys
    )
    find_matches = link_groups if count_links else connect_groups
    matches = find_matches(
        members, block_load(block_sets), lambda tile: _join_tile(tile, min_similarity)
    )
    components = assign_components(
        sets.select("id", "size", "digest"),
        classes,
        matches,
        is_self_linked(min_similarity),
    )
    result = components.select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep rows whose id is null or the smallest in their :func:`jaccard_join` component, preserving all columns."""
    components = jaccard_join(documents, threshold, shingle_words, count_links=False)
    duplicate_ids = checkpoint_and_cleanup(
        components.where(col("doc_id") != col("component_id")).select("doc_id")
    )
    return (
        to_keyed_rows(documents)
        .join(with_join_hint(duplicate_ids, 16), "doc_id", "anti")
        .select("row.*")
    )


def _prefix_keys(classes: pa.RecordBatch, threshold: Fraction) -> RaggedArray:
    """Hash each prefix shingle with its set's size bucket and the next one; matches are at most one bucket apart."""
    sets = sets_of(classes)
    sizes = classes["size"].to_numpy()
    prefixes = sets.where(
        sets.places()
        <= (sets.lengths - min_candidate_size(sizes, threshold))[sets.rows()]
    )
    size_bucket = (np.log(sizes) / math.log(1.01 / threshold)).astype(HASH_DTYPE)[
        prefixes.rows()
    ]
    keys = np.column_stack(
        [combine(prefixes.values, size_bucket + offset) for offset in (0, 1)]
    )
    return RaggedArray(keys.ravel(), 2 * prefixes.offsets)


def _join_tile(tile: Tile, threshold: Fraction) -> Edges:
    leaders = RaggedArray.of_lists(tile.rows["leaders"])
    smaller_leaders = leaders.where(leaders.values < tile.rows["group"][0].as_py())
    distinct_leaders, leader_indices = np.unique(
        smaller_leaders.values, return_inverse=True
    )
    rows_by_leader = RaggedArray.of_rows(
        smaller_leaders.rows()[np.argsort(leader_indices)],
        leader_indices,
        len(distinct_leaders),
    )
    smaller_leaders = RaggedArray(leader_indices, smaller_leaders.offsets)

    def build_candidate_mask(row: int) -> np.ndarray:
        is_candidate = np.arange(len(smaller_leaders)) < tile.partner_count(row)
        is_candidate[rows_by_leader.take(smaller_leaders[row]).values] = False
        return is_candidate

    index = InvertedSetIndex(
        sets_of(tile.rows), tile.rows["size"].to_numpy(), threshold
    )
    return index.join(range(tile.boundary, tile.rows.num_rows), build_candidate_mask)
