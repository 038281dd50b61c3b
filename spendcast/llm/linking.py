"""Compute link counts and connected components from candidate groups, without materializing a row per pair.

Items with identical content form an equivalence class that is compared once. The members of a candidate group are
compared within one task. A group too large for that is hash-partitioned into blocks, and each pair of blocks is
compared in a tile of bounded size. For each class, a tile emits only its link count and one class it is connected to.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spendcast.llm.arrays import run_offsets
from spendcast.llm.components import connected_components, find_local_roots
from spendcast.llm.jobs import (
    Columns,
    with_join_hint,
    map_batches,
    checkpoint_and_cleanup,
)
from spendcast.operators.frames import union_by_name

_TILE_KEY = ["group", "low_block", "high_block"]
# Up to this many blocks, building all tiles replicates a group no more than two passes over a subset of tiles would.
_SMALL_GROUP_BLOCKS = 4


@dataclass(frozen=True)
class Tile:
    """A batch of classes to compare: all pairs if ``boundary`` is 0, otherwise the rows before it against the rest."""

    rows: pa.RecordBatch
    boundary: int

    def partner_count(self, row: int) -> int:
        """Return the number of leading rows to compare with ``row``, which must be at or after the boundary."""
        return self.boundary or row


Edges = tuple[np.ndarray, np.ndarray]
"""Row indices of the linked pairs in a tile, with each pair listed once."""


def build_equivalence_classes(items: DataFrame, *content_columns: str) -> DataFrame:
    """Deduplicate ``items`` by ``digest``, keeping the smallest ``id``, the row count as ``weight``, and the content."""
    comparable = items.where(_is_comparable())
    aggregations = [
        F.min("id").alias("id"),
        count("*").alias("weight"),
        *(first(name).alias(name) for name in content_columns),
    ]
    return checkpoint_and_cleanup(comparable.groupBy("digest").agg(*aggregations))


def link_groups(
    members: DataFrame, load: Column, link: Callable[[Tile], Edges]
) -> DataFrame:
    """Apply ``link`` to the classes in each ``group``, split into blocks with a total ``load`` of about 1 each.

    Each result row has a class's ``digest`` and ``id``, the number of ``links`` to items found in one tile, and
    ``root``, the id of a connected class.
    """
    return _compare_blocks(
        _assign_blocks(members, _count_blocks(members, load)), col("blocks"), link
    )


def connect_groups(
    members: DataFrame, load: Column, link: Callable[[Tile], Edges]
) -> DataFrame:
    """Find links that give the same components as :func:`link_groups`, skipping those that cannot change them.

    A very large group is almost always a single cluster of near-duplicates. The first pass therefore compares just one
    block against the others, which connects most of the group. The second pass compares the classes outside the
    largest component against the whole group. As long as those are few, the cost is linear rather than quadratic in
    the group size.
    """
    block_counts = _count_blocks(members, load)
    is_large = col("blocks") > _SMALL_GROUP_BLOCKS
    matches = _compare_blocks(
        _assign_blocks(members, block_counts),
        when(is_large, 1).otherwise(col("blocks")),
        link,
    )
    if block_counts.where(is_large).isEmpty():
        return matches

    roots = connected_components(matches.select("id", "root")).toDF("id", "component")
    components = (
        matches.select("digest", "id")
        .distinct()
        .join(with_join_hint(roots), "id", "left")
    )
    components = checkpoint_and_cleanup(
        components.select("digest", coalesce("component", "id").alias("component"))
    )
    large_group_members = members.join(
        with_join_hint(block_counts.where(is_large)), "group"
    ).join(with_join_hint(components), "digest", "left")
    component_loads = large_group_members.groupBy("group", "component").agg(
        F.sum(least(load, lit(1.0))).alias("load")
    )
    largest = F.max(when(col("component").isNotNull(), struct("load", "component")))
    num_remaining_blocks = ceil(F.sum("load") - coalesce(largest["load"], lit(0))).cast(
        "int"
    )
    group_stats = component_loads.groupBy("group").agg(
        largest["component"].alias("largest"),
        num_remaining_blocks.alias("stray_blocks"),
    )

    is_outside_largest = ~coalesce(col("component") == col("largest"), lit(False))
    block = when(is_outside_largest, _hash_to_block("stray_blocks")).otherwise(
        col("stray_blocks") + _hash_to_block("blocks")
    )
    block_members = large_group_members.join(
        with_join_hint(
            checkpoint_and_cleanup(group_stats.where(col("stray_blocks") > 0))
        ),
        "group",
    )
    block_members = block_members.withColumns(
        {"block": block, "blocks": col("stray_blocks") + col("blocks")}
    )
    return matches.union(_compare_blocks(block_members, col("stray_blocks"), link))


def assign_components(
    items: DataFrame, classes: DataFrame, matches: DataFrame, is_self_linked: Column
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the smallest id in the connected component, to ``items``.

    ``is_self_linked`` indicates whether the items within a class link to each other. ``n_links`` is complete only if
    ``matches`` comes from :func:`link_groups`.
    """
    intra_class_links = classes.where(is_self_linked & (col("weight") > 1)).select(
        "digest", "id", col("weight") - 1
    )
    links_by_digest = (
        matches.select("digest", "id", "links")
        .union(intra_class_links)
        .groupBy("digest")
    )
    link_counts = checkpoint_and_cleanup(
        links_by_digest.agg(
            F.min("id").alias("first_id"), F.sum("links").alias("n_links")
        )
    )
    items_with_counts = items.where(_is_comparable()).join(
        with_join_hint(link_counts), "digest", "left"
    )
    roots = connected_components(
        matches.select("id", "root").union(items_with_counts.select("id", "first_id"))
    )
    all_items = union_by_name(items_with_counts, items.where(~_is_comparable()))
    return all_items.join(
        with_join_hint(roots).withColumnRenamed("node", "id"), "id", "left"
    ).select(
        *items.columns,
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("root", "id").alias("component_id")
    )


def _is_comparable() -> Column:
    return col("id").isNotNull() & col("digest").isNotNull()


def _count_blocks(members: DataFrame, load: Column) -> DataFrame:
    """Return the number of ``blocks`` for each group that needs more than one."""
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(least(load, lit(1.0)))).cast("int").alias("blocks")
    )
    return checkpoint_and_cleanup(block_counts.where(col("blocks") > 1))


def _assign_blocks(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    members_with_counts = members.join(
        with_join_hint(block_counts), "group", "left"
    ).fillna(1, "blocks")
    return members_with_counts.withColumn("block", _hash_to_block("blocks"))


def _hash_to_block(count_column: str) -> Column:
    return pmod(xxhash64("digest"), count_column).cast("int")


def _compare_blocks(
    block_members: DataFrame, num_probe_blocks: Column, link: Callable[[Tile], Edges]
) -> DataFrame:
    """Compare each of a group's first ``num_probe_blocks`` blocks with every block in the group, including itself."""
    num_tiles = when(col("block") < num_probe_blocks, col("blocks")).otherwise(
        num_probe_blocks
    )
    tiled = block_members.withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
    tiled = tiled.withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    )
    sorted_tiles = (
        tiled.drop("other", "blocks")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
    )
    schema = "digest binary, id long, links long, root long"
    return checkpoint_and_cleanup(
        map_batches(
            sorted_tiles, lambda batches: _find_tile_edges(batches, link), schema
        )
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], link: Callable[[Tile], Edges]
) -> Iterator[Columns]:
    for tile in _iter_tiles(batches):
        rows, (src, dst) = tile.rows, link(tile)
        if len(src):
            weights = rows["weight"].to_numpy()
            num_rows = rows.num_rows
            link_counts = (
                np.bincount(src, weights[dst], num_rows)
                + np.bincount(dst, weights[src], num_rows)
            ).astype(np.int64)
            linked_rows = np.flatnonzero(link_counts)
            ids = rows["id"].to_numpy()
            yield [
                rows["digest"].take(linked_rows),
                ids[linked_rows],
                link_counts[linked_rows],
                ids[find_local_roots(num_rows, src, dst)[linked_rows]],
            ]


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    """Yield the tiles that have at least one pair to compare. A tile may span multiple batches."""

    def iter_runs() -> Iterator[tuple]:
        for batch in batches:
            key_columns, blocks = [batch[name].to_numpy() for name in _TILE_KEY], batch[
                "block"
            ].to_numpy()
            offsets = run_offsets(*key_columns)
            tile_keys = zip(
                *(column[offsets[:-1]].tolist() for column in key_columns), strict=True
            )
            for tile_key, (start, end) in zip(
                tile_keys, pairwise(offsets.tolist()), strict=True
            ):
                yield tile_key, batch, start, blocks[start:end]

    for (_, low_block, high_block), runs in groupby(iter_runs(), itemgetter(0)):
        runs = list(runs)
        blocks = np.concatenate([run_blocks for *_, run_blocks in runs])
        if len(blocks) > 1 and (blocks[0], blocks[-1]) == (low_block, high_block):
            slices = [
                batch.slice(start, len(run_blocks))
                for _, batch, start, run_blocks in runs
            ]
            yield Tile(
                pa.concat_batches(slices) if slices[1:] else slices[0],
                int(blocks.searchsorted(high_block)),
            )
