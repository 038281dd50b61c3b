"""Reduce sets to their size and shared elements, which fully determine their Jaccard similarities.

A set with too few shared elements cannot match. Sets with the same size and shared elements have the same matches, so
they form one equivalence class: a million instances of a template are compared only once per distinct size.
"""

import hashlib
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, octet_length

from spendcast.llm.arrays import RaggedArray, run_start_mask
from spendcast.llm.jobs import Columns, checkpoint_and_cleanup
from spendcast.llm.key_exchange import SharedKeys, exchange_keys
from spendcast.llm.set_index import min_candidate_size
from spendcast.llm.shingles import HASH_DTYPE

SHARED_SET_SCHEMA = "size long, digest binary, shingles binary"
SHINGLES_PER_BLOCK = 1 << 19


def shared_set_columns(shared: SharedKeys, threshold: Fraction) -> Columns:
    """Return each row's full set size, class digest and shared elements, sorted in a global order, rarest first.

    Rows with too few shared elements to match get no digest and no elements.
    """
    num_rows = len(shared.sizes)
    may_match = np.bincount(shared.row, minlength=num_rows) >= min_candidate_size(
        shared.sizes, threshold
    )
    entries = np.flatnonzero(may_match[shared.row])
    entries = entries[
        np.lexsort(
            (shared.key[entries], shared.commonness[entries], shared.row[entries])
        )
    ]
    sets = RaggedArray.of_rows(shared.key[entries], shared.row[entries], num_rows)
    digests = [None] * num_rows
    for row in np.flatnonzero(sets.lengths).tolist():
        digests[row] = hashlib.blake2b(
            sets[row], digest_size=16, salt=shared.sizes[row].tobytes()
        ).digest()
    return [shared.sizes, digests, sets.to_binary()]


def sets_of(classes: pa.RecordBatch) -> RaggedArray:
    return RaggedArray.of_binary(classes["shingles"], HASH_DTYPE)


def group_by_leaders(
    classes: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], RaggedArray],
    expected_keys: int,
) -> DataFrame:
    """Explode each class into one ``group`` per entry in ``leaders``, so classes with a common key share a group.

    A key's leader is the first class that contains it. Classes that share many keys usually have the same leader for
    all of them, so each class is shuffled once or twice rather than once per key.
    """

    def collect_leaders(shared: SharedKeys) -> Columns:
        entries = np.lexsort((shared.leader, shared.row))
        entries = entries[run_start_mask(shared.leader[entries], shared.row[entries])]
        rows, counts = np.unique(shared.row[entries], return_counts=True)
        return [
            shared.rows["digest"].take(rows),
            RaggedArray.of_lengths(shared.leader[entries], counts).to_lists(),
        ]

    sets = classes.select("id", "digest", "shingles", "size")
    schema = "digest binary, leaders array<long>"
    leaders = checkpoint_and_cleanup(
        exchange_keys(
            sets,
            extract_keys,
            expected_keys,
            collect_leaders,
            schema,
            with_leaders=True,
        )
    )
    return classes.join(leaders.hint("merge"), "digest").withColumn(
        "group", explode("leaders")
    )


def is_self_linked(threshold: Fraction) -> Column:
    """Return whether two sets in the same equivalence class meet the similarity threshold."""
    overlap = (octet_length("shingles") / HASH_DTYPE.itemsize).cast("long")
    return (
        overlap * threshold.denominator
        >= (2 * col("size") - overlap) * threshold.numerator
    )


def block_load(sets_per_block: int) -> Column:
    """Return the fraction of a block's capacity that a class uses."""
    return greatest(col("size") / SHINGLES_PER_BLOCK, lit(1 / sets_per_block))
