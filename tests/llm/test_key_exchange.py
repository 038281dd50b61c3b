import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from spendcast.llm.arrays import RaggedArray, slice_batches
from spendcast.llm.key_exchange import exchange_keys
from spendcast.llm.shingles import HASH_DTYPE, build_shingles, split_words
from tests.comparing import assert_same_rows
from tests.llm.corpus import reference_shingles


@given(
    st.lists(st.none() | st.text("aAbÉé \n\x0b\x1c\xa0", max_size=25), max_size=8),
    st.integers(1, 6),
)
def test_hashing_preserves_shingle_overlap(texts, shingle_size):
    words = split_words(pa.array(texts, pa.string()))
    hash_sets = [
        set(row)
        for row in build_shingles(words.hashes, shingle_size).to_lists().to_pylist()
    ]
    shingle_sets = [reference_shingles(text, shingle_size) for text in texts]
    assert [[len(left & right) for right in hash_sets] for left in hash_sets] == [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ]


def test_batch_slices_respect_limits_and_preserve_rows():
    batch = pa.record_batch(
        {"text": ["abc", None, "de", "f" * 99, "", "", "", "", "g"]}
    )
    assert [
        batch_slice.num_rows
        for batch_slice in slice_batches([batch], "text", max_size=4, max_rows=3)
    ] == [2, 1, 1, 3, 2]


def test_returns_shared_keys_for_each_document(spark, many_partitions):
    rng = random.Random(0)
    key_pool = [rng.getrandbits(64) for _ in range(30_000)]
    keys_by_doc = {
        doc_id: rng.choices(key_pool, k=doc_id % 5) * 2 + key_pool[: doc_id % 3 == 0]
        for doc_id in range(-9, 10_000)
    }
    rows = [
        (doc_id, 0, np.array(doc_keys, HASH_DTYPE).tobytes())
        for doc_id, doc_keys in keys_by_doc.items()
    ]
    df = spark.createDataFrame(rows, "id long, tag long, keys binary").repartition(2)

    def to_columns(shared):
        ids = shared.rows["id"].take(shared.row)
        sizes = shared.sizes[shared.row]
        return [
            ids,
            sizes,
            [str(key) for key in shared.key],
            shared.leader.copy(),
            np.minimum(shared.commonness, 15),
        ]

    schema = "id long, size long, key string, leader long, commonness int"
    result = exchange_keys(
        df,
        lambda batch: RaggedArray.of_binary(batch[2], HASH_DTYPE),
        10**6,
        to_columns,
        schema,
        with_leaders=True,
    )
    doc_ids_by_key = defaultdict(set)
    for doc_id, doc_keys in keys_by_doc.items():
        for key in doc_keys:
            doc_ids_by_key[key].add(doc_id)
    min_id_by_key = {
        key: min(ids) for key, ids in doc_ids_by_key.items() if len(ids) > 1
    }
    assert_same_rows(
        result,
        [
            (
                doc_id,
                len(set(keys_by_doc[doc_id])),
                str(key),
                min_id,
                min(int(4 * math.log2(len(doc_ids_by_key[key]))), 15),
            )
            for key, min_id in min_id_by_key.items()
            for doc_id in doc_ids_by_key[key]
        ],
    )
