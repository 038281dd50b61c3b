"""Semi join a large table against a key table without shuffling unmatched rows.

A small key table is broadcast. With a larger one, a plain join would shuffle every text only to discard most of them.
Instead, only the key hashes are anti-joined, and the unmatched hashes are written to the shared scratch directory,
partitioned by input chunk (the ``stretch`` column). A second scan uses them to drop unmatched rows before the shuffle.

The prefilter only drops hashes that are absent from the key table, and the remaining rows are joined on the full key.
If the second scan is chunked differently, more rows are shuffled but the result is the same.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct, xxhash64

from spendcast.llm.arrays import run_offsets
from spendcast.llm.jobs import resolve_arrow_uri, fits_broadcast, ship_library
from spendcast.runtime import scratch_folder

ROWS_PER_CHUNK = 1 << 21


def semi_join(df: DataFrame, keys_df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df``, a checkpointed table of fixed-size keys, on all its columns.

    Standard semi join semantics apply: null keys never match, and duplicate rows are preserved.
    """
    if fits_broadcast(keys_df, row_bytes):
        return df.join(keys_df.hint("broadcast"), keys_df.columns, "semi")
    return _prefilter_rows(df, keys_df).join(
        keys_df.hint("merge"), keys_df.columns, "semi"
    )


def _prefilter_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    key_hash = xxhash64(*keys_df.columns).alias("key")
    chunk_id = expr(f"monotonically_increasing_id() div {ROWS_PER_CHUNK}").alias(
        "stretch"
    )
    chunked_df = df.select(chunk_id, key_hash, struct("*").alias("row"))
    scratch_dir = scratch_folder(spark, "unlisted")
    unmatched_df = chunked_df.drop("row").join(
        keys_df.select(key_hash).hint("merge"), "key", "anti"
    )
    unmatched_df.repartition("stretch").write.partitionBy("stretch").parquet(
        scratch_dir
    )
    uri = resolve_arrow_uri(spark, scratch_dir)

    def may_match(chunk_ids: pa.Array, keys: pa.Array) -> pa.Array:
        chunk_ids, keys, keep_mask = (
            chunk_ids.to_numpy(),
            keys.to_numpy(),
            np.ones(len(keys), bool),
        )
        for start, end in pairwise(run_offsets(chunk_ids)):
            unmatched = _read_unmatched_keys(uri, int(chunk_ids[start]))
            chunk_keys = keys[start:end]
            keep_mask[start:end] = unmatched.searchsorted(
                chunk_keys
            ) == unmatched.searchsorted(chunk_keys, side="right")
        return pa.array(keep_mask)

    ship_library(spark.sparkContext)
    return chunked_df.where(arrow_udf(may_match, "boolean")("stretch", "key")).select(
        "row.*"
    )


@lru_cache(maxsize=1)
def _read_unmatched_keys(address: str, stretch: int) -> np.ndarray:
    """Return one chunk's unmatched key hashes in ascending order, or an empty array if its partition is missing."""
    fs, path = FileSystem.from_uri(address)
    keys = [np.zeros(0, np.int64)]
    for entry in fs.get_file_info(
        FileSelector(f"{path}/stretch={stretch}", allow_not_found=True)
    ):
        if entry.extension == "parquet":
            with fs.open_input_file(entry.path) as file:
                keys.append(
                    pq.ParquetFile(file).read(use_threads=False)["key"].to_numpy()
                )
    return np.sort(np.concatenate(keys))
