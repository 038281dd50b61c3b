"""Find which of each row's many keys also occur in other rows, without exploding to one Spark row per key.

Each sender takes a slice of rows, sorts and deduplicates its keys, and sends one packed binary message to the owner of
each key range. Owners respond only for keys that occur in more than one row, and the responses are grouped by sender.
This avoids skew: a hot key found in a third of all rows reaches its owner once per slice rather than once per row, and
the rows that contain it are never collected in a single task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from spendcast.llm.arrays import RaggedArray, run_start_mask, run_offsets, slice_batches
from spendcast.llm.jobs import Columns, map_batches, map_groups, choose_bucket_count

KEYS_PER_OWNER = 1 << 19

# A holder packs a row index in the sender's slice with, in its low bits, the key's count in that slice (capped at 15).
_HOLDER_BITS, _COUNT_BITS = 16, 4
_MAX_KEY_COUNT = (1 << _COUNT_BITS) - 1
_ROWS_PER_SENDER = 1 << (_HOLDER_BITS - _COUNT_BITS)
_MESSAGE_SCHEMA = "sender long, is_ledger boolean, body binary"
# Keys are delta-encoded, and a posting stores the low bits of the gap. The high bits are almost always 0, so they go in
# a separate column, where shuffle compression removes them.
_GAP_BITS = 64 - _HOLDER_BITS
_POSTING_DTYPE = np.dtype([("gap_and_holder", "<u8")])
_RESPONSE_DTYPE = np.dtype([("key", "<u8"), ("row", "<u2"), ("commonness", "u1")])
_LEADER_FIELDS = [("leader", "<i8")]


@dataclass(frozen=True)
class SharedKeys:
    """A slice of rows, the distinct key count of each row, and one entry for each shared key of each row.

    ``commonness`` is the log-scaled number of rows that contain a key, and is identical for all of those rows.
    """

    rows: pa.RecordBatch
    sizes: np.ndarray
    key: np.ndarray
    row: np.ndarray
    commonness: np.ndarray
    leader: np.ndarray | None = None


def exchange_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], RaggedArray],
    expected_keys: int,
    finalize: Callable[[SharedKeys], Columns],
    schema: str,
    with_leaders: bool = False,
) -> DataFrame:
    """Find the shared keys in each slice of ``df`` and return the results of applying ``finalize`` to them.

    The first two columns of ``df`` identify a row and are passed to ``finalize``; the third is the text or binary
    column whose size bounds a slice. ``with_leaders`` also computes each key's ``leader``, the minimum of the first
    column over the rows that contain the key, which doubles the shuffle volume. ``expected_keys`` is only used to
    choose the number of owners.
    """
    num_owners = choose_bucket_count(
        df.sparkSession, expected_keys, KEYS_PER_OWNER, per_partition=4
    )
    *id_columns, content_column = df.columns[:3]
    posting_dtype, response_dtype = (
        np.dtype(dtype.descr + (_LEADER_FIELDS if with_leaders else []))
        for dtype in (_POSTING_DTYPE, _RESPONSE_DTYPE)
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_sender = TaskContext.get().partitionId() << 24
        for sender, batch in enumerate(
            slice_batches(batches, content_column, max_rows=_ROWS_PER_SENDER),
            first_sender,
        ):
            yield from _build_messages(
                sender,
                batch.select(id_columns),
                extract_keys(batch),
                num_owners,
                posting_dtype,
            )

    # Sort so that a retried task produces the same slices.
    messages = map_batches(
        df.sortWithinPartitions(*id_columns),
        emit_messages,
        f"owner long, high_bits binary, {_MESSAGE_SCHEMA}",
    )
    responses = map_groups(
        messages,
        "owner",
        lambda group: _build_responses(group, posting_dtype, response_dtype),
        _MESSAGE_SCHEMA,
    )
    return map_groups(
        responses,
        "sender",
        lambda group: finalize(_merge_responses(group, response_dtype)),
        schema,
    )


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size of a column in bytes, used to estimate the number of keys."""
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def _build_messages(
    sender: int,
    rows: pa.RecordBatch,
    keys: RaggedArray,
    num_owners: int,
    posting_dtype: np.dtype,
) -> Iterator[Columns]:
    """Yield one message per owner with each distinct key and the first row that contains it, then a ledger message.

    The ledger is routed back to the sender and holds the row identifiers, key counts and remaining key occurrences.
    """
    order = np.argsort(keys.values, kind="stable")
    sorted_keys = keys.values[order]
    row_indices = keys.rows()[order]
    is_distinct = run_start_mask(sorted_keys, row_indices)
    sorted_keys = sorted_keys[is_distinct]
    row_indices = row_indices[is_distinct]
    is_first = run_start_mask(sorted_keys)
    row_and_count = row_indices[is_first] << _COUNT_BITS | np.minimum(
        np.diff(run_offsets(sorted_keys)), _MAX_KEY_COUNT
    )
    distinct_keys = sorted_keys[is_first]
    owners = ((distinct_keys >> 32) * np.uint64(num_owners)) >> 32
    gaps = np.where(
        run_start_mask(owners),
        distinct_keys,
        np.diff(distinct_keys, prepend=distinct_keys[:1]),
    )
    postings = np.empty(len(distinct_keys), posting_dtype)
    postings["gap_and_holder"] = gaps << _HOLDER_BITS | row_and_count.view(np.uint64)
    if "leader" in posting_dtype.names:
        postings["leader"] = rows[0].to_numpy()[row_indices[is_first]]
    offsets = run_offsets(owners)
    high_bits, bodies = (
        RaggedArray(values, offsets).to_binary()
        for values in ((gaps >> _GAP_BITS).astype("<u2"), postings)
    )
    yield [
        owners[offsets[:-1]],
        high_bits,
        np.full(len(bodies), sender),
        [False] * len(bodies),
        bodies,
    ]

    duplicates = np.flatnonzero(~is_first)
    duplicates = duplicates[np.argsort(row_indices[duplicates], kind="stable")]
    ledger = rows.append_column(
        "key_count", pa.array(np.bincount(row_indices, minlength=len(keys)))
    )
    ledger = ledger.append_column(
        "further",
        RaggedArray.of_rows(
            sorted_keys[duplicates], row_indices[duplicates], len(keys)
        ).to_lists(),
    )
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, ledger.schema) as writer:
        writer.write_batch(ledger)
    yield [[-1 - sender], [b""], [sender], [True], [stream.getvalue().to_pybytes()]]


def _build_responses(
    messages: pa.RecordBatch, posting_dtype: np.dtype, response_dtype: np.dtype
) -> Columns:
    """Build one response for each sender with a shared key. A ledger forms its own group and is passed through."""
    if messages["is_ledger"][0].as_py():
        return messages.drop_columns(["owner", "high_bits"]).columns
    postings = RaggedArray.of_binary(messages["body"], posting_dtype)
    senders = messages["sender"].to_numpy()
    packed = postings.values["gap_and_holder"]
    high_bits = RaggedArray.of_binary(messages["high_bits"], "<u2").values
    gaps = high_bits.astype(np.uint64) << _GAP_BITS | packed >> _HOLDER_BITS
    row_and_count = packed.astype("<u2")
    keys = np.cumsum(gaps)
    keys -= np.repeat((keys - gaps)[postings.offsets[:-1]], postings.lengths)
    order = np.argsort(keys)
    by_key = RaggedArray(order, run_offsets(keys[order]))
    key_counts = by_key.sums((row_and_count & _MAX_KEY_COUNT)[order])
    shared_indices = np.flatnonzero(key_counts > 1)
    by_key = by_key.take(shared_indices)

    message_indices = postings.rows()[by_key.values]
    responses = np.empty(len(message_indices), response_dtype)
    responses["key"], responses["row"] = (
        keys[by_key.values],
        row_and_count[by_key.values] >> _COUNT_BITS,
    )
    responses["commonness"] = np.repeat(
        4 * np.log2(key_counts[shared_indices]), by_key.lengths
    )
    if "leader" in posting_dtype.names:
        leaders = np.minimum.reduceat(
            postings.values["leader"][by_key.values], by_key.offsets[:-1]
        )
        responses["leader"] = np.repeat(leaders, by_key.lengths)
    # Sort by row so that adjacent responses differ mainly in the key and compress well.
    order = np.argsort(message_indices * _ROWS_PER_SENDER + responses["row"])
    by_sender = RaggedArray(responses[order], run_offsets(message_indices[order]))
    return [
        senders[message_indices[order][by_sender.offsets[:-1]]],
        [False] * len(by_sender),
        by_sender.to_binary(),
    ]


def _merge_responses(messages: pa.RecordBatch, response_dtype: np.dtype) -> SharedKeys:
    ledger = pa.ipc.open_stream(
        messages["body"].filter(messages["is_ledger"])[0].as_py()
    ).read_next_batch()
    responses = RaggedArray.of_binary(
        messages["body"].filter(pc.invert(messages["is_ledger"])), response_dtype
    ).values
    responses = responses[np.argsort(responses["key"])]
    rows = ledger.select([0, 1])
    sizes = ledger[2].to_numpy()
    duplicate_keys = RaggedArray.of_lists(ledger[3])
    row_indices = np.concatenate((responses["row"], duplicate_keys.rows()))
    responses = np.concatenate(
        (responses, responses[np.searchsorted(responses["key"], duplicate_keys.values)])
    )
    return SharedKeys(
        rows,
        sizes,
        **{name: responses[name] for name in response_dtype.names}
        | {"row": row_indices},
    )
