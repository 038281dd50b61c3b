import math
from collections import defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from spendcast.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from spendcast.llm.queries import PACKING_VOCABULARY, packed_pieces
from spendcast.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    random_text,
    table,
    unpack_token_ids,
)
from tests.llm.test_tokenizing import reference_token_ids


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 6))
def test_best_fit_matches_linear_search(lengths, max_open):
    packer, open_capacities = BestFitPacker(20, max_open), []
    sequence_lengths = defaultdict(int)
    for length in lengths:
        capacity = min(
            (capacity for capacity in open_capacities if capacity >= length), default=20
        )
        if capacity < 20:
            open_capacities.remove(capacity)
        open_capacities = sorted(filter(None, [*open_capacities, capacity - length]))[
            -max_open:
        ]
        sequence_id, offset = packer.place(length)
        assert offset == 20 - capacity == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length


def test_pieces_reassemble_into_documents_and_sequences(spark):
    path = resolve_tokenizer_path(PACKING_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 30,
        " a" * 31,
        " a" * 32,
        " a" * 63,
        "same",
        "same",
        random_text(30_000, 1),
    ]
    pieces = pack_documents(
        table(spark, enumerate(texts)), path, 2, sequence_length=32, open_sequences=3
    )
    assert "Exchange" not in get_physical_plan(pieces)
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in pieces.collect():
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for doc_id, text in enumerate(texts):
        piece_rows = sorted(by_document[doc_id], key=lambda row: row.piece)
        assert unpack_token_ids(
            b"".join(row.ids for row in piece_rows)
        ) == reference_token_ids(path, text)
        starts = accumulate((row.length for row in piece_rows[:-1]), initial=0)
        assert [(row.piece, row.start) for row in piece_rows] == list(enumerate(starts))
        assert all(row.length == 32 for row in piece_rows[1:])
    assembled = {row.sequence_id: row for row in assemble_sequences(pieces).collect()}
    for sequence_id, piece_rows in by_sequence.items():
        piece_rows.sort(key=lambda row: row.offset)
        *offsets, end = accumulate((row.length for row in piece_rows), initial=0)
        assert (
            [row.offset for row in piece_rows]
            == offsets
            == assembled[sequence_id].offsets
        )
        assert end <= 32
        assert assembled[sequence_id].ids == b"".join(row.ids for row in piece_rows)


def test_duplicate_rows_null_ids_and_empty_input(spark):
    path = resolve_tokenizer_path(PACKING_VOCABULARY)
    pieces = pack_documents(table(spark, [(1, "a"), (1, "a"), (None, None)]), path, 2)
    assert_same_rows(pieces.select("doc_id", "length"), [(1, 2), (1, 2), (None, 1)])
    assert pack_documents(table(spark, []), path, 2).collect() == []


def test_sample_corpus_packing_is_near_optimal(spark, data_root):
    pieces = packed_pieces(spark, str(data_root / "sf0.01"))
    num_tokens, num_sequences = pieces.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_sequences <= 1.01 * math.ceil(num_tokens / 1024)
