from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.errors import InvalidRequestError
from spendcast.llm import byte_pairs
from spendcast.llm.byte_pairs import (
    WORD_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
    read_ranks,
)
from spendcast.llm.queries import MULTILINGUAL_RANKS
from spendcast.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_same_rows, column_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_text,
    get_physical_plan,
    random_text,
    table,
    words,
)

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


def reference_encoder(ranks, pattern=WORD_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def codecs(path):
    return BytePairCodec(read_ranks(path)), reference_encoder(read_ranks(path))


@settings(deadline=None, max_examples=60)
@given(texts=st.lists(edge_case_text, max_size=20))
def test_encoding_matches_tiktoken_and_round_trips(codecs, texts):
    codec, reference_encode = codecs
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == list(map(reference_encode, texts))
    assert codec.decode(ids) == [text.encode() for text in texts]


@pytest.mark.parametrize("pattern", [WORD_PATTERN, r"(?s).{1,5}"])
def test_prefers_whole_word_then_lowest_rank_then_leftmost_merge(pattern):
    ranks = SINGLE_BYTE_RANKS | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
        b"aaa": 259,
        b"xyz": 260,
        b"c a": 261,
    }
    texts = ["abc", "aaaaa", "aaaaaab", "xyz", "xyzx", "ac aa"]
    ids = BytePairCodec(ranks, pattern).encode(pa.array(texts)).to_lists().to_pylist()
    assert ids == list(map(reference_encoder(ranks, pattern), texts))
    assert (ids[0], ids[3]) == ([97, 256], [260])


def test_encodes_very_long_words(codecs):
    codec, reference_encode = codecs
    texts = [
        "a" * 100_001,
        "x" + "ab" * 30_000,
        " " * 9_000 + "-" * 20_003,
        "".join(words(6_000, 1)),
        "日本" * 999,
    ]
    assert codec.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(reference_encode, texts)
    )


@settings(deadline=None, max_examples=25)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=60), max_size=8),
)
def test_windowed_encoding_matches_tiktoken_for_arbitrary_ranks(tokens, texts):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    with patch.object(byte_pairs, "WINDOW_BYTES", 4):
        ids = BytePairCodec(ranks).encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == list(map(reference_encoder(ranks), texts))


def test_dataframe_round_trips_without_shuffle(spark, path, codecs):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(500, 1) * 600]),
        (4, "x"),
        (None, "no id"),
    ]
    result_df = decode_documents(encode_documents(table(spark, rows), path), path)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df,
        [
            (doc_id, codecs[1](text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_decode_handles_unknown_ids_and_empty_input(spark, path):
    encoded_df = table(
        spark,
        enumerate([None, [], [0, 999_999], [0, None], [0]]),
        "doc_id long, tokens array<int>",
    )
    decoded_df = decode_documents(
        encoded_df.drop("ids").withColumnRenamed("tokens", "ids"), path
    )
    assert column_by_key(decoded_df, "decoded", "doc_id") == {
        0: b"",
        1: b"",
        2: None,
        3: None,
        4: b"!",
    }
    assert (
        decode_documents(encode_documents(table(spark, []), path), path).collect() == []
    )


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(InvalidRequestError):
        read_ranks(str(tmp_path / "ranks"))
