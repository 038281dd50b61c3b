import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendcast.errors import InvalidRequestError
from spendcast.llm.arrays import RaggedArray
from spendcast.llm.queries import PACKING_VOCABULARY, STORE_VOCABULARY
from spendcast.llm.tokenizing import (
    DocumentEncoder,
    WordEncodingCache,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, edge_case_text, random_text

cached_tokenizer = cache(Tokenizer.from_file)
cached_encoder = cache(DocumentEncoder)


def reference_token_ids(path, text):
    tokenizer = cached_tokenizer(path)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, STORE_VOCABULARY])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_text | st.text(max_size=12), max_size=6))
@example(texts=EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    path = resolve_tokenizer_path(name)
    ids = cached_encoder(path, 2).encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == [
        reference_token_ids(path, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(PACKING_VOCABULARY)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    ids = DocumentEncoder(str(path), 2).encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.to_lists().to_pylist() == [
        reference_token_ids(str(path), text) for text in EDGE_CASE_TEXTS
    ]


def test_full_cache_evicts_new_words_and_encodes_correctly():
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words)
        return RaggedArray.of_binary(pa.array(words))

    word_cache = WordEncodingCache(encode_as_bytes, capacity=40)
    for seed in [1, 2, 3, 2, 1, 3]:
        text = "always " + random_text(30, seed)
        assert (
            word_cache.encode_texts(pa.array([text]))[0].astype(np.uint8).tobytes()
            == text.encode()
        )
    assert cache_misses.count("always") == 1
    assert len(cache_misses) > len(set(cache_misses))


def test_tokenizer_directory_is_required(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert resolve_tokenizer_path("a.json", "there") == "there/a.json"
    with pytest.raises(InvalidRequestError):
        resolve_tokenizer_path("a.json")
