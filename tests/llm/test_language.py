import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from spendcast.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from spendcast.llm.queries import document_languages, is_held_out, read_corpus_table
from tests.comparing import assert_same_rows, column_by_key
from tests.llm.corpus import get_physical_plan, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with disjoint eight-letter alphabets. There are enough to require multi-byte bitmasks.
ALPHABETS = {
    f"l{lang_index}": [chr(0x4E00 + 8 * lang_index + n) for n in range(8)]
    for lang_index in range(9)
}
ALPHABETS["abc"] = list("abcdefgh")


def generate_text(alphabet, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, generate_text(alphabet, 3000), language)
        for language, alphabet in ALPHABETS.items()
    ]
    noisy_rows = [
        (2, None, "abc"),
        (3, "xyz " * 99, None),
        (None, "12", "digits"),
        (4, generate_text(ALPHABETS["l0"], 40), "abc"),
    ]
    return fit_language_model(
        table(spark, rows + noisy_rows + noisy_rows, LABELLED_SCHEMA), min_share=1e-4
    )


def test_predictions(spark, model):
    texts = {
        language: generate_text(alphabet, 20, seed=1)
        for language, alphabet in ALPHABETS.items()
    }
    cases = [
        *texts.items(),
        ("abc", texts["abc"].upper()),
        ("abc", "a"),
        (
            "l3",
            generate_text("abcdefgh", 200_000)
            + " "
            + generate_text(ALPHABETS["l3"], 220_000),
        ),
        *(("und", text) for text in (None, "", " \n", "12 ½ ... 🙂")),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    result = identify_languages(
        table(spark, [(doc_id, text) for doc_id, (_, text) in cases_with_ids]), model
    )
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, language) for doc_id, (language, _) in cases_with_ids],
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.3 < row.score <= 1
        for row in rows
    )


def test_scores_are_corrected_for_false_positives(spark):
    high_fpr_model = fit_language_model(
        table(spark, [(1, generate_text("abcdefgh", 9000), "abc")], LABELLED_SCHEMA),
        [5],
        min_share=1e-3,
    )
    assert high_fpr_model.false_positive_rates[0] > 0.01
    _, scores = high_fpr_model.predict(
        pa.array([generate_text([chr(0x5000 + n) for n in range(500)], 50_000)])
    )
    assert scores[0] < 0.003


def test_tie_break_prefers_language_with_more_training_text(spark):
    tied_model = fit_language_model(
        table(spark, [(1, "ab", "rare"), (2, "ab ab", "usual")], LABELLED_SCHEMA)
    )
    assert tied_model.predict(pa.array(["ab", "zz"]))[0].tolist() == ["usual", "usual"]


def test_filter_returns_matching_rows_unchanged(spark, model):
    documents = table(
        spark,
        enumerate(
            [
                generate_text("abcdefgh", 9),
                generate_text(ALPHABETS["l1"], 9),
                "xyz zyx",
                None,
            ]
        ),
    )
    assert_same_rows(
        filter_by_language(documents, model), documents.where("doc_id < 2")
    )
    assert_same_rows(
        filter_by_language(documents, model, ["l1"]), documents.where("doc_id = 1")
    )
    assert (
        get_physical_plan(filter_by_language(documents, model)).count("ArrowEvalPython")
        == 1
    )


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    documents = table(spark, [(1, "abc"), (2, "1")])
    assert column_by_key(
        identify_languages(documents, empty_model), "lang_pred", "doc_id"
    ) == {1: "und", 2: "und"}
    assert [
        row.doc_id for row in filter_by_language(documents, empty_model).collect()
    ] == [1]
    assert identify_languages(table(spark, []), model).collect() == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    documents = read_corpus_table(spark, str(data_root / "sf0.01"), "documents")
    mislabelled = documents.withColumn(
        "lang", when(is_held_out(), "wrong").otherwise(col("lang"))
    )
    mislabelled.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        document_languages(spark, str(tmp_path))
        .where("held_out")
        .join(documents, "doc_id")
        .collect()
    )
    assert len(rows) > 150
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
