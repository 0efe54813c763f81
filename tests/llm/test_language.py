"""Tests for language identification on held-out texts."""

from statistics import fmean

import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, SYLLABLES, documents, prose, texts
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    read_raw_rows,
    collect_tuples,
)
from voltlake.llm import language, queries
from voltlake.llm.language import (
    TrainingConfig,
    drop_unknown_languages,
    fit_language_model,
    identify_language,
)
from voltlake.llm.recipe import read_table

CORPUS = [
    (100 + i, prose(i, 60, lang), lang, "", 0)
    for i, lang in enumerate([*SYLLABLES] * 40)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, CORPUS + EDGE_CASE_DOCUMENTS))


def test_identifies_and_accepts_short_and_long_texts(spark, model):
    cases = [(lang, num_words) for lang in SYLLABLES for num_words in (2, 20, 5000)]
    docs = texts(
        spark, *(prose(999, num_words, lang).title() for lang, num_words in cases)
    )
    predictions_df = identify_language(docs, model).select(
        "doc_id", "lang_pred", "rejected"
    )
    assert_rows_equal(
        predictions_df, [(i, lang, False) for i, (lang, _) in enumerate(cases)]
    )
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_chunking_long_text_does_not_change_predictions(spark, model, monkeypatch):
    docs = texts(spark, prose(1, 300, "de"), "", prose(2, 5))
    expected = collect_tuples(identify_language(docs, model))
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 7)
    assert_rows_equal(identify_language(docs, model), expected)


def test_rejects_unknown_languages_by_distance(spark, model):
    docs = texts(
        spark, "Это совсем другой язык.", "这是另一种语言", "xkq vvjy qqbx " * 500
    )
    for row in identify_language(docs, model).collect():
        assert row.rejected and row.lang_pred in SYLLABLES and 0 <= row.score < 0.2


@pytest.mark.parametrize("unknown", ["de", "en"])
def test_rejects_unknown_language_in_known_script(spark, folders, unknown):
    docs = read_table(spark, folders["sample"], "documents")
    fitted_model = fit_language_model(docs.filter(docs["lang"] != unknown))
    rows = (
        identify_language(docs, fitted_model)
        .join(docs["doc_id", "lang"], "doc_id")
        .collect()
    )
    assert fmean(row.rejected for row in rows if row.lang == unknown) > 0.85
    assert fmean(row.rejected for row in rows if row.lang != unknown) < 0.005


def test_model_trained_on_few_words_accepts_long_texts(spark):
    fitted_model = fit_language_model(documents(spark, [(1, prose(1, 2), "en", "", 0)]))
    assert (
        not identify_language(texts(spark, prose(2, 5000)), fitted_model)
        .first()
        .rejected
    )


def test_multi_script_language_gets_one_centroid_per_script(spark):
    to_cyrillic = {
        code: code + ord("а") - ord("a") for code in range(ord("a"), ord("z") + 1)
    }
    rows = [
        (i, prose(i, 80).translate(to_cyrillic if i % 2 else {}), "sr", "", 0)
        for i in range(60)
    ]
    docs = documents(spark, rows)

    def compute_min_score(num_centroids: int) -> float:
        fitted_model = fit_language_model(
            docs, TrainingConfig(centroids_per_language=num_centroids)
        )
        return min(row.score for row in identify_language(docs, fitted_model).collect())

    assert compute_min_score(2) > 0.85 > 0.72 > compute_min_score(1)


def test_handles_edge_cases(spark, model):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    actual = collect_tuples(identify_language(docs, model))
    assert_rows_equal(
        [row[:1] for row in actual], [row[:1] for row in EDGE_CASE_DOCUMENTS]
    )
    undetermined = [(doc_id, "und", 0.0, 1.0, True) for doc_id in (1, 2, 3, 5, None)]
    assert_rows_equal([row for row in actual if row[1] == "und"], undetermined)
    filtered_df = drop_unknown_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id"), [row[:1] for row in actual if not row[-1]]
    )


def test_model_trained_on_empty_input_rejects_only_texts_without_letters(spark, model):
    empty_df = documents(spark, [])
    predictions_df = identify_language(
        texts(spark, "word", "1", None), fit_language_model(empty_df)
    )
    assert_rows_equal(predictions_df, [(i, "und", 0.0, 1.0, i > 0) for i in range(3)])
    assert identify_language(empty_df, model).isEmpty()


def test_query_predicts_language_of_held_out_documents(spark, folders):
    lang_by_id = {
        row["doc_id"]: row["lang"]
        for row in read_raw_rows(folders["sample"], "documents")
    }
    rows = queries.language_predictions(spark, folders["sample"]).collect()
    assert len(rows) == len(lang_by_id)
    assert (
        fmean(row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )
    assert fmean(row.rejected for row in rows) < 0.005
