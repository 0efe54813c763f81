"""Tests for review processing, mainly the join fallbacks for lookups too large to inline."""

from collections import defaultdict

import pytest

from tests.support import assert_rows_equal, make_df, collect_tuples
from voltlake.datasets import Datasets
from voltlake.lake import REPORTS
from voltlake.plans.queries import review_analysis_report
from voltlake.plans.reviews import ReviewReport
from voltlake.reviews.cleaning import clean_reviews
from voltlake.reviews.sentiment import score_reviews
from voltlake.reviews.terms import build_corpus_chunks, compute_term_frequencies

CLEANED_SCHEMA = "review_id string, vehicle_model string, clean_text string"


@pytest.fixture
def data(spark, folders):
    return Datasets(spark, folders["awkward"])


def test_join_based_cleaning_matches_single_regex_cleaning(data):
    reviews = data.silver["product_reviews"]
    assert_rows_equal(
        clean_reviews(reviews, max_pattern_names=2),
        collect_tuples(clean_reviews(reviews)),
    )


def test_join_based_scoring_matches_inline_scoring(data):
    inputs = data.silver["product_reviews"], data.read("review_lexicon")
    assert_rows_equal(
        score_reviews(*inputs, max_inline_words=2),
        collect_tuples(score_reviews(*inputs)),
    )


def test_negation_applies_only_to_next_word(spark, data):
    expected = [
        ("NOT... good", -0.55, "negative"),
        ("not very good", 0.55, "positive"),
        ("good and bad", 0.0, "neutral"),
        ("", 0.0, "neutral"),
    ]
    reviews = make_df(
        spark, "review_text string", *(row[:1] for row in expected), (None,)
    )
    assert_rows_equal(score_reviews(reviews, data.read("review_lexicon")), expected)


def test_top_terms_break_ties_lexicographically(spark, data):
    cleaned_df = make_df(spark, CLEANED_SCHEMA, (None, "m", "the the the z z é b"))
    top_terms = compute_term_frequencies(cleaned_df, data.read("review_lexicon"), top=2)
    assert_rows_equal(top_terms, [("m", "z", 2, 1, 1.0), ("m", "b", 1, 2, 0.5)])


def test_chunks_concatenate_to_full_corpus_per_model(data):
    cleaned_df = clean_reviews(data.silver["product_reviews"])
    expected = defaultdict(list)
    actual = defaultdict(list)
    for _, model, text in sorted(
        collect_tuples(cleaned_df), key=lambda r: (r[0] is None, r[0] or "", r[2])
    ):
        if model is not None:
            expected[model].append(text)
    for model, _, review_count, text in sorted(
        collect_tuples(build_corpus_chunks(cleaned_df, reviews_per_piece=4))
    ):
        assert review_count <= 4
        actual[model].append(text)
    assert actual.keys() == expected.keys()
    assert all(
        " ".join(actual[model]) == " ".join(texts) for model, texts in expected.items()
    )


def test_review_job_writes_all_report_tables(spark, folders, lake):
    review_analysis_report(spark, folders["tiny"], lake.root)
    reports = lake.layer(REPORTS)
    assert set(reports) == set(ReviewReport._fields)
    rated_count = reports["labelled_reviews"].filter("rating IS NOT NULL").count()
    assert reports["rating_statistics"].first().value_count == rated_count > 0
