"""Tests for cross-entropy difference scoring against in-memory reference n-gram models."""

import math
from collections import Counter
from statistics import fmean, median

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import assert_rows_equal, read_raw_rows, collect_tuples
from voltlake.llm import cross_entropy, queries, tallies
from voltlake.llm.batches import lengths_to_offsets
from voltlake.llm.cross_entropy import NgramConfig, cross_entropy_difference

CORPUS = [
    (i, prose(i, 5 + i, lang) + ".", lang, "", 0)
    for i, lang in enumerate(["en", "de"] * 20)
]


def reference_scores(rows: list[tuple], config: NgramConfig) -> list[tuple]:
    def tokenize(text):
        lowercased = (text or "").replace("İ", "i").lower()
        return regex.findall(r"[\pL\pM\pN]+|[^\pL\pM\pN \t-\r]+", lowercased)

    def extract_ngrams(text):
        tokens = [
            token if token_counts[token] >= config.min_count else "<unk>"
            for token in tokenize(text)
        ]
        padded = ["<s>"] * (config.order - 1) + tokens + ["</s>"]
        return [tuple(padded[i : i + config.order]) for i in range(len(tokens) + 1)]

    def count_ngrams(ngrams):
        suffixes = [ngram[start:] for ngram in ngrams for start in range(config.order)]
        return Counter([*suffixes, *(("history", suffix[:-1]) for suffix in suffixes)])

    def compute_loss(ngrams, counts, leave_one_out):
        scale = target_counts["history", ()] / max(1, counts["history", ()])
        counts = counts - count_ngrams(ngrams) if leave_one_out else counts
        losses = []
        for ngram in ngrams:
            prob = (scale * counts[ngram[-1:]] + 1) / (
                scale * counts["history", ()] + vocab_size
            )
            for suffix in (ngram[-length:] for length in range(2, config.order + 1)):
                prob = scale * counts[suffix] + config.prior * prob
                prob /= scale * counts["history", suffix[:-1]] + config.prior
            losses.append(-math.log2(prob))
        return fmean(losses)

    token_counts = Counter(
        token for row in rows if row[2] == "en" for token in tokenize(row[1])
    )
    vocab_size = 2 + sum(count >= config.min_count for count in token_counts.values())
    docs = [(row[0], row[2] == "en", extract_ngrams(row[1])) for row in rows]
    target_counts = count_ngrams(
        [ngram for _, in_target, ngrams in docs if in_target for ngram in ngrams]
    )
    background_counts = count_ngrams(
        [ngram for _, _, ngrams in docs for ngram in ngrams]
    )
    results = []
    for doc_id, in_target, ngrams in docs:
        target_loss = compute_loss(ngrams, target_counts, in_target)
        background_loss = compute_loss(ngrams, background_counts, True)
        results.append(
            (
                doc_id,
                in_target,
                len(ngrams),
                target_loss,
                background_loss,
                target_loss - background_loss,
            )
        )
    return results


@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_integer_encoding_round_trips(sequences):
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    offsets = lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences], np.int64)
    )
    decoded = tallies.decode(tallies.encode(values, offsets))
    assert [array.tolist() for array in decoded] == [values.tolist(), offsets.tolist()]


@pytest.mark.parametrize(
    "models",
    [NgramConfig(order=1), NgramConfig(), NgramConfig(3, prior=2.5, min_count=1)],
)
def test_scores_use_global_ngram_counts(spark, monkeypatch, models):
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 500)
    rows = CORPUS + EDGE_CASE_DOCUMENTS
    scores_df = cross_entropy_difference(
        documents(spark, rows), F.col("lang") == "en", models
    )
    assert_rows_equal(scores_df, reference_scores(rows, models))


@pytest.mark.parametrize(
    "rows", [CORPUS, EDGE_CASE_DOCUMENTS[:3], []], ids=["prose", "blank", "empty"]
)
def test_scores_are_zero_without_target_documents(spark, rows):
    scores_df = cross_entropy_difference(documents(spark, rows), F.lit(False))
    assert_rows_equal(
        scores_df.select("doc_id", "score"), [(row[0], 0.0) for row in rows]
    )


def test_high_quality_held_out_documents_score_lower(spark, folders):
    quality = {
        row["doc_id"]: row["quality"]
        for row in read_raw_rows(folders["sample"], "labels")
    }
    scores_df = queries.cross_entropy_scores(spark, folders["sample"])
    rows = collect_tuples(scores_df.select("doc_id", "held_out", "in_target", "score"))
    assert len(rows) == len(read_raw_rows(folders["sample"], "documents"))
    assert not any(held_out and in_target for _, held_out, in_target, _ in rows)
    good_scores, bad_scores = (
        [row[3] for row in rows if row[1] and quality.get(row[0]) == label]
        for label in (1, 0)
    )
    assert median(good_scores) < median(bad_scores)
    assert fmean(good < bad for good in good_scores for bad in bad_scores) > 0.7
