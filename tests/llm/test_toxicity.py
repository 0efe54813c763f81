"""Tests for the toxicity model on held-out texts. All insults and groups are synthetic test data."""

import random
import zlib
from statistics import fmean

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, read_raw_rows, collect_tuples
from voltlake.llm import queries
from voltlake.llm.factorization import FactorizationMachine
from voltlake.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"


def held_out_accuracy(
    spark, examples: list[tuple[str, int]], config: TrainingConfig
) -> float:
    docs_df = texts(spark, *(text for text, _ in examples))
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    model = fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, *labels[200:]), config)
    predictions = dict(collect_tuples(score_toxicity(docs_df, model).drop("score")))
    return fmean(predictions[doc_id] == label for doc_id, label in labels[:200])


def test_factorization_machine_includes_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(2, 6)))
    gram = model.factors.T @ model.factors
    three_feature_logit = (
        0.3
        + model.weights[[1, 2, 5]].sum()
        + (gram[1, 2] + gram[1, 5] + gram[2, 5]) / 3
    )
    actual, _ = model.log_odds(np.array([0, 3, 3, 4]), np.array([1, 2, 5, 0]))
    assert actual == pytest.approx([three_feature_logit, 0.3, 0.3 + model.weights[0]])


def test_learns_interactions_that_linear_model_misses(spark):
    # Each word is toxic with one group and harmless with the other, so no word alone predicts the label.
    rng, examples = random.Random(0), []
    for n in range(1000):
        word, group = rng.randrange(2), rng.randrange(2)
        text = (
            f"{['grubby', 'snarly'][word]} {prose(n, 8)} {['zorbs', 'quilps'][group]}"
        )
        examples.append((text, int(word == group)))
    assert held_out_accuracy(spark, examples, TrainingConfig()) > 0.95
    assert held_out_accuracy(spark, examples, TrainingConfig(rank=0)) < 0.8


def test_model_trained_on_capped_sample_detects_insult_at_any_text_length(spark):
    examples = [
        (
            prose(n, 3000 if n < 20 else n % 90) + " Dunderhead!" * (n % 7 == 0),
            int(n % 7 == 0),
        )
        for n in range(1000)
    ]
    assert held_out_accuracy(spark, examples, TrainingConfig(max_rows=120)) == 1


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    labels = [
        (1, 0),
        (2, None),
        (None, 1),
        (4, 0),
        (5, 7),
        (6, 0),
        (7, 0),
        (7, 1),
        (8, 1),
        (99, 1),
    ]
    model = fit_toxicity(
        docs_df, with_conflicting_columns(make_df(spark, LABEL_SCHEMA, *labels))
    )
    actual = collect_tuples(score_toxicity(docs_df, model))
    assert_rows_equal(
        [row[:1] for row in actual], [row[:1] for row in EDGE_CASE_DOCUMENTS]
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    assert len({score for doc_id, score, _ in actual if doc_id in (1, 2, 3)}) == 1
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0), ([(0, 0), (1, 1)], 0.5)],
)
def test_insufficient_training_data_gives_constant_score(spark, marks, score):
    docs_df = texts(spark, "one", None)
    model = fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, *marks))
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert scores == pytest.approx([score] * 2)


def test_job_has_high_held_out_accuracy_and_auc(spark, folders):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_raw_rows(folders["sample"], "labels")
    }
    rows = queries.toxicity_scores(spark, folders["sample"]).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    pos_scores, neg_scores = (
        [row.score for row in held_out_rows if labels[row.doc_id] == label]
        for label in (1, 0)
    )
    assert fmean(row.predicted == labels[row.doc_id] for row in held_out_rows) > 0.92
    assert fmean(pos > neg for pos in pos_scores for neg in neg_scores) > 0.85
