"""Score toxicity with a factorization machine over hashed terms.

Each text is represented as a set of hashed lowercase words and stems. The model learns pairwise
interactions as well as per-term weights, so an insult that co-occurs with a mention of a group can
contribute more than the two do separately. Features are binary rather than term frequencies, so a
few abusive words are not diluted in a long text.

Spark draws a bounded sample of labelled rows, hashes its terms and selects the most discriminative.
The model is fitted on that small matrix and then scores all documents in one pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.literals import named_column
from voltlake.llm.batches import (
    hash_strings,
    list_array,
    list_values,
    map_texts,
    offsets_to_segment_ids,
    split_words,
)
from voltlake.llm.factorization import FactorizationMachine, fit_factorization_machine
from voltlake.llm.frames import select_texts, sample_training_data
from voltlake.runtime import materialize

NON_WORD_PATTERN = r"[^\pL\pM\pN ]+"
STEM_LENGTHS = (4, 6)
TERM_BITS = 31
THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Training uses at most ``max_rows`` examples, half per class, and ``max_terms`` terms. ``rank``
    is the latent factor dimension; 0 gives a linear model. ``penalty`` is the regularization
    strength; higher values give a sparser model.
    """

    max_rows: int = 10_000
    max_terms: int = 4096
    rank: int = 4
    penalty: float = 5.0
    steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the sorted term hashes that form its vocabulary."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the text is toxic."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(*_extract_term_sets(texts, self.terms))
            )

        return map_texts(text, predict_proba, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents joined by id to their 0 or 1 ``labels``.

    Other label values, nulls and unmatched ids are excluded. An id with conflicting labels is
    treated as toxic. If the examples all belong to one class, the model always predicts that
    class. If there are no examples, every text scores 0.
    """
    label = named_column(label_column).cast("int")
    valid_labels_df = labels.filter(label.isin(0, 1)).select(
        named_column(id_column).alias("doc_id"), label.alias("label")
    )
    texts_df = select_texts(docs, id_column, text_column)
    sample_df = materialize(
        sample_training_data(texts_df, valid_labels_df, config.max_rows, config.seed)
    )
    num_examples, num_toxic = sample_df.agg(F.count("*"), F.sum("label")).first()
    if not num_toxic or num_toxic == num_examples:
        bias = np.inf if num_toxic else -np.inf
        return ToxicityModel(
            np.empty(0, np.int64),
            FactorizationMachine(bias, np.empty(0), np.empty((0, 0))),
        )

    terms, log_ratios = _select_discriminative_terms(
        sample_df, num_toxic, num_examples - num_toxic, config.max_terms
    )
    features = _build_terms_column(F.col("text"), terms).alias("features")
    training_table = (
        sample_df.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    )
    # Penalize individually discriminative terms less, as in the adaptive lasso (Zou 2006).
    penalties = config.penalty / (1 + log_ratios**4)
    machine = fit_factorization_machine(
        *list_values(training_table["features"]),
        training_table["label"].to_numpy(),
        penalties,
        config.rank,
        config.steps,
        config.seed,
    )
    return ToxicityModel(terms, machine)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for each row.

    The score depends only on the full text. Null and empty texts are scored like a text with no
    in-vocabulary terms. Null ids, duplicate ids and duplicate rows are preserved. Empty input
    produces an empty result. Other columns are ignored.
    """
    texts_df = select_texts(docs, id_column, text_column)
    scored_df = texts_df.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _select_discriminative_terms(
    sample_df: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms whose document frequency differs most by class, and their log ratios."""
    counts_df = (
        sample_df.select(
            "label", F.explode(_build_terms_column(F.col("text"))).alias("term")
        )
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter(F.col("toxic") + F.col("clean") > 1)
    )
    # Smooth both rates with one pseudo-count, split between the classes in proportion to size.
    smoothing = 1 / (num_toxic + num_clean)
    rates = (
        F.col("toxic") / num_toxic + smoothing,
        F.col("clean") / num_clean + smoothing,
    )
    log_ratio = F.log(rates[0] / rates[1])
    top_terms_df = counts_df.orderBy(
        F.desc((rates[0] - rates[1]) * log_ratio), "term"
    ).limit(max_terms)
    top_terms = (
        top_terms_df.select("term", log_ratio.alias("log_ratio"))
        .toArrow()
        .sort_by("term")
    )
    return (
        top_terms["term"].to_numpy().astype(np.int64),
        top_terms["log_ratio"].to_numpy(),
    )


def _build_terms_column(text: Column, vocabulary: np.ndarray | None = None) -> Column:
    return map_texts(
        text,
        lambda texts: list_array(*_extract_term_sets(texts, vocabulary)),
        "array<int>",
    )


def _extract_term_sets(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return row offsets and each text's distinct term hashes, or their ``vocabulary`` indices."""
    words, offsets = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), NON_WORD_PATTERN, " ")
    )
    encoded = words.dictionary_encode()
    doc_bits = offsets_to_segment_ids(offsets) << TERM_BITS
    word_indices = encoded.indices.to_numpy()
    pairs = []
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    stems = {
        size: pc.utf8_slice_codeunits(encoded.dictionary, 0, size)
        for size in STEM_LENGTHS
    }
    for min_length, term_strings in {0: encoded.dictionary, **stems}.items():
        terms = (
            hash_strings(term_strings, min_length) >> np.uint64(64 - TERM_BITS)
        ).astype(np.int64)
        if vocabulary is not None:
            terms = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
        valid_positions = np.flatnonzero(
            ((lengths >= min_length) & (terms >= 0))[word_indices]
        )
        pairs.append(doc_bits[valid_positions] | terms[word_indices[valid_positions]])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    row_offsets = np.searchsorted(pairs, np.arange(len(offsets)) << TERM_BITS)
    return row_offsets, (pairs & (2**TERM_BITS - 1)).astype(np.int32)
