"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Training
examples are clustered per language with spherical k-means, so that different scripts, dialects or
registers get their own centroids. The prediction is the language of the most similar centroid.

Short texts contain too few n-grams to reach a high cosine similarity in any language, so distance
is measured relative to the maximum similarity achievable for the text's n-gram count. Texts above
the distance threshold are rejected as an unknown language. A single name or code can greatly
increase the distance of a short text, so the threshold is relaxed when there are few n-grams.

The model is fitted with Spark on a bounded sample and applied in a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.literals import named_column
from voltlake.llm.batches import (
    iter_chunk_slices,
    limit_arrow_batch_bytes,
    list_array,
    list_values,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from voltlake.llm.frames import select_texts, sample_training_data
from voltlake.runtime import materialize, repartition_if_few_files

UNDETERMINED = "und"
LETTER = r"\pL"
NON_LETTER = r"[^\pL\pM ]+"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 16
NUM_BUCKETS = 2**BUCKET_BITS
CHARACTERS_AT_ONCE = 2 * 1024**2
# The threshold is relaxed by NOISE_NGRAMS / (effective n-gram count), up to MAX_DISTANCE_MARGIN.
MAX_DISTANCE = 0.65
NOISE_NGRAMS = 40
MAX_DISTANCE_MARGIN = 0.2
MIN_EXAMPLES_PER_CENTROID = 10
CLUSTERING_ITERATIONS = 8
PREDICTION_TYPE = (
    "struct<lang_pred string, score double, distance double, rejected boolean>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to ``max_rows`` examples are used, with an equal quota per language."""

    max_rows: int = 4000
    centroids_per_language: int = 3
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: IDF weights, L2-normalized centroids and each centroid's language."""

    idf: np.ndarray  # shape: (NUM_BUCKETS,)
    centroids: np.ndarray  # shape: (NUM_BUCKETS, num_centroids)
    languages: tuple[str, ...]  # one per centroid

    def verdict(self, text: Column, max_distance: float = MAX_DISTANCE) -> Column:
        """Return a struct of the four prediction fields described in `identify_language`."""
        if not self.languages:
            fields = F.lit(UNDETERMINED), F.lit(0.0), F.lit(1.0), ~_has_letter(text)
            return F.struct(*fields).cast(PREDICTION_TYPE)
        # Maximum cosine similarity for a text with n n-grams, from the centroid's top n weights.
        max_scores = np.sqrt(
            np.cumsum(np.sort(self.centroids, axis=0)[::-1] ** 2, axis=0)
        )
        vocab_sizes = np.count_nonzero(self.centroids, axis=0)
        predict_batch = partial(self._verdicts, max_scores, vocab_sizes, max_distance)
        return map_texts(text, predict_batch, PREDICTION_TYPE)

    def _verdicts(
        self,
        max_scores: np.ndarray,
        vocab_sizes: np.ndarray,
        max_distance: float,
        texts: pa.Array,
    ) -> pa.Array:
        offsets, buckets, weights, tf_sums = _tfidf_vectors(texts, self.idf)
        cosines = _cosine_similarities(offsets, buckets, weights, self.centroids)
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        nearest = cosines.argmax(axis=1)
        scores = np.clip(cosines.max(axis=1), 0, 1) * has_letter
        distances = np.clip(
            1 - scores / max_scores[np.diff(offsets) - 1, nearest], 0, 1
        )
        # A centroid trained on very little text is as unreliable as a short input text.
        margin = np.minimum(
            MAX_DISTANCE_MARGIN,
            NOISE_NGRAMS / np.clip(tf_sums, 1, vocab_sizes[nearest]),
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        fields = {
            "lang_pred": labels.take(
                np.where(has_letter, nearest, len(self.languages))
            ),
            "score": scores,
            "distance": distances,
            "rejected": ~has_letter | (distances > max_distance + margin),
        }
        return pa.record_batch(fields).to_struct_array()


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample of rows with an id and a language, skipping texts with no letters."""
    labels = docs.select(
        named_column(id_column).alias("doc_id"),
        named_column(language_column).cast("string").alias("label"),
    )
    texts = select_texts(docs, id_column, text_column)
    sample = sample_training_data(texts, labels, config.max_rows, config.seed)
    sample = sample.withColumn("text", F.make_valid_utf8("text"))
    sample = materialize(sample.filter(_has_letter(F.col("text"))))

    ngrams = map_texts(
        F.col("text"), lambda batch: list_array(*_count_ngrams(batch)[:2]), "array<int>"
    )
    bucket_counts = (
        sample.select(F.explode(ngrams).alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_BUCKETS)
    doc_freqs[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    idf = (1 + np.log((1 + sample.count()) / (1 + doc_freqs))).astype(np.float32)

    def cluster_examples(examples: pa.Table) -> pa.Table:
        texts = examples.sort_by("doc_id")["text"].combine_chunks()
        centroids = _fit_centroids(texts, idf, config).T
        return pa.table(
            {
                "label": examples["label"][: len(centroids)],
                "number": np.arange(len(centroids)),
                "centroid": list_array(
                    NUM_BUCKETS * np.arange(len(centroids) + 1), centroids.ravel()
                ),
            }
        )

    schema = "label string, number bigint, centroid array<float>"
    centroid_table = (
        sample.groupBy("label").applyInArrow(cluster_examples, schema).toArrow()
    )
    centroid_table = centroid_table.sort_by(
        [("label", "ascending"), ("number", "ascending")]
    )
    centroids = (
        list_values(centroid_table["centroid"])[1].reshape(-1, NUM_BUCKETS).T.copy()
    )
    return LanguageModel(idf, centroids, tuple(centroid_table["label"].to_pylist()))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    max_distance: float = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``distance`` and ``rejected`` for each row.

    The score is the cosine similarity between the full text and the nearest centroid; ties go to
    the language that sorts first. A text whose distance exceeds ``max_distance`` (plus up to
    `MAX_DISTANCE_MARGIN` for short texts) is rejected but still labelled with its nearest language.
    Null texts and texts with no letters are labelled 'und', scored 0 and rejected. A model with no
    languages predicts 'und' for every text and rejects only those with no letters.

    Null ids, duplicate ids and duplicate rows are preserved. Empty input returns an empty result,
    and other columns are ignored.
    """
    texts = select_texts(docs, id_column, text_column)
    prediction = model.verdict(F.col("text"), max_distance).alias("verdict")
    return texts.select("doc_id", prediction).select("doc_id", "verdict.*")


def drop_unknown_languages(
    docs: DataFrame,
    model: LanguageModel,
    max_distance: float = MAX_DISTANCE,
    text_column: str = "text",
) -> DataFrame:
    """Filter out rows that `identify_language` rejects, leaving all columns unchanged."""
    prediction = model.verdict(named_column(text_column), max_distance)
    return limit_arrow_batch_bytes(repartition_if_few_files(docs)).filter(
        ~prediction["rejected"]
    )


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(LETTER), F.lit(False))


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text and return CSR-style (offsets, buckets, counts) arrays.

    N-grams do not cross word boundaries, but may include a leading or trailing space.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), NON_LETTER, " ")
    padded = "".join(f" {text} " for text in normalized.to_pylist())
    offsets = lengths_to_offsets(pc.utf8_length(normalized).to_numpy() + 2)
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS
    keys = np.empty(0, np.uint32)
    counts = np.empty(0, np.int64)
    for start in range(0, len(padded), CHARACTERS_AT_ONCE):
        end = start + CHARACTERS_AT_ONCE + MAX_NGRAM_LENGTH - 1
        prefixes = np.repeat(row_prefixes[:-1], np.diff(np.clip(offsets, start, end)))
        chunk_keys, chunk_counts = np.unique(
            _ngram_keys(padded[start:end], prefixes), return_counts=True
        )
        keys = np.append(keys, chunk_keys)
        counts = np.append(counts, chunk_counts)
        if start:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts)
    return (
        np.searchsorted(keys, row_prefixes),
        (keys % NUM_BUCKETS).astype(np.int32),
        counts,
    )


def _ngram_keys(chunk: str, prefixes: np.ndarray) -> np.ndarray:
    """Return a packed (row, bucket) key per n-gram starting before index `CHARACTERS_AT_ONCE`."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    is_letter = code_points != ord(" ")
    multiplier = np.uint32(0x9E3779B1)
    hashes = code_points * multiplier
    is_ngram = is_letter
    keys = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        if length > 1:
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]
            ) * multiplier
            inner_mask = is_letter[length - 2 : -1]
            is_ngram = (
                is_ngram[:-1] | is_letter[1:]
                if length == 2
                else is_ngram[:-1] & inner_mask
            )
        candidate_keys = prefixes[: len(hashes)] | hashes >> (32 - BUCKET_BITS)
        keys.append(candidate_keys[:CHARACTERS_AT_ONCE][is_ngram[:CHARACTERS_AT_ONCE]])
    return np.concatenate(keys)


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return L2-normalized TF-IDF vectors as CSR-style arrays, plus each text's sublinear TF sum."""
    offsets, buckets, counts = _count_ngrams(texts)
    term_freqs = 1 + np.log(counts, dtype=np.float32)
    rows = offsets_to_segment_ids(offsets)
    weights = term_freqs * idf[buckets]
    norms = np.sqrt(np.bincount(rows, weights**2, len(texts)), dtype=np.float32)
    return (
        offsets,
        buckets,
        weights / norms[rows],
        np.bincount(rows, term_freqs, len(texts)),
    )


def _cosine_similarities(
    offsets: np.ndarray, buckets: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    spans = pairwise(offsets.tolist())
    rows = [
        weights[start:end] @ centroids.take(buckets[start:end], axis=0)
        for start, end in spans
    ]
    return np.array(rows, np.float64)


def _fit_centroids(
    texts: pa.Array, idf: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Fit one language's L2-normalized centroids (one per column), dropping undersized clusters."""
    parts = [_tfidf_vectors(texts[chunk], idf) for chunk in iter_chunk_slices(texts)]
    offsets = lengths_to_offsets(np.concatenate([np.diff(part[0]) for part in parts]))
    buckets, weights = (
        np.concatenate([part[column] for part in parts]) for column in (1, 2)
    )
    rows = offsets_to_segment_ids(offsets)
    num_clusters = config.centroids_per_language
    num_clusters = max(1, min(num_clusters, len(texts) // MIN_EXAMPLES_PER_CENTROID))
    cluster_ids = (
        np.random.default_rng(config.seed).permutation(len(texts)) % num_clusters
    )
    for _ in range(CLUSTERING_ITERATIONS):
        sizes = np.bincount(cluster_ids, minlength=num_clusters)
        sums = np.bincount(
            buckets * num_clusters + cluster_ids[rows],
            weights,
            NUM_BUCKETS * num_clusters,
        )
        meets_min_size = sizes >= min(MIN_EXAMPLES_PER_CENTROID, sizes.max())
        sums = sums.reshape(NUM_BUCKETS, num_clusters)[:, meets_min_size]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        cluster_ids = _cosine_similarities(offsets, buckets, weights, centroids).argmax(
            axis=1
        )
    return centroids
