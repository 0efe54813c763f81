"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last return only the columns
of the documents table. Every stage returns an empty result for empty input, processes texts of any
length without truncation, and passes nulls in any column through unchanged.

    spark-submit corpus_pipeline.py <directory with documents.parquet> <new output directory>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from voltlake.llm import recipe
from voltlake.llm.exact_dedup import drop_exact_duplicates
from voltlake.llm.language import drop_unknown_languages
from voltlake.llm.mixing import apply_mix
from voltlake.llm.simhash import drop_near_duplicates
from voltlake.runtime import materialize
from voltlake.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The language model is trained on the input's own labels, which are left unchanged. Duplicate
    rows are either all kept or all dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_unknown_languages(docs, recipe.train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID.

    Null text is treated as empty, and null IDs rank last. Exactly one row is kept when rows are
    identical or tie on ID.
    """
    return drop_exact_duplicates(docs.select(DOCUMENT_COLUMNS))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of SimHash near-duplicates.

    Null and blank texts form one cluster, and null IDs rank last. Exactly one row is kept when
    rows are identical or tie on ID.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each row up to twice with its original ID.

    A null source is treated as a separate source, and null text counts as zero words. Duplicate
    rows are emitted the same number of times.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return apply_mix(docs, recipe.build_mix_config(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into sequences. A document that appears twice is packed twice.

    Null or empty text yields only the EOS token. Equal-length chunks are ordered by a seeded hash.
    """
    return recipe.build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents in ``sf_dir`` through all stages, storing each result as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=run.__doc__)
    parser.add_argument("source", help="a folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
