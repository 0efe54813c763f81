"""Build per-model term frequencies and text corpora from cleaned reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.text import words
from voltlake.runtime import broadcast_if_small

REVIEWS_PER_CHUNK = 1_024


def compute_term_frequencies(
    cleaned_df: DataFrame, lexicon: DataFrame, top: int = 200
) -> DataFrame:
    """Return each model's ``top`` most frequent terms, excluding stop words, for a word cloud.

    ``weight`` is a term's count relative to that of the model's most frequent term. Each task
    applies the limit locally before the window shuffle, avoiding a sort of the full vocabulary.
    """
    stop_words = lexicon.filter("is_stop").select(F.col("word").alias("term"))
    rank_window = Window.partitionBy("vehicle_model").orderBy(
        F.desc("occurrences"), "term"
    )
    return (
        cleaned_df.filter(F.col("vehicle_model").isNotNull())
        .select("vehicle_model", F.explode(words(F.col("clean_text"))).alias("term"))
        .groupBy("vehicle_model", "term")
        .agg(F.count("*").alias("occurrences"))
        .join(broadcast_if_small(stop_words), "term", "anti")
        .select("vehicle_model", "term", "occurrences")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .withColumn(
            "weight", F.col("occurrences") / F.first("occurrences").over(rank_window)
        )
    )


def build_corpus_chunks(
    cleaned_df: DataFrame, reviews_per_piece: int = REVIEWS_PER_CHUNK
) -> DataFrame:
    """Build each model's corpus as ordered chunks, since it can be too large for a single value.

    The corpus is the model's review texts, sorted by review ID (nulls last) and then text, and
    joined with spaces. To reconstruct it, join the chunks with spaces in ``piece_no`` order.
    ``piece_no`` values are not contiguous.
    """
    sorted_df = (
        cleaned_df.filter(F.col("vehicle_model").isNotNull())
        # The last sort key acts as a salt, letting duplicates of a review be split across tasks.
        .withColumn("origin", F.spark_partition_id())
        .orderBy("vehicle_model", F.asc_nulls_last("review_id"), "clean_text", "origin")
        .withColumn("place", F.monotonically_increasing_id())
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("place", "clean_text")))[
        "clean_text"
    ]
    chunk_id = F.expr(f"place DIV {reviews_per_piece}").alias("piece_no")
    return sorted_df.groupBy("vehicle_model", chunk_id).agg(
        F.count("*").alias("review_count"),
        F.array_join(sorted_texts, " ").alias("text"),
    )


def compute_corpus_sizes(chunks: DataFrame) -> DataFrame:
    """Return the number of reviews and characters in each model's corpus."""
    separator_count = F.count("*") - 1
    return chunks.groupBy("vehicle_model").agg(
        F.sum("review_count").alias("review_count"),
        (F.sum(F.length("text")) + separator_count).alias("corpus_length"),
    )
