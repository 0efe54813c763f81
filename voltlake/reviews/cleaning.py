"""Remove model names from review text so they do not dominate the term frequencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.text import build_alternation_regex, build_trie_regex
from voltlake.runtime import materialize, repartition_if_few_files

# Maximum number of model names to compile into a single trie regex applied by every task.
MAX_PATTERN_NAMES = 50_000


def filter_reviews_with_text(reviews: DataFrame) -> DataFrame:
    """Return the silver reviews with non-null text, including empty strings."""
    return reviews.filter(F.col("review_text").isNotNull())


def clean_reviews(
    reviews: DataFrame, max_pattern_names: int = MAX_PATTERN_NAMES
) -> DataFrame:
    """Return each review's ``clean_text``: lowercased, with all reviewed model names removed.

    Names are matched literally, even inside words, and removed in a single longest-match pass.
    Matching uses a trie regex, whose cost is nearly independent of the number of names. The names
    come from the data, so they may not fit in one trie. In that case, one pass per batch of names
    records the matches in each review, and only those names are removed from its text.
    """
    reviews = filter_reviews_with_text(reviews)
    names_df = (
        reviews.select(F.lower("vehicle_model").alias("name"))
        .filter("name <> ''")
        .distinct()
    )
    text = F.lower("review_text").alias("text")
    text_df = repartition_if_few_files(reviews).select(
        "review_id", "vehicle_model", text
    )
    collected_names = [row.name for row in names_df.take(max_pattern_names + 1)]
    if len(collected_names) <= max_pattern_names:
        pattern = F.lit(build_trie_regex(collected_names))
    else:
        text_df = _add_matched_names(text_df, materialize(names_df), max_pattern_names)
        pattern = build_alternation_regex(F.col("found"))
    clean_text = F.regexp_replace("text", pattern, "").alias("clean_text")
    return text_df.select("review_id", "vehicle_model", clean_text)


def _add_matched_names(
    text_df: DataFrame, names_df: DataFrame, batch_size: int
) -> DataFrame:
    num_batches = -(-names_df.count() // batch_size)
    text_df = text_df.withColumn("found", F.array().cast("array<string>"))
    for batch_id in range(num_batches):
        batch = names_df.filter(
            F.pmod(F.xxhash64("name"), num_batches) == batch_id
        ).collect()
        if batch:
            lookahead_pattern = F.lit(
                f"(?=({build_trie_regex(row.name for row in batch)}))"
            )
            matches = F.array_union(
                "found", F.regexp_extract_all("text", lookahead_pattern, 1)
            )
            text_df = materialize(text_df.withColumn("found", matches))
    return text_df
