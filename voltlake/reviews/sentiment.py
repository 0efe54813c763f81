"""Lexicon-based sentiment scoring and sentiment label counts for reviews.

The lexicon has one row per lowercase ``word``, with its ``polarity`` in hundredths (null for
non-opinion words) and ``is_negator``. Polarities are integers so opposite scores cancel exactly.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from voltlake.functions.calendar import format_year_month
from voltlake.functions.literals import constant
from voltlake.functions.parsing import parse_integer
from voltlake.functions.text import digest, words
from voltlake.operators.joins import skew_aware_join
from voltlake.operators.stats import crosstab
from voltlake.reviews.cleaning import filter_reviews_with_text
from voltlake.runtime import broadcast_if_small, repartition_if_few_files

POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")
# A customer with more purchases than this is a VIP.
VIP_PURCHASE_THRESHOLD = 3
# Lexicons of up to this many words are inlined in the query plan to avoid shuffling the reviews.
MAX_INLINE_WORDS = 2_000


def score_reviews(
    reviews: DataFrame, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Add ``polarity`` (-1 to 1) and ``sentiment`` to each review with text.

    Polarity is the mean score of the text's opinion words, or 0 if there are none. A word's sign
    is flipped if it directly follows a negator. Lexicons larger than ``max_inline_words`` are
    joined instead of inlined.
    """
    scoring_lexicon = lexicon.filter(
        F.col("polarity").isNotNull() | F.col("is_negator")
    )
    entries = scoring_lexicon.take(max_inline_words + 1)
    text_df = repartition_if_few_files(filter_reviews_with_text(reviews))
    if len(entries) <= max_inline_words:
        scored_df = _score_inline(text_df, entries)
    else:
        scored_df = _score_by_join(text_df, scoring_lexicon)
    total = F.col("hits.total")
    return scored_df.select(
        *reviews.columns,
        F.coalesce(F.try_divide(total, F.col("hits.count")) / 100, F.lit(0.0)).alias(
            "polarity"
        ),
        F.when(total > 0, POSITIVE)
        .when(total < 0, NEGATIVE)
        .otherwise(NEUTRAL)
        .alias("sentiment"),
    )


def _tokenize_review_text() -> Column:
    return words(F.lower("review_text"))


def _apply_negation(polarity: Column, is_negated: Column) -> Column:
    return polarity * F.when(is_negated, -1).otherwise(1)


def _score_inline(reviews: DataFrame, entries: list[Row]) -> DataFrame:
    polarities = {
        entry.word: entry.polarity for entry in entries if entry.polarity is not None
    }
    negators = [entry.word for entry in entries if entry.is_negator]

    def score_word(word: Column, idx: Column) -> Column:
        polarity = F.element_at(constant(polarities, "map<string, int>"), word)
        # Check hash set membership first so most words skip the linear map lookup.
        is_opinion = word.isin(list(polarities))
        return F.when(
            is_opinion,
            _apply_negation(polarity, F.get("words", idx - 1).isin(negators)),
        )

    total = F.aggregate(
        "values", F.lit(0).cast("bigint"), lambda acc, value: acc + value
    )
    return (
        reviews.withColumn("words", _tokenize_review_text())
        .withColumn("values", F.array_compact(F.transform("words", score_word)))
        .withColumn(
            "hits", F.struct(total.alias("total"), F.size("values").alias("count"))
        )
    )


def _score_by_join(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    opinion_words = lexicon.filter(F.col("polarity").isNotNull()).select(
        "word", "polarity"
    )
    negators = lexicon.filter("is_negator").select(
        F.col("word").alias("previous"), "is_negator"
    )
    bigrams = F.transform(
        "words",
        lambda word, idx: F.struct(
            word.alias("word"), F.get("words", idx - 1).alias("previous")
        ),
    )
    total = F.sum(_apply_negation(F.col("polarity"), F.col("is_negator")))
    hashed_df = reviews.withColumn("digest", digest(F.col("review_text")))
    scores_by_digest = (
        hashed_df.select("digest", "review_text")
        .distinct()
        .withColumn("words", _tokenize_review_text())
        .select("digest", F.inline(bigrams))
        .join(broadcast_if_small(opinion_words), "word")
        .join(broadcast_if_small(negators), "previous", "left")
        .groupBy("digest")
        .agg(F.struct(total.alias("total"), F.count("*").alias("count")).alias("hits"))
    )
    return hashed_df.join(broadcast_if_small(scores_by_digest), "digest", "left")


def join_reviews_with_customers(
    reviews: DataFrame, segmentation: DataFrame
) -> DataFrame:
    """Join each review to all matching gold customer rows, dropping unmatched reviews."""
    review_columns = [name for name in reviews.columns if name != "customer_id"]
    customers = segmentation.drop("email")
    parsed_df = reviews.withColumn("customer_id", parse_integer(F.col("customer_id")))
    joined_df = skew_aware_join(parsed_df, customers, "customer_id", "inner")
    return joined_df.select(*review_columns, *customers.columns)


def sentiment_breakdowns(scored_df: DataFrame, segmentation: DataFrame) -> DataFrame:
    """Count sentiment labels overall and by model, month, customer state and VIP status."""
    is_vip = F.col("total_purchases") > VIP_PURCHASE_THRESHOLD
    review_breakdowns = _unpivot_breakdowns(
        scored_df,
        all=F.lit("all"),
        model=F.col("vehicle_model"),
        month=format_year_month(F.col("review_date")),
    )
    customer_breakdowns = _unpivot_breakdowns(
        join_reviews_with_customers(scored_df, segmentation),
        state=F.col("state"),
        vip=F.when(is_vip, "VIP Customer").otherwise("Regular Customer"),
    )
    all_breakdowns = review_breakdowns.unionByName(customer_breakdowns)
    counts = crosstab(all_breakdowns, ["breakdown", "bucket"], "sentiment", SENTIMENTS)
    return counts.withColumn("reviews", sum(map(F.col, SENTIMENTS)))


def _unpivot_breakdowns(scored_df: DataFrame, **breakdowns: Column) -> DataFrame:
    value_columns = [bucket.alias(name) for name, bucket in breakdowns.items()]
    return scored_df.unpivot("sentiment", value_columns, "breakdown", "bucket")
