"""Review analysis job that writes rating, term frequency and sentiment tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from voltlake.operators.stats import describe
from voltlake.reviews.cleaning import clean_reviews, filter_reviews_with_text
from voltlake.reviews.sentiment import score_reviews, sentiment_breakdowns
from voltlake.reviews.terms import compute_term_frequencies
from voltlake.runtime import run_together
from voltlake.storage.table import Table


class ReviewReport(NamedTuple):
    """The output tables, each read back from the directory of the same name."""

    rating_statistics: DataFrame
    top_terms: DataFrame
    labelled_reviews: DataFrame
    sentiment_breakdowns: DataFrame


def analyze_reviews(
    reviews: DataFrame, segmentation: DataFrame, lexicon: DataFrame, output_dir: str
) -> ReviewReport:
    """Analyze the silver reviews that have text, overwriting the tables under ``output_dir``."""
    spark = reviews.sparkSession

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return Table(spark, f"{output_dir}/{name}").replace(df)

    rating_stats, top_terms, labelled_reviews = run_together(
        spark,
        lambda: write_table(
            "rating_statistics", describe(filter_reviews_with_text(reviews), ["rating"])
        ),
        lambda: write_table(
            "top_terms", compute_term_frequencies(clean_reviews(reviews), lexicon)
        ),
        lambda: write_table("labelled_reviews", score_reviews(reviews, lexicon)),
    )
    breakdowns = write_table(
        "sentiment_breakdowns", sentiment_breakdowns(labelled_reviews, segmentation)
    )
    return ReviewReport(rating_stats, top_terms, labelled_reviews, breakdowns)
