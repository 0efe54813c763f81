"""Review analysis queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from voltlake.datasets import Datasets
from voltlake.lake import REPORTS, Lake
from voltlake.operators.stats import describe, value_counts
from voltlake.reviews import sentiment, terms
from voltlake.reviews.cleaning import clean_reviews, filter_reviews_with_text


def review_rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for the ratings of reviews with text."""
    reviews = filter_reviews_with_text(
        Datasets(spark, data_dir).silver["product_reviews"]
    )
    return describe(reviews, ["rating"]).drop("column_name")


def reviews_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with text per vehicle model."""
    reviews = filter_reviews_with_text(
        Datasets(spark, data_dir).silver["product_reviews"]
    )
    return value_counts(
        reviews.dropna(subset="vehicle_model"), "vehicle_model", "review_count"
    )


def review_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's text, lowercased and with model names removed."""
    return clean_reviews(Datasets(spark, data_dir).silver["product_reviews"])


def review_corpus_by_model(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write each model's corpus to the lake (a scratch lake by default) and return its size."""
    chunks = terms.build_corpus_chunks(review_clean_text(spark, data_dir))
    corpus_df = (
        Lake.at(spark, lake_root).table(REPORTS, "review_corpus").replace(chunks)
    )
    return terms.compute_corpus_sizes(corpus_df)


def review_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent review terms for each model."""
    lexicon = Datasets(spark, data_dir).read("review_lexicon")
    return terms.compute_term_frequencies(review_clean_text(spark, data_dir), lexicon)


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polarity and sentiment label of each review with text."""
    datasets = Datasets(spark, data_dir)
    scored_df = sentiment.score_reviews(
        datasets.silver["product_reviews"], datasets.read("review_lexicon")
    )
    return scored_df.select("review_id", "vehicle_model", "polarity", "sentiment")


def reviews_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review with text to its customer's location and purchase history."""
    datasets = Datasets(spark, data_dir)
    reviews = filter_reviews_with_text(datasets.silver["product_reviews"])
    return sentiment.join_reviews_with_customers(
        reviews, datasets.gold["customer_segmentation"]
    )
