"""Filters, word counts and sampling for review texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions import outcomes
from ordersight.functions.text import STOPWORDS, has_text, words

MESSAGE_COLUMN = "review_comment_message"
# Fact columns required to identify orders with a negative review.
REVIEW_FACT_COLUMNS = ("order_id", "review_score", MESSAGE_COLUMN)
SAMPLE_COLUMNS = (
    "order_id",
    "review_score",
    "primary_category",
    "order_value",
    "review_comment_title",
    MESSAGE_COLUMN,
)


def filter_negative_reviews(df: DataFrame) -> DataFrame:
    """Return rows with a bad review score and a non-blank message."""
    return df.where(outcomes.bad_review() & has_text(F.col(MESSAGE_COLUMN)))


def filter_on_time_complaints(facts: DataFrame) -> DataFrame:
    """Return bad reviews with a message for orders not flagged as late, including undelivered orders."""
    return facts.where(
        outcomes.bad_review()
        & ~F.col("is_late").eqNullSafe(True)
        & F.isnotnull(MESSAGE_COLUMN)
    )


def get_top_words(reviews: DataFrame, n_words: int = 30) -> DataFrame:
    """Return the most frequent words in the review messages, excluding stopwords."""
    return (
        reviews.select(F.explode(words(F.col(MESSAGE_COLUMN))).alias("word"))
        .where(~F.col("word").isin(STOPWORDS))
        .groupBy("word")
        .agg(F.count("*").alias("n_occurrences"))
        .orderBy(F.desc("n_occurrences"), "word")
        .limit(n_words)
    )


def sample_reviews(reviews: DataFrame, size: int = 40, seed: int = 42) -> DataFrame:
    """Return a uniform sample for manual inspection. It depends on the order ids and seed, not on partitioning."""
    return reviews.orderBy(F.xxhash64(F.lit(seed), "order_id"), "order_id").limit(size)
