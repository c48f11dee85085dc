"""Resolve each order's current complaint label and category name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.complaints.reviews import filter_negative_reviews
from ordersight.complaints.taxonomy import UNCATEGORIZED, UNCATEGORIZED_NAME
from ordersight.operators.joins import lookup


def get_latest_labels(label_log: DataFrame) -> DataFrame:
    """Return the latest label log entry for each order, without ``log_seq``."""
    value_columns = label_log.drop("order_id", "log_seq").columns
    return label_log.groupBy("order_id").agg(
        *[F.max_by(name, "log_seq").alias(name) for name in value_columns]
    )


def get_pending_reviews(reviews: DataFrame, label_log: DataFrame) -> DataFrame:
    """Return reviews whose order is not in the label log. Logged failures count as processed."""
    return reviews.join(
        label_log.select("order_id").distinct(), "order_id", "left_anti"
    )


def get_labelled_complaints(facts: DataFrame, label_log: DataFrame) -> DataFrame:
    """Return orders that have a negative review and a logged label, with their latest ``category_id``."""
    return filter_negative_reviews(facts).join(
        get_latest_labels(label_log).select("order_id", "category_id"), "order_id"
    )


def with_category_name(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``category_name`` after ``category_id``. The name is null for unknown ids."""
    joined = lookup(df, taxonomy.select("category_id", "category_name"), "category_id")
    name = F.when(F.col("category_id") == UNCATEGORIZED, UNCATEGORIZED_NAME).otherwise(
        F.col("category_name")
    )
    insert_index = df.columns.index("category_id") + 1
    return joined.select(
        *df.columns[:insert_index],
        name.alias("category_name"),
        *df.columns[insert_index:]
    )
