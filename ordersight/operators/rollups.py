"""Aggregate each child table to one row per join key.

Every aggregate here uses a fixed-size buffer per key and supports map-side partial aggregation, so a skewed order
or zip prefix costs no more than any other key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.numeric import nan_to_null, total
from ordersight.operators.joins import (
    SaltingPlan,
    deduplicate_rows,
    lookup,
    plan_salting,
)
from ordersight.sources.schemas import SCHEMAS

REVIEW_DETAILS = (
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_answer_timestamp",
)

_ZIP = "zip_code_prefix"
_AXES = ("lat", "lng")


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each order by arrival sequence, even if an earlier one is more complete."""
    detail_columns = [name for name in REVIEW_DETAILS if name in reviews.columns]
    # review_seq is unique, so all values come from one row; separate aggregates let Spark prune unused text columns.
    return reviews.groupBy("order_id").agg(
        F.max("review_seq").alias("review_seq"),
        *[F.max_by(name, "review_seq").alias(name) for name in detail_columns],
    )


def with_latest_review_flag(reviews: DataFrame) -> DataFrame:
    """Add ``is_last`` to materialized reviews, flagging each order's latest review. False if ``order_id`` is null."""
    latest = (
        reviews.groupBy("order_id")
        .agg(F.max("review_seq").alias("review_seq"))
        .dropna()
    )
    flags = latest.select("review_seq", F.lit(True).alias("is_last"))
    return reviews.join(flags, "review_seq", "left").fillna({"is_last": False})


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Map each ``product_id`` to its English ``category``, dropping products without a translation."""
    category_names = translation.select(
        "product_category_name",
        F.col("product_category_name_english").alias("category"),
    )
    listings = products.select("product_id", "product_category_name")
    salting_plan = plan_salting(
        listings, "product_category_name", "product_id", category_names
    )
    return lookup(
        listings, category_names, "product_category_name", "inner", salting_plan
    ).select("product_id", "category")


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate item counts and totals per order, with the seller and product of the highest-priced item."""
    price = nan_to_null("price")
    price_desc_key = F.when(price.isNotNull(), F.struct(-price, "order_item_id"))
    return items.groupBy("order_id").agg(
        F.count("*").alias("n_items"),
        total(price).alias("total_item_price"),
        total(nan_to_null("freight_value")).alias("total_freight_value"),
        F.min_by("seller_id", price_desc_key).alias("primary_seller_id"),
        F.min_by("product_id", price_desc_key).alias("primary_product_id"),
        # Spark prunes these distinct counts, and the row expansion they require, if a query uses neither.
        F.count_distinct("product_id").alias("n_distinct_products"),
        F.count_distinct("seller_id").alias("n_distinct_sellers"),
    )


def with_primary_category(
    orders: DataFrame, categories: DataFrame, salting_plan: SaltingPlan | None = None
) -> DataFrame:
    """Add the category of each order's primary product, using the output of :func:`product_categories`."""
    primary_categories = categories.toDF("primary_product_id", "primary_category")
    return lookup(orders, primary_categories, "primary_product_id", spread=salting_plan)


def _most_frequent(column: str) -> Column:
    """Aggregate pre-counted values to their mode: the non-null value with the highest ``n_rows``, smallest on ties."""
    return F.min_by(
        column, F.when(F.isnotnull(column), F.struct(F.negative("n_rows"), column))
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: total paid, maximum installments and most frequent payment type."""
    by_type = payments.groupBy("order_id", "payment_type").agg(
        F.count("*").alias("n_rows"),
        F.sum(nan_to_null("payment_value")).alias("paid"),
        F.max("payment_installments").alias("installments"),
    )
    return by_type.groupBy("order_id").agg(
        total("paid").alias("total_payment_value"),
        F.max("installments").alias("max_installments"),
        F.count("payment_type").alias("n_payment_methods"),
        _most_frequent("payment_type").alias("primary_payment_type"),
    )


def _distinct_points(geolocation: DataFrame) -> DataFrame:
    points = deduplicate_rows(
        geolocation.select(*SCHEMAS["geolocation"]).toDF(_ZIP, *_AXES, "city", "state")
    )
    return points.withColumns({axis: nan_to_null(axis) for axis in _AXES})


def zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Return the mean coordinates of the distinct points in each zip prefix."""
    return (
        _distinct_points(geolocation)
        .groupBy(_ZIP)
        .agg(*[F.avg(axis).alias(axis) for axis in _AXES])
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return :func:`zip_coordinates` plus the most frequent city and state among each prefix's distinct points."""
    # The grouping sets count every point twice, once by city and once by state, which does not affect the means.
    partial_aggregates = (
        _distinct_points(geolocation)
        .groupingSets([[_ZIP, "city"], [_ZIP, "state"]], _ZIP, "city", "state")
        .agg(
            F.count("*").alias("n_rows"),
            *[F.sum(axis).alias(f"{axis}_sum") for axis in _AXES],
            *[F.count(axis).alias(f"{axis}_count") for axis in _AXES],
        )
    )
    return partial_aggregates.groupBy(_ZIP).agg(
        *[
            F.try_divide(F.sum(f"{axis}_sum"), F.sum(f"{axis}_count")).alias(axis)
            for axis in _AXES
        ],
        _most_frequent("city").alias("city"),
        _most_frequent("state").alias("state"),
    )
