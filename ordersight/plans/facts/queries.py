"""Queries for conformed tables and all-time seller and product ratings."""

from pyspark.sql import DataFrame, SparkSession
from ordersight.operators import rollups
from ordersight.operators.facts import (
    ITEM_COLUMNS,
    LOCATION_COLUMNS,
    with_parsed_timestamps,
)
from ordersight.operators.joins import lookup
from ordersight.operators.joins import plan_salting
from ordersight.plans.inputs import facts
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.storage import create_scratch_folder


def _load_categories(market: Marketplace) -> DataFrame:
    market.require("order_items", "products", "category_translation")
    return rollups.product_categories(
        market["products"], market["category_translation"]
    )


def order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's approval and carrier handoff timestamps. Unparseable values become null."""
    orders = with_parsed_timestamps(Marketplace(spark, data_dir)["market_orders"])
    return orders.select(
        "order_id", "order_approved_at", "order_delivered_carrier_date", "n_unreadable"
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one centroid, city and state per zip prefix."""
    return rollups.zip_centroids(Marketplace(spark, data_dir)["geolocation"])


def last_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each order by arrival sequence."""
    return rollups.get_latest_reviews(Marketplace(spark, data_dir)["order_reviews"])


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order item with its product's English category, or null if there is none."""
    market = Marketplace(spark, data_dir)
    categories = _load_categories(market)
    return lookup(
        market["order_items"].select("order_id", "order_item_id", "product_id"),
        categories,
        "product_id",
    )


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item totals per order, with the product, seller and category of the highest-priced item."""
    market = Marketplace(spark, data_dir)
    categories = _load_categories(market)
    totals = rollups.item_totals(market["order_items"])
    salting_plan = plan_salting(
        market["order_items"], "product_id", "order_id", market["products"]
    )
    return rollups.with_primary_category(totals, categories, salting_plan).select(
        "order_id", *ITEM_COLUMNS
    )


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total paid, maximum installments and primary payment type for each order."""
    return rollups.payment_totals(Marketplace(spark, data_dir)["order_payments"])


def order_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's customer and primary seller locations and the distance between them."""
    return facts(spark, data_dir, "order_id", *LOCATION_COLUMNS)


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome flags, delivery durations and value of each order."""
    flags = ("bad_review", "is_late", "is_canceled_or_unavailable", "bad_outcome_any")
    durations = ("days_late", "delivery_days", "estimated_delivery_days")
    return facts(
        spark,
        data_dir,
        "order_id",
        *flags,
        *durations,
        "has_review_comment",
        "order_value"
    )
