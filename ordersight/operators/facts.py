"""The order fact table: nine source tables conformed to one row per order, including outcomes."""

from collections.abc import Sequence, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions import outcomes
from ordersight.functions.geo import great_circle_km
from ordersight.functions.times import days_between, parse_time
from ordersight.operators import rollups
from ordersight.operators.joins import (
    repartition_by_key,
    filter_by_keys,
    join_partition_count,
    lookup,
    plan_salting,
)
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.schemas import SCHEMAS, STRING_TIMESTAMP_COLUMNS
from ordersight.sources.sorted_tables import KeyFilter
from ordersight.sources.storage import materialize

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
DISTANCE = "customer_seller_distance_km"

ORDER_COLUMNS = tuple(SCHEMAS["market_orders"])
CUSTOMER_COLUMNS = (
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)
REVIEW_COLUMNS = ("review_score", "review_comment_title", "review_comment_message")
ITEM_COLUMNS = (
    "n_items",
    "n_distinct_products",
    "n_distinct_sellers",
    "total_item_price",
    "total_freight_value",
    "primary_category",
    "primary_seller_id",
    "primary_product_id",
)
PAYMENT_COLUMNS = (
    "total_payment_value",
    "max_installments",
    "n_payment_methods",
    "primary_payment_type",
)
SELLER_COLUMNS = ("seller_zip_code_prefix", "seller_state", "seller_city")
CUSTOMER_COORDINATES = ("customer_lat", "customer_lng")
SELLER_COORDINATES = ("seller_lat", "seller_lng")
LOCATION_COLUMNS = (
    *CUSTOMER_COORDINATES,
    *SELLER_COLUMNS,
    *SELLER_COORDINATES,
    DISTANCE,
)
OUTCOME_COLUMNS = (
    "bad_review",
    "is_late",
    "days_late",
    "is_canceled_or_unavailable",
    "delivery_days",
    "estimated_delivery_days",
    "has_review_comment",
    "order_value",
)
FACT_COLUMNS = (
    *ORDER_COLUMNS,
    *CUSTOMER_COLUMNS,
    *REVIEW_COLUMNS,
    *ITEM_COLUMNS,
    *PAYMENT_COLUMNS,
    *LOCATION_COLUMNS,
    *OUTCOME_COLUMNS,
)

_DERIVED_COLUMNS = {
    DISTANCE: lambda: great_circle_km(
        *map(F.col, CUSTOMER_COORDINATES + SELLER_COORDINATES)
    ),
    "bad_review": outcomes.bad_review,
    "is_late": outcomes.is_late,
    "is_canceled_or_unavailable": outcomes.is_canceled,
    "bad_outcome_any": outcomes.any_bad_outcome,
    "days_late": lambda: days_between(F.col(ESTIMATED_DELIVERY), F.col(DELIVERED)),
    "delivery_days": lambda: days_between(F.col(PURCHASED), F.col(DELIVERED)),
    "estimated_delivery_days": lambda: days_between(
        F.col(PURCHASED), F.col(ESTIMATED_DELIVERY)
    ),
    "has_review_comment": lambda: F.isnotnull("review_comment_message"),
    "order_value": lambda: F.col("total_item_price") + F.col("total_freight_value"),
}

# The fact columns that depend on each source table.
_DEPENDENT_COLUMNS = {
    "customers": {*CUSTOMER_COLUMNS, *CUSTOMER_COORDINATES, DISTANCE},
    "order_items": {
        *ITEM_COLUMNS,
        *SELLER_COLUMNS,
        *SELLER_COORDINATES,
        DISTANCE,
        "order_value",
    },
    "order_payments": set(PAYMENT_COLUMNS),
    "order_reviews": {
        *rollups.REVIEW_DETAILS,
        "bad_review",
        "bad_outcome_any",
        "has_review_comment",
    },
    "products": {"primary_category"},
    "sellers": {*SELLER_COLUMNS, *SELLER_COORDINATES, DISTANCE},
    "category_translation": {"primary_category"},
    "geolocation": {*CUSTOMER_COORDINATES, *SELLER_COORDINATES, DISTANCE},
}


def fact_column(name: str) -> Column | str:
    """Return the expression for a derived fact column, or just the name for any other column."""
    return _DERIVED_COLUMNS[name]().alias(name) if name in _DERIVED_COLUMNS else name


def _string_timestamp_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if name in STRING_TIMESTAMP_COLUMNS and dtype == "string"
    ]


def with_parsed_timestamps(df: DataFrame) -> DataFrame:
    """Parse string timestamp columns and add ``n_unreadable``, the number of parse failures in each row."""
    parsed = {name: parse_time(F.col(name)) for name in _string_timestamp_columns(df)}
    failures = [
        (F.isnotnull(name) & timestamp.isNull()).cast("int")
        for name, timestamp in parsed.items()
    ]
    return df.withColumns({**parsed, "n_unreadable": sum(failures, F.lit(0))})


def order_facts(
    market: Marketplace,
    columns: Sequence[str] = FACT_COLUMNS,
    centroids: DataFrame | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Build one row per order with the requested columns, leaving nulls where a join has no match.

    Only the tables that ``columns`` depend on are read and joined. Spark cannot prune the other joins itself, as it
    does not know that their keys are unique. In addition to ``FACT_COLUMNS``, ``bad_outcome_any`` and
    ``review_answer_timestamp`` are available. Pass the zip prefix ``centroids`` if they are already materialized.
    If the reviews are bucketed by order id, pass ``n_buckets`` so that the joins and the output use the same
    partitioning. Otherwise the joins use partitions of bounded size, however few shuffle partitions are configured.
    """
    requested = set(columns)
    tables = [
        table
        for table, dependents in _DEPENDENT_COLUMNS.items()
        if dependents & requested
    ]
    market.require("market_orders", *tables)
    if centroids is None and "geolocation" in tables:
        centroids = materialize(rollups.zip_coordinates(market["geolocation"]))

    # Run lookups on other keys first, so the wide rows produced by the order_id joins are never shuffled.
    facts = with_parsed_timestamps(market["market_orders"].select(*ORDER_COLUMNS))
    if "customers" in tables:
        customers = market["customers"].select("customer_id", *CUSTOMER_COLUMNS)
        salting_plan = plan_salting(facts, "customer_id", "order_id", customers)
        if requested & {*CUSTOMER_COORDINATES, DISTANCE}:
            customers = with_coordinates(customers, centroids, "customer")
        facts = lookup(facts, customers, "customer_id", spread=salting_plan)
    order_rollups = []
    n_partitions = n_buckets or join_partition_count(market["market_orders"])
    if "order_items" in tables:
        order_rollups.append(
            repartition_by_key(
                item_facts(market, requested, centroids), "order_id", n_partitions
            )
        )
    if "order_payments" in tables:
        order_rollups.append(
            repartition_by_key(
                rollups.payment_totals(market["order_payments"]),
                "order_id",
                n_partitions,
            )
        )
    if "order_reviews" in tables and n_buckets:
        # Join bucketed reviews first. If both sides were shuffled, Spark would choose its own partition count.
        order_rollups.insert(0, rollups.get_latest_reviews(market["order_reviews"]))
    elif "order_reviews" in tables:
        order_rollups.append(
            repartition_by_key(
                rollups.get_latest_reviews(market["order_reviews"]),
                "order_id",
                n_partitions,
            )
        )
    facts = repartition_by_key(facts, "order_id", n_partitions)
    for rollup in order_rollups:
        facts = facts.join(rollup, "order_id", "left")
    return facts.select(*map(fact_column, columns))


def item_facts(
    market: Marketplace, requested: Set[str], centroids: DataFrame | None
) -> DataFrame:
    """Aggregate line items per order, joining the primary product and seller if the ``requested`` columns need them."""
    line_items = market["order_items"]
    totals = rollups.item_totals(line_items)
    if requested & _DEPENDENT_COLUMNS["products"]:
        categories = rollups.product_categories(
            market["products"], market["category_translation"]
        )
        salting_plan = plan_salting(
            line_items, "product_id", "order_id", market["products"]
        )
        totals = rollups.with_primary_category(totals, categories, salting_plan)
    if requested & _DEPENDENT_COLUMNS["sellers"]:
        sellers = market["sellers"].select(
            F.col("seller_id").alias("primary_seller_id"), *SELLER_COLUMNS
        )
        salting_plan = plan_salting(line_items, "seller_id", "order_id", sellers)
        if requested & {*SELLER_COORDINATES, DISTANCE}:
            sellers = with_coordinates(sellers, centroids, "seller")
        totals = lookup(totals, sellers, "primary_seller_id", spread=salting_plan)
    return totals


def filter_to_orders(market: Marketplace, orders: DataFrame) -> Marketplace:
    """Filter the marketplace to the materialized ``orders``, so building their facts costs little more than a scan."""
    join_keys = {
        "customers": "customer_id",
        **dict.fromkeys(["order_items", "order_payments", "order_reviews"], "order_id"),
    }
    available = {table: key for table, key in join_keys.items() if table in market}
    market.require(*available)
    key_filters = {key: KeyFilter(orders, key) for key in available.values()}
    filtered_tables = {
        table: filter_by_keys(market[table], key_filters[key])
        for table, key in available.items()
    }
    return market.with_tables(market_orders=orders, **filtered_tables)


def with_coordinates(df: DataFrame, centroids: DataFrame, role: str) -> DataFrame:
    """Add the zip prefix centroid of each customer or seller. The first column of ``df`` must be their id."""
    zip_key = f"{role}_zip_code_prefix"
    salting_plan = plan_salting(df, zip_key, df.columns[0], centroids)
    return lookup(
        df,
        centroids.toDF(*[f"{role}_{name}" for name in centroids.columns]),
        zip_key,
        spread=salting_plan,
    )
