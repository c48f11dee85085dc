"""Score new orders as they arrive and flag high-risk orders early enough to intervene."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.jobs.features import build_order_features, read_split, write_split
from ordersight.jobs.scoring import load_model
from ordersight.models.classifiers import Trainer, with_score
from ordersight.operators import features, history, rollups
from ordersight.operators.facts import (
    CUSTOMER_COORDINATES,
    ESTIMATED_DELIVERY,
    PURCHASED,
    SELLER_COORDINATES,
    fact_column,
    item_facts,
    with_coordinates,
)
from ordersight.operators.joins import (
    MAX_JOINED_ROWS,
    repartition_by_key,
    join_partition_count,
    lookup,
    plan_salting,
)
from ordersight.operators.quantiles import exact_quantiles, unpivot_measures
from ordersight.operators.splits import is_held_out, with_split
from ordersight.sources.keyed_table import KeyedTable
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.schemas import CORE_TABLES
from ordersight.sources.sorted_tables import KeyFilter, SortedTable, bucket_count
from ordersight.sources.storage import (
    read_commit_metadata,
    is_committed,
    local_table,
    mark_committed,
    materialize,
    scratch_scope,
)
from ordersight.streaming.micro_batches import for_each_batch

_KNOWN_AT_PURCHASE = ("order_id", "customer_id", PURCHASED, ESTIMATED_DELIVERY)
_OUTPUT_FEATURES = (
    "seller_bad_review_rate_smoothed",
    "product_bad_review_rate_smoothed",
)
_HISTORY_KEYS = {**history.ENTITY_KEYS, "category": "primary_category"}
_STATIC_TABLES = [
    table for table in CORE_TABLES if table not in ("market_orders", "order_reviews")
]
_SCHEMA = (
    "order_id string, seller_bad_review_rate_smoothed double, product_bad_review_rate_smoothed double, "
    "score double, threshold double, is_flagged boolean"
)


def write_scoring_release(
    market: Marketplace, folder: str, flagged_fraction: float = 0.2
) -> None:
    """Write the training artifacts used for scoring: model, split, outcome totals and flagging threshold."""
    spark = market.spark
    with scratch_scope(spark):
        features_df, split = build_order_features(market)
        train_df = materialize(
            with_split(features_df, split.cutoff).where("split = 'train'")
        )
        model = Trainer(train_df.select(*features.FEATURE_TABLE_COLUMNS)).boosted()
        scores = materialize(unpivot_measures(with_score(model, train_df), ["score"]))
        (threshold,) = exact_quantiles(scores, [1 - flagged_fraction]).first().quantiles
        model.write().overwrite().save(f"{folder}/model")
        write_split(spark, split, f"{folder}/split")
        n_buckets = bucket_count(train_df)
        for scope, key in _HISTORY_KEYS.items():
            sum_exprs = [
                F.sum(expr).alias(f"{scope}_{term}")
                for term, expr in history.outcome_terms().items()
            ]
            totals_df = train_df.dropna(subset=[key]).groupBy(key).agg(*sum_exprs)
            SortedTable.write(totals_df, f"{folder}/{scope}_history", key, n_buckets)
    mark_committed(spark, folder, {"threshold": threshold})


def write_dimensions(market: Marketplace, folder: str) -> None:
    """Write the order dimension (``baskets``) and the customer dimension (``buyers``) from the static tables."""
    required_columns = {
        *features.ORDER_ATTRIBUTES,
        *history.ENTITY_KEYS.values(),
        *CUSTOMER_COORDINATES,
        *SELLER_COORDINATES,
    }
    # Limit the bucket size, because a large batch is joined to an entire bucket in a single task.
    n_buckets = bucket_count(market["order_items"], MAX_JOINED_ROWS)
    n_partitions = join_partition_count(market["order_items"])
    with scratch_scope(market.spark):
        zip_centroids = materialize(rollups.zip_coordinates(market["geolocation"]))
        items = repartition_by_key(
            item_facts(market, required_columns, zip_centroids),
            "order_id",
            n_partitions,
        )
        payments = repartition_by_key(
            rollups.payment_totals(market["order_payments"]), "order_id", n_partitions
        )
        customers = market["customers"].select(
            "customer_id", "customer_zip_code_prefix", "customer_state"
        )
        dimensions = {
            "baskets": items.join(payments, "order_id", "full"),
            "buyers": with_coordinates(customers, zip_centroids, "customer"),
        }
        for name, dimension_df in dimensions.items():
            key, *attribute_columns = dimension_df.columns
            SortedTable.write(
                dimension_df.drop(*set(attribute_columns) - required_columns),
                f"{folder}/{name}",
                key,
                n_buckets,
            )
    mark_committed(market.spark, folder)


class OrderScoringStream:
    """Appends a score for each order purchased after the training period, using an immutable model release.

    The release is written on the first run. Only an incoming order's IDs, purchase time and estimated delivery date
    are read, so its score is independent of both its outcome and its arrival time.

    The static tables are conformed into two dimensions, which are rebuilt at startup only if the source files changed.
    Each batch filters the dimension and history scans by its order, customer, seller, product and category keys.
    """

    source = "market_orders"

    def __init__(self, market: Marketplace, folder: str):
        spark = market.require(*CORE_TABLES).spark
        release_path = f"{folder}/release"
        if not is_committed(spark, release_path):
            write_scoring_release(market, release_path)
        if not is_committed(
            spark,
            dimensions_path := f"{folder}/dimensions/{market.stamp(*_STATIC_TABLES)}",
        ):
            write_dimensions(market, dimensions_path)
        self.folder = folder
        self.model = load_model(spark, f"{release_path}/model")
        self.split = read_split(spark, f"{release_path}/split")
        self.threshold = read_commit_metadata(spark, release_path)["threshold"]
        self.histories = {
            scope: SortedTable(spark, f"{release_path}/{scope}_history")
            for scope in _HISTORY_KEYS
        }
        self.baskets, self.buyers = (
            SortedTable(spark, f"{dimensions_path}/{name}")
            for name in ("baskets", "buyers")
        )
        self.scores = KeyedTable(
            spark, f"{folder}/order_scores", "order_id", insert_only=True
        )
        self.scores.begin(local_table(spark, [], _SCHEMA))

    def start(self, orders: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over ``orders``."""
        purchases = orders.select(*_KNOWN_AT_PURCHASE).where(
            is_held_out(self.split.cutoff)
        )
        return for_each_batch(purchases, self.apply, self.folder, interval)

    def read(self) -> DataFrame:
        """Return one row per scored order, as of the last completed batch."""
        return self.scores.read()

    def apply(self, purchases: DataFrame, version: int) -> None:
        """Score and append one micro-batch."""
        features_df = features.with_features_from_counts(
            self._with_history(self._facts(purchases)), self.split
        )
        scored_df = with_score(
            self.model, features_df.select("order_id", *features.FEATURES)
        )
        flag_columns = F.lit(self.threshold).alias("threshold"), (
            F.col("score") >= self.threshold
        ).alias("is_flagged")
        self.scores.upsert(
            scored_df.select("order_id", *_OUTPUT_FEATURES, "score", *flag_columns),
            version,
        )

    def _facts(self, purchases: DataFrame) -> DataFrame:
        baskets = self.baskets.around(KeyFilter(purchases, "order_id"))
        facts = _join_dimension(purchases, purchases, self.buyers).join(
            baskets, "order_id", "left"
        )
        columns = (
            "order_id",
            PURCHASED,
            *history.ENTITY_KEYS.values(),
            *features.ORDER_ATTRIBUTES,
        )
        return materialize(
            history.fill_missing_category(facts.select(*map(fact_column, columns)))
        )

    def _with_history(self, facts: DataFrame) -> DataFrame:
        """Join the training-period counts. Global counts are 0 so that rates fall back to the training-period rates."""
        terms = history.outcome_terms()
        orders = facts.withColumns({f"global_{term}": F.lit(0) for term in terms})
        for scope, key in _HISTORY_KEYS.items():
            counts = {
                f"{scope}_{term}": F.when(
                    F.isnotnull(key), F.zeroifnull(f"{scope}_{term}")
                )
                for term in terms
            }
            orders = _join_dimension(orders, facts, self.histories[scope]).withColumns(
                counts
            )
        return orders


def _join_dimension(
    orders: DataFrame, batch_df: DataFrame, dimension: SortedTable
) -> DataFrame:
    """Join a dimension filtered to the keys in the materialized ``batch_df``, salting hot keys for large batches."""
    key_filter = KeyFilter(batch_df, dimension.key)
    salting_plan = (
        None
        if key_filter.are_few
        else plan_salting(batch_df, dimension.key, "order_id", dimension.rows)
    )
    return lookup(
        orders, dimension.read(key_filter), dimension.key, spread=salting_plan
    )
