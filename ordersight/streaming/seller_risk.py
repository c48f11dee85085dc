"""Incrementally update each seller's smoothed bad-review rate as reviews arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.functions.numeric import SMOOTHING_STRENGTH, smoothed_rate, total
from ordersight.operators.joins import lookup, plan_salting
from ordersight.operators.scorecards import entity_orders
from ordersight.sources.keyed_table import KeyedTable
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.sorted_tables import (
    KeyFilter,
    bucket_count,
    get_or_create_sorted_table,
)
from ordersight.sources.storage import materialize
from ordersight.streaming.editions import JobGeneration
from ordersight.streaming.micro_batches import for_each_batch
from ordersight.streaming.review_ledger import ReviewLedger

_COUNTS = ("n_reviewed", "n_bad")


class SellerRiskStream:
    """Maintains review counts per seller and over all known orders, rebuilt at startup if orders or items changed.

    A batch reads and upserts only the affected sellers. Every review shifts the overall rate, and with it every
    seller's smoothed rate, so smoothed rates are computed at read time.
    """

    source = "order_reviews"

    def __init__(
        self, market: Marketplace, folder: str, strength: float = SMOOTHING_STRENGTH
    ):
        spark = market.require("market_orders", "order_items").spark
        orders = market["market_orders"]
        items = market["order_items"]
        self.folder = folder
        self.strength = strength
        generation = JobGeneration(market, folder, "market_orders", "order_items")
        self.overall = KeyedTable(spark, f"{generation.path}/overall", "scope")
        self.sellers = KeyedTable(spark, f"{generation.path}/sellers", "seller_id")
        self.credits = get_or_create_sorted_table(
            f"{generation.path}/credits",
            "order_id",
            orders,
            partial(_outcome_attributions, orders, items),
        )
        self.ledger = ReviewLedger(orders, folder)
        generation.ensure_counted(partial(self._recount, orders, items))

    def start(self, reviews: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over ``reviews``."""
        return for_each_batch(
            self.ledger.corrections(reviews), self.apply, self.folder, interval
        )

    def read(self) -> DataFrame:
        """Return one row per seller with at least one sale, as of the last completed batch."""
        version = self.sellers.latest_version()
        overall_rate = (
            self.overall.read(version)
            .select(F.try_divide("n_bad", "n_reviewed"))
            .scalar()
        )
        seller_rate = smoothed_rate(
            F.col("n_bad"), F.col("n_orders"), overall_rate, self.strength
        )
        rates_df = self.sellers.read(version).withColumn(
            "bad_review_rate_smoothed", seller_rate
        )
        return rates_df.withColumnRenamed("n_bad", "bad_review_count")

    def apply(self, deltas: DataFrame, version: int) -> None:
        """Apply one micro-batch of deltas, writing the overall counts first and the seller counts last."""
        attributed_df = deltas.join(
            self.credits.around(KeyFilter(deltas, "order_id")), "order_id"
        )
        seller_deltas = materialize(
            attributed_df.groupBy("seller_id").agg(*_sum_counts())
        )

        overall_df = self.overall.read(version - 1).union(
            seller_deltas.where("seller_id IS NULL")
        )
        self.overall.replace(
            overall_df.agg(F.lit("all").alias("scope"), *_sum_counts()), version
        )

        affected_sellers = self.sellers.read(
            version - 1, KeyFilter(seller_deltas, "seller_id")
        )
        updated_df = affected_sellers.join(
            seller_deltas.select("seller_id", F.struct(*_COUNTS).alias("change")),
            "seller_id",
        )
        updated_df = updated_df.withColumns(
            {name: F.col(name) + F.col("change")[name] for name in _COUNTS}
        )
        self.sellers.upsert(updated_df.drop("change"), version)

    def _recount(self, orders: DataFrame, items: DataFrame, version: int) -> None:
        attributed_df = self.ledger.standing(version).join(
            self.credits.rows, "order_id"
        )
        review_counts = materialize(
            attributed_df.groupBy("seller_id").agg(*_sum_counts())
        )
        self.overall.replace(
            review_counts.where("seller_id IS NULL").agg(
                F.lit("all").alias("scope"), *_sum_counts()
            ),
            version,
        )
        order_counts = (
            entity_orders(items, "seller_id")
            .groupBy("seller_id")
            .agg(F.count("*").alias("n_orders"))
        )
        self.sellers.replace(
            order_counts.join(review_counts, "seller_id", "left").fillna(0),
            version,
            bucket_count(orders),
        )


def _sum_counts() -> list[Column]:
    return [total(name).alias(name) for name in _COUNTS]


def _outcome_attributions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Map each known order to its sellers, plus a row with a null ``seller_id`` for the marketplace total."""
    order_ids = orders.select("order_id")
    salting_plan = plan_salting(items, "order_id", "seller_id", order_ids)
    seller_orders = lookup(
        entity_orders(items, "seller_id"),
        order_ids,
        "order_id",
        "left_semi",
        salting_plan,
    )
    return seller_orders.unionByName(order_ids, allowMissingColumns=True)
