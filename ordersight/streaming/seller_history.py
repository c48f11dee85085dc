"""Maintain point-in-time seller history from an order stream that may contain late-arriving data."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.functions import outcomes
from ordersight.functions.times import year_month
from ordersight.operators import history, rollups
from ordersight.operators.ordering import running_totals
from ordersight.session import run_concurrently
from ordersight.sources.keyed_table import KeyedTable
from ordersight.sources.marketplace import Marketplace, MissingInputError
from ordersight.sources.schemas import ddl
from ordersight.sources.sorted_tables import KeyFilter, get_or_create_sorted_table
from ordersight.sources.storage import local_table, materialize
from ordersight.streaming.editions import JobGeneration
from ordersight.streaming.micro_batches import for_each_batch

SELLER = "primary_seller_id"
# Each month of a seller's orders is hashed into chunks (``lane``), one per this many orders in the seller's total.
ORDERS_PER_LANE = 100_000

# Additive measures that an order, or a month of orders, contributes to the history.
_TERMS = dict.fromkeys(["n", "bad_sum", "late_n", "late_sum"], "bigint")
_SORT_KEY_TYPE = "struct<undated: boolean, time: timestamp_ntz, order_id: string>"
_PURCHASE_COLUMNS = {
    "order_id": "string",
    "place": _SORT_KEY_TYPE,
    "is_late": "boolean",
}
_ORDER_COLUMNS = {"lane": "string", SELLER: "string", "place": _SORT_KEY_TYPE, **_TERMS}
_MONTH_COLUMNS = {"month": "string", "last": _SORT_KEY_TYPE, **_TERMS}
_TOTALS_COLUMNS = {SELLER: "string", "months": f"array<struct<{ddl(_MONTH_COLUMNS)}>>"}
_HISTORY_COLUMNS = {"order_id": "string", SELLER: "string"} | dict.fromkeys(
    history.SELLER_COUNTS, "bigint"
)


class SellerHistoryStream:
    """Maintains, for each reviewed order with a seller, the outcome counts of that seller's earlier orders.

    Monthly totals are stored per seller, along with the sort key of each month's last order. Months that precede all
    of a seller's new orders seed the running totals, so an in-order arrival needs no scan of earlier orders.
    A late-arriving order changes the history of later purchases, so stored orders are re-read from its month onward
    and those that follow it are updated.

    All incoming orders are persisted, reviewed or not. If the order items or reviews have changed at startup, the
    history is rebuilt from them, adding newly reviewed orders and removing those whose review score was withdrawn.
    """

    source = "market_orders"

    def __init__(self, market: Marketplace, folder: str):
        spark = market.require("order_items", "order_reviews").spark
        reviews = market["order_reviews"]
        self.folder = folder
        self.purchases = KeyedTable(
            spark, f"{folder}/purchases", "order_id", insert_only=True
        )
        self.purchases.begin(local_table(spark, [], ddl(_PURCHASE_COLUMNS)))
        generation = JobGeneration(market, folder, "order_items", "order_reviews")
        self.history = KeyedTable(
            spark, f"{generation.path}/seller_history", "order_id"
        )
        self.totals = KeyedTable(spark, f"{generation.path}/monthly_totals", SELLER)
        self.orders = KeyedTable(
            spark, f"{generation.path}/arrived_orders", "lane", insert_only=True
        )
        build_sales = partial(_reviewed_sales, market)
        self.reviewed_sales = get_or_create_sorted_table(
            f"{generation.path}/reviewed_sales", "order_id", reviews, build_sales
        )
        generation.ensure_counted(self._recount)

    def start(self, orders: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over ``orders``."""
        sort_key = (
            F.struct(*history.purchase_sequence()).cast(_SORT_KEY_TYPE).alias("place")
        )
        purchases = orders.select(
            "order_id", sort_key, outcomes.is_late().alias("is_late")
        )
        return for_each_batch(purchases, self.apply, self.folder, interval)

    def read(self) -> DataFrame:
        """Return one row per order, as of the last completed batch."""
        return self.history.read()

    def apply(self, purchases: DataFrame, version: int) -> None:
        """Insert one micro-batch's orders, and update the stored orders that they precede."""
        sales = purchases.join(
            self.reviewed_sales.around(KeyFilter(purchases, "order_id")), "order_id"
        )
        measures = [
            F.zeroifnull(expr).cast("bigint").alias(term)
            for term, expr in history.outcome_terms().items()
        ]
        new_orders = materialize(sales.select(SELLER, "place", *measures))
        earliest_by_seller = materialize(
            new_orders.groupBy(SELLER).agg(F.min("place").alias("earliest"))
        )
        stored_totals = self.totals.read(
            version - 1, KeyFilter(earliest_by_seller, SELLER)
        ).join(earliest_by_seller, SELLER)
        n_stored = F.aggregate(
            "months.n", F.lit(0).cast("bigint"), lambda acc, n: acc + n
        ).alias("n_stored")
        months = materialize(
            stored_totals.select(SELLER, "earliest", n_stored, F.inline("months"))
        )

        counts_df = materialize(self._with_counts(new_orders, months, version))
        chunk_key = _chunk_key(
            _purchase_month(),
            F.pmod(F.xxhash64("order_id"), _last_chunk_index("seller_n") + 1),
        )
        upserts = {
            self.purchases: purchases,
            self.orders: counts_df.where("arrivals = 1")
            .withColumn("lane", chunk_key)
            .select(*_ORDER_COLUMNS),
            self.totals: _monthly_totals(new_orders, months),
            self.history: counts_df.select(*_HISTORY_COLUMNS),
        }
        writes = {
            table: partial(table.upsert, df, version) for table, df in upserts.items()
        }
        run_concurrently(purchases.sparkSession, writes)

    def _recount(self, version: int) -> None:
        """Reset the derived tables and reprocess all stored purchases under the last completed batch's version."""
        if self.purchases.latest_version() < version:
            raise MissingInputError(
                f"Missing input: {self.purchases.path} lacks batches; start in a new folder"
            )
        schemas = {
            self.history: _HISTORY_COLUMNS,
            self.totals: _TOTALS_COLUMNS,
            self.orders: _ORDER_COLUMNS,
        }
        for table, columns in schemas.items():
            empty_df = local_table(table.spark, [], ddl(columns))
            table.replace(empty_df, max(version - 1, 0), self.reviewed_sales.n_buckets)
        if version:
            self.apply(self.purchases.read(version), version)

    def _with_counts(
        self, new_orders: DataFrame, months: DataFrame, version: int
    ) -> DataFrame:
        """Compute running counts for new orders and for stored orders that follow a new order of the same seller."""
        is_unaffected = F.col("last") < F.col("earliest")
        initial_totals = months.where(is_unaffected).select(SELLER, *_TERMS)
        affected_chunks = months.where(~is_unaffected).withColumn(
            "lane", F.explode(F.sequence(F.lit(0), _last_chunk_index("n_stored")))
        )
        chunk_keys = affected_chunks.select(
            _chunk_key(F.col("month"), F.col("lane")).alias("lane")
        )
        stored_orders = self.orders.read(
            version - 1, KeyFilter(chunk_keys, "lane")
        ).drop("lane")

        combined_df = (
            new_orders.withColumn("arrivals", F.lit(1))
            .unionByName(stored_orders, True)
            .unionByName(initial_totals, True)
        )
        terms = {term: F.col(term) for term in (*_TERMS, "arrivals")}
        counts_df = running_totals(
            combined_df,
            ["place"],
            terms,
            {"seller": [SELLER]},
            settled=F.isnull("place"),
        )
        return counts_df.where("arrivals = 1 OR seller_arrivals > 0").select(
            "*", "place.order_id"
        )


def _reviewed_sales(market: Marketplace) -> DataFrame:
    sellers = rollups.item_totals(market["order_items"]).select("order_id", SELLER)
    labels = rollups.get_latest_reviews(market["order_reviews"]).select(
        "order_id", outcomes.bad_review().alias("bad_review")
    )
    return sellers.join(labels, "order_id").dropna()


def _monthly_totals(new_orders: DataFrame, months: DataFrame) -> DataFrame:
    """Return one row of updated totals per seller with new orders. The array is bounded at one entry per month."""
    increments = new_orders.select(
        SELLER, _purchase_month().alias("month"), F.col("place").alias("last"), *_TERMS
    )
    agg_exprs = [
        F.max("last").alias("last"),
        *[F.sum(term).alias(term) for term in _TERMS],
    ]
    totals_df = (
        increments.union(months.select(*increments.columns))
        .groupBy(SELLER, "month")
        .agg(*agg_exprs)
    )
    return totals_df.groupBy(SELLER).agg(
        F.collect_list(F.struct(*_MONTH_COLUMNS)).alias("months")
    )


def _purchase_month() -> Column:
    return F.coalesce(year_month(F.col("place.time")), F.lit("undated"))


def _last_chunk_index(count_column: str) -> Column:
    return F.expr(f"{count_column} div {ORDERS_PER_LANE}")


def _chunk_key(month: Column, number: Column) -> Column:
    return F.concat_ws("/", SELLER, month, number)
