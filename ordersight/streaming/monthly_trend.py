"""Incrementally update the monthly bad-review rate as reviews arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.functions.times import year_month
from ordersight.operators.facts import PURCHASED
from ordersight.operators.segments import THIN_MONTH_ORDERS
from ordersight.sources.keyed_table import KeyedTable
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.sorted_tables import KeyFilter, get_or_create_sorted_table
from ordersight.streaming.editions import JobGeneration
from ordersight.streaming.micro_batches import for_each_batch
from ordersight.streaming.review_ledger import ReviewLedger


class MonthlyTrendStream:
    """Counts reviewed orders and bad reviews by purchase month, excluding reviews of unknown or undated orders.

    Restarting after the orders change recomputes the totals, so a review that arrived before its order is then counted.
    """

    source = "order_reviews"

    def __init__(
        self,
        market: Marketplace,
        folder: str,
        low_volume_threshold: int = THIN_MONTH_ORDERS,
    ):
        spark = market.spark
        orders = market["market_orders"]
        self.folder = folder
        self.thin_month_orders = low_volume_threshold
        generation = JobGeneration(market, folder, "market_orders")
        self.months = KeyedTable(
            spark, f"{generation.path}/monthly_trend", "purchase_month"
        )
        order_months_df = orders.select(
            "order_id", year_month(F.col(PURCHASED)).alias("purchase_month")
        )
        self.order_months = get_or_create_sorted_table(
            f"{generation.path}/order_months",
            "order_id",
            orders,
            order_months_df.dropna,
        )
        self.ledger = ReviewLedger(orders, folder)
        generation.ensure_counted(self._recount)

    def start(self, reviews: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of reviews."""
        return for_each_batch(
            self.ledger.corrections(reviews), self.apply, self.folder, interval
        )

    def read(self) -> DataFrame:
        """Read the monthly totals as of the last completed batch."""
        return self.months.read()

    def apply(self, deltas: DataFrame, version: int) -> None:
        """Apply one micro-batch's count deltas to the monthly totals."""
        deltas_with_month = deltas.join(
            self.order_months.around(KeyFilter(deltas, "order_id")), "order_id"
        )
        previous_totals = self.months.read(version - 1).select(
            "purchase_month", F.col("n_orders").alias("n_reviewed"), "n_bad"
        )
        self._store_totals(
            previous_totals.unionByName(deltas_with_month.drop("order_id")), version
        )

    def _recount(self, version: int) -> None:
        self._store_totals(
            self.ledger.standing(version).join(self.order_months.rows, "order_id"),
            version,
        )

    def _store_totals(self, counts: DataFrame, version: int) -> None:
        monthly_totals = (
            counts.groupBy("purchase_month")
            .agg(F.sum("n_reviewed").alias("n_orders"), F.sum("n_bad").alias("n_bad"))
            .where("n_orders > 0")
        )
        derived_columns = {
            "bad_review_rate": F.try_divide("n_bad", "n_orders"),
            "is_reportable": F.col("n_orders") > self.thin_month_orders,
        }
        self.months.replace(monthly_totals.withColumns(derived_columns), version)
