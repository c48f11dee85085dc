"""Tests that micro-batch cost scales with the changed rows rather than table size, using synthetic marketplaces."""

from functools import cache
from pathlib import Path

import pytest

from ordersight import Marketplace
from ordersight.operators.joins import filter_by_keys
from ordersight.sources.schemas import SCHEMAS
from ordersight.sources.sorted_tables import ROWS_PER_PAGE, KeyFilter
from ordersight.sources.storage import materialize
from ordersight.streaming.micro_batches import read_table_stream
from ordersight.streaming.monthly_trend import MonthlyTrendStream
from ordersight.streaming.order_scoring import OrderScoringStream, write_scoring_release
from ordersight.streaming.seller_history import SellerHistoryStream
from ordersight.streaming.seller_risk import SellerRiskStream
from tests.markets import write_market
from tests.measuring import JobMetrics, measured

SMALL, LARGE, BATCH = 15_000, 150_000, 30
# Column expressions shared by all tables, generating one sale per minute. One hot seller has a third of the sales.
SALE_COLUMN_EXPRS = {
    "order_id": "md5(string(id))",
    "customer_id": "md5(concat('c', id))",
    "product_id": "md5(concat('p', id div 2))",
    "seller_id": "if(id % 3 = 0, 'hot', md5(concat('s', id div 4)))",
    "order_purchase_timestamp": "timestamp_ntz'2023-01-01' + make_dt_interval(0, 0, int(id))",
    "order_item_id": "1",
    "price": "id % 50",
    "review_seq": "id",
    "review_score": "if(id % 50 < 9, 1, 5)",
}
TABLES = "market_orders", "customers", "order_items", "order_payments", "order_reviews"


def make_sales_table(spark, table: str, *range_args: int, **overrides: str):
    exprs = SALE_COLUMN_EXPRS | overrides
    columns = [
        f"cast({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in SCHEMAS[table].items()
    ]
    return spark.range(*range_args, numPartitions=1).selectExpr(*columns)


def make_revised_reviews(spark, n_orders: int, n_revised: int = BATCH):
    """Build newer reviews that invert the scores of orders spread evenly across the table."""
    overrides = {
        "review_seq": f"id + {2 * n_orders}",
        "review_score": f"6 - {SALE_COLUMN_EXPRS['review_score']}",
    }
    return make_sales_table(
        spark, "order_reviews", 0, n_orders, n_orders // n_revised, **overrides
    )


@pytest.fixture(scope="module")
def market_of(spark, tmp_path_factory):
    @cache
    def build_market(n_orders: int) -> Marketplace:
        data_dir = write_market(tmp_path_factory.mktemp("sales"), without=TABLES)
        for table in TABLES:
            make_sales_table(spark, table, 0, n_orders).write.parquet(
                f"{data_dir}/{table}.parquet"
            )
        return Marketplace(spark, data_dir)

    return build_market


def measure_batch(
    job_type, market: Marketplace, base_dir: Path, batch_df
) -> JobMetrics:
    """Start a new instance of the streaming job, process one more batch and return the job metrics."""
    batch_df.write.parquet(f"{base_dir}/arrivals", "append")
    with measured(market.spark) as metrics:
        job = job_type(market, f"{base_dir}/output")
        job.start(
            read_table_stream(market.spark, f"{base_dir}/arrivals", job.source)
        ).awaitTermination()
    return metrics


@pytest.mark.parametrize("job_type", [MonthlyTrendStream, SellerRiskStream])
def test_review_batch_cost_stays_bounded_when_tables_grow_tenfold(
    spark, market_of, tmp_path, job_type
):
    def measure_incremental_batch(n_orders: int) -> JobMetrics:
        market = market_of(n_orders)
        base_dir = tmp_path / str(n_orders)
        measure_batch(job_type, market, base_dir, market["order_reviews"])
        return measure_batch(
            job_type, market, base_dir, make_revised_reviews(spark, n_orders)
        )

    small = measure_incremental_batch(SMALL)
    large = measure_incremental_batch(LARGE)
    assert BATCH < large.rows_read < min(1.5 * small.rows_read, LARGE / 10)
    assert large.rows_written < 5 * BATCH


def test_in_order_batches_skip_seller_history_and_late_data_rewrites_only_affected_months(
    spark, market_of, tmp_path
):
    def process_orders(*range_args: int) -> JobMetrics:
        orders_df = make_sales_table(spark, "market_orders", *range_args)
        if len(range(*range_args)) > 1:
            orders_df = orders_df.where(f"order_id <> md5('{late_id}')")
        return measure_batch(SellerHistoryStream, market_of(LARGE), tmp_path, orders_df)

    late_id = LARGE - 300
    april_start_id = 90 * 24 * 60
    process_orders(0, LARGE - 3 * BATCH)
    in_order = process_orders(LARGE - 3 * BATCH, LARGE, 3)
    out_of_order = process_orders(late_id, late_id + 1)
    assert (
        in_order.rows_read < (BATCH + 10) * ROWS_PER_PAGE
        and in_order.rows_written < 10 * BATCH
    )
    assert (LARGE - april_start_id) / 3 < out_of_order.rows_written < LARGE / 15

    history_df = SellerHistoryStream(market_of(LARGE), f"{tmp_path}/output").read()
    hot_seller_df = history_df.where("primary_seller_id = 'hot'")
    assert sorted(hot_seller_df.toArrow()["seller_n"].to_pylist()) == list(
        range(LARGE // 3)
    )


def test_scoring_reads_only_matching_pages_unless_static_table_changes(
    spark, market_of, tmp_path
):
    def score_batch(market: Marketplace, start: int) -> JobMetrics:
        return measure_batch(
            OrderScoringStream,
            market,
            tmp_path,
            make_sales_table(spark, "market_orders", start, start + BATCH),
        )

    write_scoring_release(market_of(SMALL), f"{tmp_path}/output/release")
    score_batch(market_of(SMALL), SMALL - 2 * BATCH)
    small = score_batch(market_of(SMALL), SMALL - BATCH)
    assert score_batch(market_of(LARGE), LARGE - 2 * BATCH).rows_written > 2 * LARGE
    large = score_batch(market_of(LARGE), LARGE - BATCH)
    assert (
        large.rows_read < min(1.5 * small.rows_read, LARGE / 10)
        and large.rows_written == 3 * BATCH
    )


def test_filter_by_keys_limits_shuffle_when_keys_cannot_be_broadcast(spark, market_of):
    session, n_keys = spark.newSession(), 5_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    items_df = Marketplace(session, market_of(LARGE).folder)["order_items"]
    orders_df = materialize(
        make_sales_table(session, "market_orders", 0, LARGE, LARGE // n_keys)
    )
    with measured(session) as metrics:
        matched_ids = (
            filter_by_keys(items_df, KeyFilter(orders_df, "order_id"))
            .toArrow()["order_id"]
            .to_pylist()
        )
    assert sorted(matched_ids) == sorted(orders_df.toArrow()["order_id"].to_pylist())
    assert metrics.rows_shuffled < 5 * n_keys
