"""Tests that streaming results match the batch queries regardless of arrival order and after crash recovery."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from ordersight import Marketplace
from ordersight.plans.statements import with_dependencies
from ordersight.streaming import seller_history
from ordersight.streaming.complaint_routing import ComplaintRoutingStream
from ordersight.streaming.micro_batches import read_table_stream
from ordersight.streaming.monthly_trend import MonthlyTrendStream
from ordersight.streaming.seller_history import SellerHistoryStream
from ordersight.streaming.seller_risk import SellerRiskStream
from tests.comparison import assert_matches_sql, assert_rows
from tests.markets import make_edge_case_tables, write_market, write_table_file
from tests.measuring import measured

SELLER_RISK_SQL = with_dependencies("""
    -- uses: seller_risk_ranking, order_outcomes
    SELECT seller_id, n_orders,
        (SELECT count(DISTINCT order_id) FROM order_items JOIN order_outcomes USING (order_id)
            WHERE seller_id = ranking.seller_id AND bad_review IS NOT NULL) AS n_reviewed,
        bad_review_count, bad_review_rate_smoothed
    FROM seller_risk_ranking ranking
""")
SELLER_HISTORY_SQL = with_dependencies("""
    -- uses: prior_history
    SELECT COLUMNS('order_id|seller') FROM prior_history WHERE primary_seller_id IS NOT NULL
""")


class StreamingJobHarness:
    """Writes input files for a streaming job and runs a new job instance until all available input is processed."""

    def __init__(self, job_type, market, base_dir):
        self.job_type = job_type
        self.market = market
        self.folder = base_dir
        self.n_files = 0

    def land(self, rows) -> None:
        self.n_files += 1
        write_table_file(
            self.folder / "arrivals" / f"{self.n_files}.parquet",
            self.job_type.source,
            rows,
        )

    def catch_up(self, crash: bool = False):
        job = self.job_type(self.market, str(self.folder / "output"))
        if crash:
            # Fail after the micro-batch is written but before Spark commits it, so it is replayed on restart.
            original_apply = job.apply
            job.apply = (
                lambda batch_df, version: original_apply(batch_df, version) or 1 / 0
            )
        stream_df = read_table_stream(
            self.market.spark,
            str(self.folder / "arrivals"),
            job.source,
            files_per_batch=1,
        )
        job.start(stream_df).awaitTermination()
        return job.read()


def replay(job_type, market, base_dir, crash: bool = True):
    rows = make_edge_case_tables()[job_type.source]
    random.Random(9).shuffle(rows)
    harness = StreamingJobHarness(job_type, market, base_dir)
    harness.land(rows[:700])
    harness.catch_up()
    harness.land(rows[700:760])
    harness.land(rows[760:])
    if crash:
        with pytest.raises(StreamingQueryException):
            harness.catch_up(crash=True)
    return harness.catch_up()


def test_monthly_trend_is_up_to_date_after_each_batch(spark, tmp_path):
    orders = [
        {"order_id": "a", "order_purchase_timestamp": datetime(2023, 1, 31, 23)},
        {"order_id": "undated"},
    ]
    harness = StreamingJobHarness(
        MonthlyTrendStream,
        Marketplace(spark, write_market(tmp_path, market_orders=orders)),
        tmp_path,
    )
    steps = [
        (
            [(5, "a", 1), (6, "undated", 1), (7, "unknown", 1)],
            [("2023-01", 1, 1, 1.0, False)],
        ),
        ([(2, "a", 5)], [("2023-01", 1, 1, 1.0, False)]),
        ([(8, "a", 4)], [("2023-01", 1, 0, 0.0, False)]),
        ([(9, "a", None)], []),
    ]
    for reviews, expected in steps:
        harness.land(
            [
                dict(zip(("review_seq", "order_id", "review_score"), review))
                for review in reviews
            ]
        )
        assert_rows(harness.catch_up(), expected)


def test_seller_risk_matches_batch_ranking(awkward, awkward_dir, tmp_path):
    assert assert_matches_sql(
        replay(SellerRiskStream, awkward, tmp_path), SELLER_RISK_SQL, awkward_dir
    )


def test_seller_history_matches_batch_history(
    finely_sliced, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(seller_history, "ORDERS_PER_LANE", 20)
    result_df = replay(
        SellerHistoryStream, Marketplace(finely_sliced, awkward_dir), tmp_path
    )
    assert assert_matches_sql(result_df, SELLER_HISTORY_SQL, awkward_dir)


def test_every_negative_review_is_routed_once(awkward, awkward_dir, tmp_path):
    routed_df = replay(ComplaintRoutingStream, awkward, tmp_path, crash=False)
    sql = with_dependencies(
        "-- uses: keyword_categories\nSELECT * EXCLUDE (n_hits) FROM keyword_categories"
    )
    assert assert_matches_sql(routed_df.drop("team"), sql, awkward_dir)
    expected_teams = {
        1: "logistics",
        2: "logistics",
        3: "logistics",
        4: "product_qa",
        5: "fraud",
        6: "product_qa",
        8: "support",
    }
    assert {(row.category_id, row.team) for row in routed_df.collect()} == set(
        expected_teams.items()
    )


def test_in_order_arrival_does_not_rewrite_earlier_history(spark, tmp_path):
    orders = [
        {"order_id": str(day), "order_purchase_timestamp": datetime(2023, 1, day)}
        for day in range(1, 6)
    ]
    items = [
        order | {"order_item_id": 1, "seller_id": "s", "price": 1.0} for order in orders
    ]
    reviews = [
        order | {"review_seq": seq, "review_score": 1}
        for seq, order in enumerate(orders)
    ]
    market = Marketplace(
        spark, write_market(tmp_path, order_items=items, order_reviews=reviews)
    )
    harness = StreamingJobHarness(SellerHistoryStream, market, tmp_path)
    for batch in (orders[:4], orders[4:]):
        harness.land(batch)
        harness.catch_up()
    latest_change_path = max(tmp_path.glob("output/editions/*/seller_history/*"))
    assert_rows(
        spark.read.parquet(str(latest_change_path)).drop("_address"),
        [("5", "s", 4, 4, 0, 0)],
    )


def test_latest_reviews_are_stored_in_state_and_hot_key_is_reduced_before_shuffle(
    spark, tmp_path
):
    orders = [
        {"order_id": order_id, "order_purchase_timestamp": datetime(2023, 1, 1)}
        for order_id in "ab"
    ]
    harness = StreamingJobHarness(
        MonthlyTrendStream,
        Marketplace(spark, write_market(tmp_path, market_orders=orders)),
        tmp_path,
    )
    reviews = [
        {"order_id": "a", "review_seq": 2**60 + seq, "review_score": 1 + seq % 5}
        for seq in range(30_001)
    ]
    harness.land(
        [*reviews[::-1], {"order_id": "b", "review_seq": 1, "review_score": None}]
    )
    with measured(spark) as metrics:
        assert_rows(harness.catch_up(), [("2023-01", 1, 1, 1.0, False)])
    assert metrics.rows_shuffled < 100
    state_df = (
        spark.read.format("statestore")
        .load(str(tmp_path / "output" / "checkpoint"))
        .select("value.groupState.*")
    )
    assert_rows(
        state_df.selectExpr("inline(arrays_zip(*))"),
        [("a", 2**60 + 30_000, 1, 1), ("b", 1, 0, 0)],
    )
