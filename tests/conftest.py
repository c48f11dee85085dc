"""Shared fixtures for Spark sessions and test datasets."""

import os
import pickle
from datetime import datetime

import pytest
from pyspark import SparkContext
from pyspark.sql import SparkSession

from ordersight import Marketplace, build_session
from ordersight.operators.ordering import ROWS_PER_SLICE_SETTING
from ordersight.operators.quantiles import VALUES_PER_TASK_SETTING
from tests.markets import make_edge_case_tables, write_market
from tests.measuring import event_log_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to check that no result depends on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **event_log_settings(tmp_path_factory.mktemp("events")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def broadcasts_need_no_installed_package():
    """Reject broadcasts that reference this package: local workers can import it, but cluster executors cannot."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(context: SparkContext, value):
        assert b"ordersight" not in pickle.dumps(value)
        return original_broadcast(context, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkContext, "broadcast", checked_broadcast)
        yield


@pytest.fixture(scope="session")
def finely_sliced(spark) -> SparkSession:
    """Create a session with low thresholds so that small tables exercise the multi-partition code paths."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE_SETTING, 150)
    session.conf.set(VALUES_PER_TASK_SETTING, 400)
    session.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", 2)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_market(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def one_order_dir(tmp_path_factory) -> str:
    """Write a dataset with a single reviewed order, giving an empty training period and zero variance."""
    order = {"order_id": "a"}
    timestamps = dict.fromkeys(
        (
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
        datetime(2023, 1, 1),
    )
    return write_market(
        tmp_path_factory.mktemp("one_order"),
        market_orders=[order | timestamps],
        order_items=[
            order
            | {"order_item_id": 1, "seller_id": "s", "product_id": "p", "price": 0.0}
        ],
        order_reviews=[
            order
            | {"review_seq": 1, "review_score": 1, "review_comment_message": "ruim"}
        ],
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_market(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Marketplace:
    return Marketplace(spark, awkward_dir)
