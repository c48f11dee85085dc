"""Build, validate and write the feature table."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators import features
from ordersight.operators.facts import order_facts
from ordersight.operators.history import ENTITY_KEYS
from ordersight.operators.ordering import slice_count
from ordersight.operators.splits import TimeSplit, fit_time_split
from ordersight.session import run_concurrently
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.storage import (
    local_table,
    materialize,
    scratch_scope,
    write_table,
)

_SPLIT_SCHEMA = (
    "cutoff timestamp_ntz, n_unreviewed bigint, n_train bigint, n_test bigint, "
    "train_bad_rate double, test_bad_rate double, train_late_rate double"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSet:
    """Materialized features for reviewed orders (``table``) and ``open_orders``, with the train/test split."""

    table: DataFrame
    open_orders: DataFrame
    split: TimeSplit

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.table.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.table.where("split = 'test'")

    @property
    def spread_test(self) -> DataFrame:
        """The test set repartitioned across all cores for expensive scoring. On disk it spans only the last files."""
        return self.test.repartition(
            slice_count(self.table.sparkSession, self.split.n_train + self.split.n_test)
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "FeatureSet":
        """Read a feature set written by :func:`write_features`."""
        table, open_orders = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("feature_table", "open_orders")
        )
        return cls(table, open_orders, read_split(spark, f"{folder}/split"))


def write_split(spark: SparkSession, split: TimeSplit, path: str) -> None:
    """Write a split as a single-row table."""
    write_table(local_table(spark, [astuple(split)], _SPLIT_SCHEMA), path)


def read_split(spark: SparkSession, path: str) -> TimeSplit:
    """Read a split written by :func:`write_split`."""
    return TimeSplit(**spark.read.parquet(path).first().asDict())


def build_order_features(
    market: Marketplace, facts: DataFrame | None = None
) -> tuple[DataFrame, TimeSplit]:
    """Return all orders with their features, and the split. Pass ``facts`` if they are already materialized."""
    if facts is None:
        facts = materialize(order_facts(market, features.FEATURE_FACTS))
    split = fit_time_split(facts)
    logger.info(
        "Left out %d unreviewed orders. The cutoff %s leaves %d train and %d test orders.",
        split.n_unreviewed,
        split.cutoff,
        split.n_train,
        split.n_test,
    )
    return features.with_features(facts.select(*features.FEATURE_FACTS), split), split


def build_features(market: Marketplace) -> FeatureSet:
    """Materialize the features as an intermediate table, for jobs that do not publish them."""
    order_features, split = build_order_features(market)
    order_features = materialize(order_features.drop(*ENTITY_KEYS.values()))
    return FeatureSet(
        features.training_rows(order_features, split),
        features.unreviewed_rows(order_features),
        split,
    )


def write_features(
    market: Marketplace, folder: str, facts: DataFrame | None = None
) -> FeatureSet:
    """Write ``feature_table``, ``open_orders`` and ``split``, unrounded, once the leakage checks have passed."""
    spark = market.spark
    with scratch_scope(spark):
        order_features, split = build_order_features(market, facts)
        order_features = materialize(order_features)
        table = features.training_rows(order_features, split)
        features.check_history_monotonic(order_features)
        features.check_column_leakage(table)
        outputs = run_concurrently(
            spark,
            {
                "table": lambda: write_table(table, f"{folder}/feature_table"),
                "open_orders": lambda: write_table(
                    features.unreviewed_rows(order_features), f"{folder}/open_orders"
                ),
                "split": lambda: write_split(spark, split, f"{folder}/split"),
            },
        )
    return FeatureSet(outputs["table"], outputs["open_orders"], split)
