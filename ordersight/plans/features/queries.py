"""Queries for the time-based split, point-in-time history and risk model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.jobs.features import (
    build_features,
    build_order_features,
    write_features,
)
from ordersight.models import drift
from ordersight.operators import features, history, splits
from ordersight.operators.facts import PURCHASED
from ordersight.plans.inputs import stored_facts
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.storage import materialize, create_scratch_folder

_CODE_NAMES = {
    "primary_category": "category_code",
    "primary_payment_type": "payment_code",
    "customer_state": "state_code",
    "purchase_season": "season_code",
}


def _entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = stored_facts(
        spark, data_dir, *history.HISTORY_FACTS, *history.ENTITY_KEYS.values()
    )
    return history.with_prior_counts(
        splits.filter_reviewed(orders), list(history.ENTITY_KEYS)
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewed orders, with the latest 20% held out for testing."""
    orders = stored_facts(spark, data_dir, "order_id", PURCHASED, "bad_review")
    return splits.with_split(orders, splits.find_cutoff(orders))


def approx_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the :func:`time_split` cutoff in one pass and return it with the exact resulting split sizes."""
    orders = stored_facts(spark, data_dir, PURCHASED, "bad_review")
    return splits.split_sizes(orders, splits.find_cutoff(orders, exact=False))


def prior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts over prior orders for each reviewed order's seller and product."""
    count_columns = (*history.SELLER_COUNTS, *history.PRODUCT_COUNTS)
    return _entity_counts(spark, data_dir).select(
        "order_id", *history.ENTITY_KEYS.values(), *count_columns
    )


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monotonicity violations in seller and product prior counts, which should never decrease."""
    columns = (
        "order_id",
        PURCHASED,
        *history.ENTITY_KEYS.values(),
        "seller_n",
        "product_n",
    )
    return history.history_audit(
        materialize(_entity_counts(spark, data_dir).select(*columns))
    )


def prior_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketplace-wide and category rates over all prior orders for each reviewed order."""
    orders = stored_facts(spark, data_dir, *history.HISTORY_FACTS, "primary_category")
    return history.prior_baselines(orders, splits.fit_time_split(orders))


def resolved_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller and product history using only outcomes known at purchase time."""
    resolved_counts = history.resolved_counts(
        stored_facts(spark, data_dir, *history.RESOLVED_FACTS)
    )
    return resolved_counts.select(
        "order_id", *history.SELLER_COUNTS, *history.PRODUCT_COUNTS
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table, checked for leakage."""
    return write_features(
        Marketplace(spark, data_dir), create_scratch_folder(spark)
    ).table


def open_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for unreviewed orders so they can be scored before a review arrives."""
    order_features, _ = build_order_features(Marketplace(spark, data_dir))
    return features.unreviewed_rows(order_features)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training set per holdout month, to show when and why to retrain."""
    return drift.feature_drift(
        features.training_rows(*build_order_features(Marketplace(spark, data_dir)))
    )
