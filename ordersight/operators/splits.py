"""Out-of-time train/test split: models are evaluated on orders placed after the training period."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.times import from_micros, time_literal, to_micros
from ordersight.operators.facts import PURCHASED
from ordersight.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    unpivot_measures,
)

TEST_FRACTION = 0.2


@dataclass(frozen=True)
class TimeSplit:
    """Cutoff and summary statistics for a train/test split of reviewed orders. Undefined rates are None."""

    cutoff: datetime | None
    n_unreviewed: int
    n_train: int
    n_test: int
    train_bad_rate: float | None
    test_bad_rate: float | None
    train_late_rate: float | None


def filter_reviewed(orders: DataFrame) -> DataFrame:
    """Return orders with a known review outcome."""
    return orders.where(F.isnotnull("bad_review"))


def find_cutoff(
    facts: DataFrame, test_fraction: float = TEST_FRACTION, exact: bool = True
) -> datetime | None:
    """Return the purchase time cutoff that holds out the latest ``test_fraction`` of reviewed orders."""
    purchase_times = unpivot_measures(
        filter_reviewed(facts).select(to_micros(F.col(PURCHASED)).alias("micros")),
        ["micros"],
    )
    rows = (exact_quantiles if exact else approximate_quantiles)(
        purchase_times, [1 - test_fraction]
    ).collect()
    return from_micros(math.ceil(rows[0].quantiles[0])) if rows else None


def is_held_out(cutoff: datetime | None) -> Column:
    """Flag purchases at or after the cutoff. Ties share a split, and null timestamps are never held out."""
    return (F.col(PURCHASED) >= time_literal(cutoff)).eqNullSafe(True)


def with_split(orders: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return reviewed orders with a ``split`` column set to train or test."""
    return filter_reviewed(orders).withColumn(
        "split", F.when(is_held_out(cutoff), "test").otherwise("train")
    )


def fit_time_split(facts: DataFrame, test_fraction: float = TEST_FRACTION) -> TimeSplit:
    """Compute the exact cutoff and the train/test statistics for a materialized fact table."""
    cutoff = find_cutoff(facts, test_fraction)
    split_stats = facts.withColumn(
        "held_out", F.when(F.isnotnull("bad_review"), is_held_out(cutoff))
    ).selectExpr(
        "count_if(held_out IS NULL) AS n_unreviewed",
        "count_if(NOT held_out) AS n_train",
        "count_if(held_out) AS n_test",
        "avg(double(bad_review)) FILTER (WHERE NOT held_out) AS train_bad_rate",
        "avg(double(bad_review)) FILTER (WHERE held_out) AS test_bad_rate",
        "avg(double(is_late)) FILTER (WHERE NOT held_out) AS train_late_rate",
    )
    return TimeSplit(cutoff, **split_stats.first().asDict())


def split_sizes(facts: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the exact train and test counts of reviewed orders for a given cutoff."""
    return filter_reviewed(facts).agg(
        F.count("*").alias("n_labelled"),
        F.count(PURCHASED).alias("n_dated"),
        time_literal(cutoff).alias("cutoff"),
        F.count_if(~is_held_out(cutoff)).alias("n_train"),
        F.count_if(is_held_out(cutoff)).alias("n_test"),
    )
