"""Baseline scores that require no training. A fitted model must outperform them to be useful."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.numeric import smoothed_rate
from ordersight.models.metrics import model_metrics, ranking_metrics, score_column
from ordersight.operators import features, history
from ordersight.operators.facts import PURCHASED
from ordersight.operators.splits import TimeSplit, is_held_out, filter_reviewed
from ordersight.sources.storage import local_table

CONSTANT, SELLER_HEURISTIC = BASELINES = ("constant_baseline", "seller_heuristic")
SWEEP_STRENGTHS = (1, 5, 10, 20, 50, 100)

SELLER_SCORE_FACTS = (
    *history.HISTORY_FACTS,
    "primary_seller_id",
    "total_item_price",
    "total_freight_value",
)
PRODUCT_SCORE_FACTS = (*history.HISTORY_FACTS, "primary_product_id", "primary_category")


def actual_label() -> Column:
    """Return the label as an integer: 1 for a bad review, 0 for any other review, null if there is no review."""
    return F.col("bad_review").cast("int").alias("actual")


def baseline_columns(split: TimeSplit) -> list[Column]:
    """Return the label, both baseline scores and the order value as columns over a feature table."""
    base_rate = F.lit(split.train_bad_rate).cast("double")
    return [
        actual_label(),
        base_rate.alias(score_column(CONSTANT)),
        F.coalesce("seller_bad_review_rate_smoothed", base_rate).alias(
            score_column(SELLER_HEURISTIC)
        ),
        (F.zeroifnull("total_item_price") + F.zeroifnull("total_freight_value")).alias(
            "order_value"
        ),
    ]


def _prior_counts_since(
    facts: DataFrame, scopes: Sequence[str], start: datetime | None
) -> DataFrame:
    """Return prior counts for reviewed orders purchased at or after ``start``. Earlier orders are only aggregated."""
    reviewed_orders = filter_reviewed(facts).where(F.isnotnull(PURCHASED))
    return history.with_prior_counts(
        reviewed_orders, scopes, settled=~is_held_out(start)
    )


def baseline_scores(
    facts: DataFrame, split: TimeSplit, since: datetime | None = None
) -> DataFrame:
    """Compute :func:`baseline_columns` for reviewed orders purchased at or after ``since`` (default: the test set)."""
    prior_counts = _prior_counts_since(
        facts, ["global", "seller"], since or split.cutoff
    )
    with_seller_rate = prior_counts.withColumn(
        "seller_bad_review_rate_smoothed", features.seller_bad_rate(split)
    )
    return with_seller_rate.select("order_id", PURCHASED, *baseline_columns(split))


def lookahead_effect(facts: DataFrame, split: TimeSplit) -> DataFrame:
    """Evaluate the smoothed seller rate on the test orders, with and without look-ahead.

    In the ``model`` column, ``since_purchase`` counts an outcome as the features do, and ``since_known`` only once its
    review was answered. Both smooth toward the training rate, so their difference isolates the look-ahead bias.
    """
    base_rate = F.lit(split.train_bad_rate).cast("double")
    score = F.coalesce(
        smoothed_rate(F.col("seller_bad_sum"), F.col("seller_n"), base_rate), base_rate
    )
    test_orders = _prior_counts_since(facts, ["seller"], split.cutoff)
    lookahead = test_orders.select(
        "order_id", actual_label(), score.alias("since_purchase_score")
    )
    point_in_time = history.resolved_counts(facts, ["seller"]).select(
        "order_id", score.alias("since_known_score")
    )
    return model_metrics(
        lookahead.join(point_in_time, "order_id"), ["since_purchase", "since_known"]
    )


def smoothing_sweep(
    facts: DataFrame, split: TimeSplit, strengths: Sequence[int] = SWEEP_STRENGTHS
) -> DataFrame:
    """Evaluate the smoothed product rate as the sole predictor on the test orders for each smoothing strength ``k``."""
    counts = _prior_counts_since(facts, ["global", "category", "product"], split.cutoff)
    score = F.coalesce(
        features.product_bad_rate(split, F.col("k")), history.category_bad_rate(split)
    )
    scored = counts.withColumn("k", F.explode(F.lit(list(strengths)))).select(
        "k", actual_label(), score.alias("score")
    )
    placeholder_rows = local_table(
        facts.sparkSession, [(strength,) for strength in strengths], "k int"
    )
    metrics = ranking_metrics(
        scored.unionByName(placeholder_rows, allowMissingColumns=True), ["k"]
    )
    return metrics.withColumn("n_orders", F.lit(split.n_test).cast("bigint")).drop(
        "n_bad"
    )
