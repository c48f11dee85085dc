"""Queries that compute and evaluate risk scores for the latest orders."""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.times import year_month
from ordersight.jobs.features import FeatureSet, build_features
from ordersight.models import baselines
from ordersight.operators.facts import PURCHASED
from ordersight.operators.history import RESOLVED_FACTS
from ordersight.operators.splits import fit_time_split, is_held_out
from ordersight.plans.inputs import stored_facts
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.storage import materialize, create_scratch_folder


def _build_feature_set(spark: SparkSession, data_dir: str) -> FeatureSet:
    return build_features(Marketplace(spark, data_dir))


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test orders with two baselines: the training bad-review rate and the seller's smoothed rate."""
    orders = stored_facts(spark, data_dir, *baselines.SELLER_SCORE_FACTS)
    return baselines.baseline_scores(orders, fit_time_split(orders)).drop(PURCHASED)


def smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the smoothed product rate ranks test orders across several smoothing strengths."""
    orders = stored_facts(spark, data_dir, *baselines.PRODUCT_SCORE_FACTS)
    return baselines.smoothing_sweep(orders, fit_time_split(orders))


def lookahead_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the look-ahead bias in the seller score from counting outcomes before they were known."""
    orders = stored_facts(spark, data_dir, *RESOLVED_FACTS)
    return baselines.lookahead_effect(orders, fit_time_split(orders))
