"""Measure the monthly drift of each model feature from its training distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.numeric import nan_to_null, total
from ordersight.functions.times import year_month
from ordersight.operators.facts import PURCHASED
from ordersight.operators.features import FEATURES
from ordersight.operators.ordering import running_totals
from ordersight.sources.storage import materialize

# Month and season are excluded because they differ from training by definition.
MONITORED_FEATURES = tuple(
    name for name in FEATURES if name not in ("purchase_month", "purchase_season")
)

_TRAIN = "train"


def feature_drift(
    df: DataFrame, features: Sequence[str] = MONITORED_FEATURES, decimals: int = 6
) -> DataFrame:
    """Compare each test month in a feature table with the full training set, returning one row per month and feature.

    ``drift`` is an exact distance from 0 to 1 over non-null values: the Kolmogorov-Smirnov statistic for numeric
    features, whose values are rounded to ``decimals``, and the total variation distance for string features. It is
    null if either side has no non-null values. NaN is treated as null. The input is scanned once and aggregated into
    counts per distinct value.
    """
    dtypes, structs = dict(df.dtypes), []
    for name in features:
        is_text = dtypes[name] == "string"
        number = (
            F.lit(None)
            if is_text
            else F.round(nan_to_null(F.col(name).cast("double")), decimals)
        )
        text = F.col(name) if is_text else F.lit(None)
        structs.append(
            F.struct(F.lit(name), number, text).cast(
                "struct<feature: string, number: double, text: string>"
            )
        )
    period = (
        F.when(F.col("split") == _TRAIN, _TRAIN)
        .otherwise(year_month(F.col(PURCHASED)))
        .alias("period")
    )
    unpivoted = df.select(period, F.inline(F.array(*structs)))
    counts = materialize(
        unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n"))
    )

    n_non_null = total(F.when(F.isnotnull("number") | F.isnotnull("text"), F.col("n")))
    sizes = counts.groupBy("period", "feature").agg(
        F.sum("n").alias("n_orders"), n_non_null.alias("n_known")
    )
    train_sizes = (
        sizes.where(F.col("period") == _TRAIN)
        .drop("period")
        .toDF("feature", "train_orders", "train_known")
    )
    sizes = materialize(
        sizes.where(F.col("period") != _TRAIN).join(train_sizes, "feature", "left")
    )

    distances = _ks_statistics(counts.where("number IS NOT NULL"), sizes).union(
        _total_variation_distances(counts, sizes)
    )
    return sizes.join(distances, ["period", "feature"], "left").selectExpr(
        "period AS test_month",
        "feature",
        "n_orders",
        "(n_orders - n_known) / n_orders AS null_share",
        "(train_orders - train_known) / train_orders AS train_null_share",
        "if(train_known > 0, drift, NULL) AS drift",
    )


def _ks_statistics(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic for each month and numeric feature.

    Two empirical CDFs differ most at or just below a step of either one, so checking the month's steps is enough.
    Each monthly value is evaluated once before and once after the training count for that value. A single running
    total serves all months, so the training values are not replicated per month.
    """
    is_train = F.col("period") == _TRAIN
    eval_points = counts.withColumn(
        "side", F.explode(F.when(is_train, F.lit([1])).otherwise(F.lit([0, 2])))
    )
    terms = {
        "train": F.when(is_train, F.col("n")),
        "test": F.when(F.col("side") == 0, F.col("n")),
    }
    scopes = {"all": ["feature"], "own": ["feature", "period"]}
    cumulative = running_totals(
        eval_points, ["feature", "number", "side", "period"], terms, scopes, stored=True
    )
    cdf_gap = F.abs(
        F.try_divide("own_test", "n_known") - F.try_divide("all_train", "train_known")
    )
    return (
        cumulative.join(sizes, ["period", "feature"])
        .groupBy("period", "feature")
        .agg(F.max(cdf_gap).alias("drift"))
    )


def _total_variation_distances(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute the total variation distance for each month and string feature.

    Both distributions sum to 1, so the positive differences over the month's values add up to half the L1 distance.
    """
    train_counts = counts.where(F.col("period") == _TRAIN).selectExpr(
        "feature", "text", "n AS train_n"
    )
    joined = counts.where("text IS NOT NULL").join(
        train_counts, ["feature", "text"], "left"
    )
    excess = F.greatest(
        F.try_divide("n", "n_known")
        - F.try_divide(F.zeroifnull("train_n"), "train_known"),
        F.lit(0.0),
    )
    return (
        joined.join(sizes, ["period", "feature"])
        .groupBy("period", "feature")
        .agg(F.sum(excess).alias("drift"))
    )
