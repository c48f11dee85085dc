"""Exact and approximate quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all values of a group in the memory of one task. The exact quantiles
here compact large groups first: values are counted by range, and every range that contains no target position
collapses to one weighted point. Each pass takes two scans with map-side aggregation and retains well under 1% of
the values per quantile; passes repeat until the remaining data is small enough to sort.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.operators.joins import is_broadcastable, lookup
from ordersight.operators.ordering import MAX_SLICES, SLICE, with_slices
from ordersight.sources.storage import materialize

VALUES_PER_TASK_SETTING = "spark.ordersight.quantileValuesPerTask"
DEFAULT_VALUES_PER_TASK = 100_000

_MIN_RANGES = 256


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``by``, ``measure`` and ``value``, dropping missing values."""
    numeric_df = df.select(
        *by, *[F.col(measure).cast("double") for measure in measures]
    )
    return numeric_df.unpivot(list(by), list(measures), "measure", "value").dropna(
        subset="value"
    )


def exact_quantiles(values: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the value count ``n`` and an array of exact ``quantiles`` for each group.

    A quantile is the value at sorted position ``p * (n - 1)``, linearly interpolated.

    Args:
        values: a non-null ``value`` column, an optional ``weight`` giving its frequency, and the grouping
            columns, as returned by :func:`unpivot_measures`. It is read several times, so derive it from a
            materialized table.
    """
    fractions = [
        Fraction(probability).limit_denominator(10_000) for probability in probabilities
    ]
    groups = [name for name in values.columns if name not in ("value", "weight")]
    values_per_task = int(
        values.sparkSession.conf.get(
            VALUES_PER_TASK_SETTING, str(DEFAULT_VALUES_PER_TASK)
        )
    )
    points = (
        values if "weight" in values.columns else values.withColumn("weight", F.lit(1))
    )

    n_points, max_group_size = _count_points(points, groups)
    while max_group_size > values_per_task:
        points = materialize(
            _compact_ranges(points, groups, fractions, n_points, values_per_task)
        )
        prev_n_points, (n_points, max_group_size) = n_points, _count_points(
            points, groups
        )
        if n_points == prev_n_points:
            break

    value_counts = points.groupBy(*groups, "value").agg(F.sum("weight").alias("weight"))
    positions_df = _with_positions(value_counts, groups, "value")
    return positions_df.groupBy(*groups, "n").agg(
        F.array(*map(_interpolate_quantile, fractions)).alias("quantiles")
    )


def exact_medians(values: DataFrame) -> DataFrame:
    """Return the value count ``n`` and exact ``median`` per group. Takes ``values`` as in :func:`exact_quantiles`."""
    return (
        exact_quantiles(values, [0.5])
        .withColumn("median", F.col("quantiles")[0])
        .drop("quantiles")
    )


def approximate_quantiles(
    values: DataFrame, probabilities: Sequence[float], accuracy: int = 5_000
) -> DataFrame:
    """Approximate :func:`exact_quantiles` for unweighted values in one pass, with rank error up to ``n / accuracy``."""
    sketch = F.percentile_approx("value", list(probabilities), accuracy)
    return values.groupBy(*values.drop("value").columns).agg(
        F.count("*").alias("n"), sketch.alias("quantiles")
    )


def _count_points(points: DataFrame, groups: Sequence[str]) -> tuple[int, int]:
    n_points, max_group_size = (
        points.groupBy(*groups).count().agg(F.sum("count"), F.max("count")).first()
    )
    return n_points or 0, max_group_size or 0


def _compact_ranges(
    points: DataFrame,
    groups: Sequence[str],
    fractions: Sequence[Fraction],
    n_points: int,
    values_per_task: int,
) -> DataFrame:
    """Collapse each value range that contains no target position into a single weighted point."""
    n_ranges = min(
        max(_MIN_RANGES, 4 * len(fractions) * n_points // values_per_task), MAX_SLICES
    )
    sliced_df = with_slices(points, ["value"], n_points, n_ranges)
    ranges = _with_positions(
        sliced_df.groupBy(*groups, SLICE).agg(F.sum("weight").alias("weight")),
        groups,
        SLICE,
    )
    contains_target = reduce(
        or_,
        [
            _covers_position(position)
            for fraction in fractions
            for position in _bounding_positions(fraction)
        ],
    )
    # Use a hash as the join key because grouping columns may be null. A collision only retains an extra range.
    range_key = F.xxhash64(*groups, SLICE).alias("range_key")
    target_ranges = materialize(
        ranges.where(contains_target)
        .select(range_key, F.lit(True).alias("is_kept"))
        .distinct()
    )
    if not is_broadcastable(target_ranges):
        # Pre-aggregate, as the join shuffles by range and would send all duplicates of a frequent value to one task.
        sliced_df = sliced_df.groupBy(*groups, SLICE, "value").agg(
            F.sum("weight").alias("weight")
        )
    return (
        lookup(sliced_df.select("*", range_key), target_ranges, "range_key")
        .groupBy(*groups, SLICE, F.when(F.col("is_kept"), F.col("value")))
        .agg(F.min("value").alias("value"), F.sum("weight").alias("weight"))
        .select(*groups, "value", "weight")
    )


def _with_positions(
    points: DataFrame, groups: Sequence[str], order_by: str
) -> DataFrame:
    """Add the group's total weight ``n`` and each point's exclusive ``end`` position in sort order."""
    window = Window.partitionBy(*groups).orderBy(order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return points.withColumns(
        {
            "end": F.sum("weight").over(cumulative_window),
            "n": F.sum("weight").over(group_window),
        }
    )


def _bounding_positions(fraction: Fraction) -> tuple[Column, Column]:
    """Return the floor and ceiling of ``fraction * (n - 1)``, using integer arithmetic to avoid rounding errors."""
    numerator_expr = f"(n - 1) * {fraction.numerator}"
    denominator = fraction.denominator
    return F.expr(f"{numerator_expr} div {denominator}"), F.expr(
        f"({numerator_expr} + {denominator - 1}) div {denominator}"
    )


def _covers_position(position: Column) -> Column:
    return position.between(F.expr("end - weight"), F.expr("end - 1"))


def _interpolate_quantile(fraction: Fraction) -> Column:
    low, high = (
        F.min(F.when(_covers_position(position), F.col("value")))
        for position in _bounding_positions(fraction)
    )
    interpolation_factor = (
        (F.col("n") - 1)
        * fraction.numerator
        % fraction.denominator
        / fraction.denominator
    )
    return F.when(low == high, low).otherwise(low + (high - low) * interpolation_factor)
