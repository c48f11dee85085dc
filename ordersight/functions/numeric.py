"""Rates, percentages and summary statistics. Undefined metrics return null, never NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of the prior, as a pseudo-count of orders at the baseline rate.
SMOOTHING_STRENGTH = 20
# A correlation is reported only when the number of pairs exceeds this threshold.
CORRELATION_PAIR_THRESHOLD = 10


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return F.try_divide(100.0 * numerator, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of counts as a percentage to one decimal. Scaling before dividing keeps rounding ties exact."""
    return F.rint(F.try_divide(1000.0 * numerator, denominator)) / 10


def smoothed_rate(
    events: Column,
    trials: Column,
    baseline: Column,
    strength: float = SMOOTHING_STRENGTH,
) -> Column:
    """Shrink a rate toward ``baseline``, with stronger shrinkage for fewer trials."""
    return F.try_divide(events + strength * baseline, trials + strength)


def total(value: Column | str) -> Column:
    """Aggregate: sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def rate(flag: str) -> Column:
    """Aggregate: fraction of a boolean column's non-null values that are true."""
    return F.avg(F.col(flag).cast("double"))


def correlation(
    x: Column, y: Column, pair_threshold: int = CORRELATION_PAIR_THRESHOLD
) -> Column:
    """Aggregate: Pearson correlation over complete pairs; null for few pairs or a constant side."""
    is_complete = x.isNotNull() & y.isNotNull()
    x = F.when(is_complete, x.cast("double"))
    y = F.when(is_complete, y.cast("double"))
    is_defined = (
        (F.count_if(is_complete) > pair_threshold)
        & (F.min(x) < F.max(x))
        & (F.min(y) < F.max(y))
    )
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def weighted_std(value: Column, weight: Column) -> Column:
    """Aggregate: weighted population standard deviation of non-null rates, computed in one pass."""
    mean = F.try_divide(F.sum(weight * value), F.sum(weight))
    mean_square = F.try_divide(F.sum(weight * value * value), F.sum(weight))
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sqrt(F.abs(mean_square - mean * mean))
    )
