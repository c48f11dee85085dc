"""Running totals and ranks that never process a whole table, or a whole key, in one task.

A plain window sorts each key in a single task, or the whole table if there is no key. This module instead
range-partitions the rows by sort order into *slices* of roughly equal size. Each key's totals from earlier slices
are pre-aggregated and added to the slice as one offset row, so windows only need to span a single slice. Slice
boundaries are independent of the grouping keys, so even a seller with a third of all orders is distributed across
tasks, and one shuffle of the rows serves any number of groupings.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.sources.storage import materialize

ROWS_PER_SLICE_SETTING = "spark.ordersight.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 1_000_000
# Limits the number of boundaries embedded in a query plan, and the rows per key in a window over slices.
MAX_SLICES = 65_536
SLICE = "_slice"

_SMALLEST_USEFUL_SLICE = 10_000
# Memory budget in fields, shared by all sorts of one slice: about 250 MB.
_MAX_SORTED_FIELDS = 14_000_000
_SAMPLES_PER_SLICE = 20
_MIN_SAMPLE, _MAX_SAMPLE = 5_000, 1_000_000
_SORT_KEY = "_sort_key"
_OFFSET_SCOPE = "_opens_scope"


def asc_nulls_last(column: str) -> list[Column]:
    """Return sort keys for ascending order with nulls last."""
    return [F.isnull(column), F.col(column)]


def desc_nulls_last(column: Column | str) -> list[Column]:
    """Return sort keys for descending numeric order with nulls last."""
    return [F.isnull(column), F.negative(column)]


def slice_count(spark: SparkSession, n_rows: int, sorted_fields: int = 1) -> int:
    """Return a slice count that keeps slices small and divides evenly among the cores there is work for.

    ``sorted_fields`` is the row width times the number of sorts that hold the row. Larger values give smaller slices.
    """
    rows_per_slice = int(
        spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )
    rows_per_slice = min(rows_per_slice, math.ceil(_MAX_SORTED_FIELDS / sorted_fields))
    parallelism = max(
        min(spark.sparkContext.defaultParallelism, n_rows // _SMALLEST_USEFUL_SLICE), 2
    )
    task_waves = math.ceil(n_rows / (rows_per_slice * parallelism))
    return min(max(task_waves, 1) * parallelism, MAX_SLICES)


def with_slices(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    n_rows: int,
    n_slices: int,
    only: Column | None = None,
) -> DataFrame:
    """Add ``SLICE``, an id below ``n_slices`` that is non-decreasing in ascending ``order_by`` order.

    Boundaries come from a bounded sample and are embedded in the plan as literals, so a retried task assigns the
    same ids. The sample affects only slice balance, never a result. If ``only`` is given, just the ``n_rows``
    matching rows are sliced, and all other rows share one negative id.
    """
    only = F.lit(True) if only is None else only
    sort_cols = [
        (F.col(column) if isinstance(column, str) else column) for column in order_by
    ]
    sort_key = (
        sort_cols[0]
        if len(sort_cols) == 1
        else F.struct(*[column.alias(f"k{i}") for i, column in enumerate(sort_cols)])
    )
    keyed_df = rows.withColumns(
        {_SORT_KEY: sort_key, SLICE: F.when(only, 0).otherwise(-1)}
    )
    boundaries = _sample_slice_boundaries(
        keyed_df.where(only).select(_SORT_KEY), n_rows, n_slices
    )
    key_type = dict(keyed_df.dtypes)[_SORT_KEY]
    # All fields of the parsed boundaries are nullable. Cast the key to match once to avoid a cast in every comparison.
    keyed_df = keyed_df.withColumn(_SORT_KEY, F.col(_SORT_KEY).cast(key_type))

    # Binary search with one projection per step, because a higher-order function would not use codegen.
    for power in reversed(range((n_slices - 1).bit_length())):
        pivots = F.from_json(
            F.lit(f"[{','.join(boundaries[2**power - 1 :: 2 ** (power + 1)])}]"),
            f"array<{key_type}>",
        )
        in_upper_half = (F.get(pivots, SLICE) <= F.col(_SORT_KEY)).eqNullSafe(True)
        keyed_df = keyed_df.withColumn(
            SLICE, 2 * F.col(SLICE) + in_upper_half.cast("int")
        )
    return keyed_df.drop(_SORT_KEY)


def _sample_slice_boundaries(keys: DataFrame, n_rows: int, n_slices: int) -> list[str]:
    """Return evenly spaced sort keys from a sample as JSON strings, in ascending order."""
    sample_size = min(max(n_slices * _SAMPLES_PER_SLICE, _MIN_SAMPLE), _MAX_SAMPLE)
    sample = keys.sample(fraction=min(1.0, sample_size / max(n_rows, 1)), seed=0)
    boundary_expr = f"array(get(keys, int(i * size(keys) div {n_slices})))"
    json_expr = f"to_json({boundary_expr}, map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
    sorted_sample = sample.agg(F.sort_array(F.collect_list(_SORT_KEY)).alias("keys"))
    boundaries = sorted_sample.selectExpr(
        f"transform(sequence(1L, {n_slices - 1}), i -> {json_expr})"
    ).first()[0]
    return [json_array[1:-1] for json_array in boundaries]


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    terms: Mapping[str, Column],
    scopes: Mapping[str, Sequence[str]],
    *,
    settled: Column | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add ``<scope>_<term>``: the sum of a term over the preceding rows that share the scope's key columns.

    Args:
        order_by: ascending sort keys that uniquely identify each row within a group.
        terms: expressions to sum, by name. Nulls count as 0.
        scopes: distinct lists of key columns, by name. An empty list means the whole table. List
            low-cardinality scopes first for best performance.
        settled: marks rows that precede all other rows in their groups and only contribute to the totals.
            They are aggregated map-side and excluded from the result.
        stored: whether ``df`` is a plain scan, so it can be read several times without being materialized.
    """
    df = df if stored else materialize(df)
    is_output_row = F.lit(True) if settled is None else ~settled.eqNullSafe(True)
    n_rows = df.where(is_output_row).count()
    row_width = len(df.columns) + len(terms) * (len(scopes) + 1)
    n_slices = slice_count(df.sparkSession, n_rows, row_width * len(scopes))
    amount_cols = {term: f"_{term}_amount" for term in terms}
    rows = with_slices(df, order_by, n_rows, n_slices, only=is_output_row)
    rows = rows.withColumns({amount_cols[term]: value for term, value in terms.items()})

    offset_rows = _slice_offset_rows(
        rows, list(amount_cols.values()), list(scopes.values())
    )
    sliced_df = (
        rows.where(is_output_row)
        .unionByName(offset_rows, allowMissingColumns=True)
        .repartitionById(n_slices, SLICE)
    )
    is_data_row = F.isnull(_OFFSET_SCOPE)
    # Each scope re-sorts the slice and then drops its offset rows, so process the scopes with the most of them first.
    for scope_index, (scope, keys) in reversed(list(enumerate(scopes.items()))):
        is_scope_offset = F.col(_OFFSET_SCOPE).eqNullSafe(scope_index)
        window = Window.partitionBy(
            *keys, SLICE, is_data_row | is_scope_offset
        ).orderBy(is_data_row, *order_by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        totals = {
            f"{scope}_{term}": F.sum(column).over(window)
            for term, column in amount_cols.items()
        }
        sliced_df = sliced_df.select(
            "*",
            *[
                F.coalesce(value, F.lit(0)).alias(name)
                for name, value in totals.items()
            ],
        )
        sliced_df = sliced_df.where(~is_scope_offset)
    return sliced_df.select(
        *df.columns, *[f"{scope}_{term}" for scope in scopes for term in terms]
    )


def _slice_offset_rows(
    rows: DataFrame, amount_cols: Sequence[str], scopes: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each group's totals over the preceding slices, for every slice in which the group recurs."""
    keys = list(dict.fromkeys(key for scope in scopes for key in scope))
    scope_index = F.coalesce(
        *[
            F.when(F.grouping_id() == _grouping_id(keys, scope), index)
            for index, scope in enumerate(scopes)
        ]
    )
    slice_totals = rows.groupingSets(
        [[SLICE, *scope] for scope in scopes], SLICE, *keys
    ).agg(
        scope_index.alias(_OFFSET_SCOPE),
        *[F.sum(column).alias(column) for column in amount_cols],
    )
    window = (
        Window.partitionBy(_OFFSET_SCOPE, *keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_rows = slice_totals.withColumns(
        {column: F.sum(column).over(window) for column in amount_cols}
    )
    return offset_rows.dropna(how="all", subset=list(amount_cols))


def _grouping_id(keys: Sequence[str], grouping_set: Sequence[str]) -> int:
    """Return the ``grouping_id()`` value for a grouping set, with one bit set for each key it omits."""
    return sum(
        1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping_set
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    by: Sequence[str] = (),
    *,
    stored: bool = False,
) -> DataFrame:
    """Add consecutive row numbers, starting at 1 within each ``by`` group, in ascending ``order_by`` order.

    The output is partitioned by slice, so without ``by`` the rows are written in rank order with no further sort.
    """
    counts_df = running_totals(
        df, order_by, {"rows": F.lit(1)}, {"_earlier": by}, stored=stored
    )
    return counts_df.select(*df.columns, (F.col("_earlier_rows") + 1).alias(name))
