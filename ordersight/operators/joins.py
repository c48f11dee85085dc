"""Many-to-one joins that handle data skew from hot and null keys."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.sources.sorted_tables import KeyFilter
from ordersight.sources.storage import estimate_size_bytes

# Row limit per join partition, since a task holds the sorted rows of all sides of its joins at once.
MAX_JOINED_ROWS = 250_000

_MATCH, _LANE = "_lookup_key", "_lookup_lane"
# Each salt bucket of a hot key holds at most this share of an average partition, so that hashing balances the load.
_HOT_KEY_PARTITION_SHARE = 1 / 8
# The maximum number of values that Spark's frequent-items sketch can report.
_MAX_HOT_KEYS = 100_000
_SAMPLES_PER_PARTITION = 20


@dataclass(frozen=True)
class SaltingPlan:
    """Describes how :func:`lookup` salts null and hot keys across tasks, using a hash of the ``by`` column."""

    by: str
    keys_by_lanes: Mapping[int, Sequence]

    def n_lanes(self, key: str) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        hot_key_cases = [
            F.when(F.col(key).isin(list(keys)), n_salts)
            for n_salts, keys in self.keys_by_lanes.items()
        ]
        return F.coalesce(*hot_key_cases, F.lit(1))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table fits within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def join_partition_count(table: DataFrame) -> int | None:
    """Return the partition count for joining a materialized table, or None if the session has enough partitions.

    Spark coalesces small shuffle partitions, but does not split a join's partitions if all of them are too large.
    The row count is skipped when the table's size in bytes is already within the partitions' row capacity.
    """
    row_capacity = (
        MAX_JOINED_ROWS
        * table.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    if (
        estimate_size_bytes(table) <= row_capacity
        or (n_rows := table.count()) <= row_capacity
    ):
        return None
    return math.ceil(n_rows / MAX_JOINED_ROWS)


def repartition_by_key(rows: DataFrame, key: str, n_parts: int | None) -> DataFrame:
    """Repartition by ``key`` into ``n_parts`` partitions, or leave partitioning to Spark if no count is given."""
    return rows.repartition(n_parts, key) if n_parts else rows


def deduplicate_rows(table: DataFrame) -> DataFrame:
    """Deduplicate a materialized table in partitions of bounded size, however few shuffle partitions are configured.

    Heavily duplicated rows would skew a partition, so they are deduplicated map-side instead. They are detected by
    sampling, which yields at most about two per partition and affects only task balance, not the result.
    """
    if (n_partitions := join_partition_count(table)) is None:
        return table.distinct()
    row_hash = F.xxhash64(*table.columns)
    sample_counts = (
        table.sample(fraction=_SAMPLES_PER_PARTITION / MAX_JOINED_ROWS, seed=0)
        .groupBy(row_hash)
        .count()
    )
    is_hot = row_hash.isin(
        [
            row[0]
            for row in sample_counts.where(
                F.col("count") >= _SAMPLES_PER_PARTITION / 2
            ).collect()
        ]
    )
    non_hot_rows = table.where(~is_hot).repartition(n_partitions, *table.columns)
    return non_hot_rows.distinct().union(table.where(is_hot).distinct())


def plan_salting(
    source: DataFrame, key: str, by: str, dimension: DataFrame
) -> SaltingPlan | None:
    """Plan salting for the hot values of ``source[key]`` in one fixed-memory pass. The plan affects only task balance.

    Returns None without scanning ``source`` if the materialized ``dimension`` is small enough to broadcast.
    """
    if is_broadcastable(dimension):
        return None
    sql_conf = source.sparkSession._jsparkSession.sessionState().conf()
    total_salts = math.ceil(
        sql_conf.defaultNumShufflePartitions() / _HOT_KEY_PARTITION_SHARE
    )
    n_keys = min(total_salts, _MAX_HOT_KEYS)
    top_keys, n_rows = source.selectExpr(
        f"approx_top_k({key}, {n_keys}, {8 * n_keys})", "count(*)"
    ).first()
    keys_by_salt_count = defaultdict(list)
    for value, count in top_keys:
        if (
            value is not None
            and (n_salts := math.ceil(total_salts * count / n_rows)) > 1
        ):
            keys_by_salt_count[1 << (n_salts - 1).bit_length()].append(value)
    return SaltingPlan(by, keys_by_salt_count)


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    spread: SaltingPlan | None = None,
) -> DataFrame:
    """Join ``rows`` to ``dimension``, which must have one row per ``key``. Null keys never match.

    Dimensions grow with the marketplace, so there is no broadcast hint: Spark broadcasts a dimension if its measured
    size allows, and otherwise shuffles both sides. Given a salting plan in ``spread``, each hot key's dimension row
    is replicated per salt bucket and null keys are distributed across partitions, regardless of session settings.

    Spark splits any other skewed partition only if both sides come directly from a shuffle and the next step does
    not rely on the join's partitioning, which is not the case next to an aggregation on the same key. Joining on
    computed copies of the key ensures both conditions hold.
    """
    join_key = F.when(F.isnotnull(key), F.col(key))
    keyed_dimension = dimension.withColumn(_MATCH, join_key)
    join_condition = join_key == F.col(_MATCH)
    if spread is not None:
        keyed_dimension = keyed_dimension.withColumn(
            _LANE, F.explode(F.sequence(F.lit(0), spread.n_lanes(key) - 1))
        )
        salt_hash = F.xxhash64(spread.by)
        join_condition &= F.when(F.isnull(key), salt_hash).otherwise(
            F.pmod(salt_hash, spread.n_lanes(key))
        ) == F.col(_LANE)
    return rows.join(keyed_dimension.drop(key), join_condition, how).drop(_MATCH, _LANE)


def filter_by_keys(rows: DataFrame, keys: KeyFilter) -> DataFrame:
    """Filter possibly skewed rows to those matching ``keys``.

    Small key sets are pushed down to the scan. Larger ones use a semi join, with a pre-filter if they are too large
    to broadcast.
    """
    if keys.are_few_for(rows):
        return rows.where(keys.condition())
    if not is_broadcastable(keys.distinct()):
        rows = keys.sieve(rows)
    return lookup(rows, keys.distinct(), keys.column, "left_semi")
