"""DataFrame utilities that tolerate data skew from hot keys or heavily duplicated rows.

All utilities use only built-in Spark functions.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.sources.storage import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COPIES_PER_RUN = 4096

# Per-session stack of the config values saved by active contexts. The first entry is the session's original value.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in this context completes.

    Spark exposes this only as a session-wide setting. Until the last active context exits, actions in other threads
    also clean up their shuffle files, which at worst causes recomputation.
    """
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table, by default in the shared scratch folder, and read it back.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    with freeing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build`` and delete any intermediate tables it staged."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope(spark):
        return stage(build(), path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in ``[0, n_buckets)``. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a ``salt`` column that spreads each key's rows over as many buckets as there are shuffle partitions."""
    return rows.withColumn(
        "salt", hash_bucket(get_shuffle_partitions(rows), *spread_by)
    )


def collect_salts() -> Column:
    """Collect the distinct ``salts`` required by :func:`join_salted`. Their number is at most the partition count."""
    return F.collect_set("salt").alias("salts")


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows from :func:`with_salt` to a lookup table with one row per key, replicated only for its ``salts``."""
    return rows.join(
        lookup_df.withColumn("salt", F.explode("salts")).drop("salts"), [*keys, "salt"]
    ).drop("salt")


def with_group_totals(
    rows: DataFrame, key: str, *aggregates: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add aggregates for each non-null key, like a window function, without shuffling a whole key to one task."""
    rows = with_salt(rows, spread_by)
    return join_salted(rows, rows.groupBy(key).agg(collect_salts(), *aggregates), [key])


def row_key() -> Column:
    """Return a 128-bit hash of all document columns, which distinguishes rows with null or duplicate ids."""
    return F.unhex(F.md5(F.to_json(F.struct("*").withField("text", F.md5("text")))))


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add a ``copy`` column that numbers identical rows from 0, without shuffling them all to one task."""
    counts = df.groupBy(*df.columns).agg((F.count("*") - 1).alias("last_copy"))
    chunks = counts.withColumn(
        "first_copy",
        F.explode(F.sequence(F.lit(0), "last_copy", F.lit(_COPIES_PER_RUN))),
    )
    copy_indices = F.sequence(
        "first_copy", F.least(F.col("first_copy") + (_COPIES_PER_RUN - 1), "last_copy")
    )
    return chunks.repartition(*df.columns, "first_copy").select(
        *df.columns, F.explode(copy_indices).alias("copy")
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a higher-order function reuses it."""
    return F.transform(F.array(value), func)[0]
