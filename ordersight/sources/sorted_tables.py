"""Parquet tables laid out so that the cost of a key lookup is proportional to the matching rows.

These are Spark bucketed tables, sorted within each bucket and written with small row groups and pages. Small key sets
are pushed down to the scan: Spark prunes buckets, and Parquet statistics skip non-matching row groups and pages.
Large key sets are repartitioned to match the buckets and joined, so the stored table is never shuffled.

Rows are sorted by the key's *address*: its bucket ID followed by a hash of the key. If they were sorted by the key
itself, every bucket would have a page whose min/max range spans a given key, and a lookup would read one page per
key per bucket.
"""

import math
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.sources.schemas import ddl
from ordersight.sources.storage import (
    read_commit_metadata,
    is_committed,
    mark_committed,
    estimate_size_bytes,
    qualified,
    scratch_scope,
)

BUCKETS_SETTING = "spark.ordersight.stateBuckets"
# Number of rows read by a single-key lookup.
ROWS_PER_PAGE = 128

_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": ROWS_PER_PAGE,
    "parquet.block.size": 1 << 23,
}
_FEWEST_ROWS_PER_BUCKET = 20_000
_MOST_ROWS_PER_BUCKET = 4_000_000
_MAX_BUCKETS = 100_000
_ADDRESS, _OFFSET_BITS = "_address", 40
# Parquet checks each value of an IN list up to this length. For longer lists it uses only the min and max.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_LISTS, _MAX_LIST_LENGTH = 32, 256
# Beyond the first _FREE_KEYS, each key adds as much planning time as scanning _BYTES_PER_KEY bytes.
_FREE_KEYS, _BYTES_PER_KEY = 128, 1 << 16
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 19


class KeyFilter:
    """Filters tables by the keys in a string or integer column of a materialized DataFrame.

    Keys are collected to the driver only if the DataFrame is small enough for Parquet predicate pushdown (at most
    8,192 rows). The matching rows are the same either way, and null keys never match.
    """

    def __init__(self, rows: DataFrame, column: str):
        self.column = column
        self._keys = rows.select(column)
        self._list_length = min(
            max(int(rows.sparkSession.conf.get(_IN_FILTER_THRESHOLD_SETTING)), 1),
            _MAX_LIST_LENGTH,
        )

    @property
    def are_few(self) -> bool:
        """Whether the key set is small enough for predicate pushdown."""
        return self._hashes is not None

    def are_few_for(self, table: DataFrame) -> bool:
        """Return whether pushing down the keys is cheaper than a full scan of a stored table."""
        return self.are_few and (
            len(self._hashes) - _FREE_KEYS
        ) * _BYTES_PER_KEY <= estimate_size_bytes(table)

    def distinct(self) -> DataFrame:
        """Return the distinct keys as a DataFrame."""
        return self._keys.distinct()

    def sieve(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` with a broadcast Bloom filter to avoid shuffling them. May return false positives."""
        key_hash = f"xxhash64(string(`{self.column}`))"
        word_index = f"pmod(shiftright({key_hash}, 6), {_BLOOM_FILTER_WORDS})"
        bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
        bloom_df = self._keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        )
        return rows.join(
            F.broadcast(bloom_df),
            F.expr(f"{word_index} = _word AND ({bit_mask} & _bits) <> 0"),
            "left_semi",
        )

    def condition(self) -> str:
        """Return a SQL predicate matching the keys. Requires :attr:`are_few`."""
        return self._among(self.column, self._hashes, self._list_length)

    def address_condition(self, n_buckets: int) -> str:
        """Return the SQL predicate for a sorted table. Keys prune buckets, and addresses prune row groups and pages."""
        addresses = {
            (key_hash % n_buckets << _OFFSET_BITS) + offset
            for key_hash, offset in self._hashes.values()
        }
        key_predicate = self._among(self.column, self._hashes, len(self._hashes) + 1)
        return f"({key_predicate}) AND ({self._among(_ADDRESS, addresses, self._list_length)})"

    @cached_property
    def _hashes(self) -> dict[str | int, tuple[int, int]] | None:
        max_keys = _MAX_LISTS * self._list_length
        collected = (
            self._keys.limit(max_keys + 1)
            .select(self.column, F.hash(self.column), _hash_offset(self.column))
            .toArrow()
        )
        if len(collected) > max_keys:
            return None
        return {
            key: hashes
            for key, *hashes in zip(*collected.to_pydict().values(), strict=True)
            if key is not None
        }

    @staticmethod
    def _among(column: str, values: Collection[str | int], list_length: int) -> str:
        in_lists = batched(map(_sql_literal, sorted(values)), list_length)
        return (
            " OR ".join(
                f"`{column}` IN ({', '.join(literals)})" for literals in in_lists
            )
            or "false"
        )


class SortedTable:
    """A table written by :meth:`write`. Its files are listed once, and its bucketing is visible to the optimizer."""

    def __init__(self, spark: SparkSession, path: str):
        metadata = read_commit_metadata(spark, path)
        self.key = metadata["key"]
        self.n_buckets = metadata["n_buckets"]
        schema = metadata["schema"]
        if self.n_buckets == 1:
            self._stored = spark.read.schema(schema).parquet(path)
        else:
            with _temporary_table_name(spark) as name:
                bucket_clause = (
                    f"CLUSTERED BY (`{self.key}`) INTO {self.n_buckets} BUCKETS"
                )
                create_sql = f"CREATE TABLE {name} ({schema}) USING parquet {bucket_clause} LOCATION :path"
                spark.sql(create_sql, {"path": qualified(spark, path)})
                self._stored = spark.table(name)
        self.rows = self._stored.drop(_ADDRESS)

    @staticmethod
    def write(
        rows: DataFrame,
        path: str,
        key: str,
        n_buckets: int,
        *,
        dealt: bool = False,
        **metadata,
    ) -> None:
        """Write and commit a table, overwriting any incomplete write. One bucket gives a plain sorted table.

        Set ``dealt`` to skip the shuffle when ``rows`` is already partitioned by the key into ``n_buckets`` partitions.
        """
        spark = rows.sparkSession
        bucket_id = F.pmod(F.hash(key), F.lit(n_buckets)).cast("bigint")
        output_df = rows.withColumn(
            _ADDRESS, F.shiftleft(bucket_id, _OFFSET_BITS) + _hash_offset(key)
        )
        if n_buckets == 1:
            sorted_df = output_df.hint("rebalance").sortWithinPartitions(_ADDRESS)
            sorted_df.write.options(**_PARQUET_OPTIONS).parquet(path, "overwrite")
        else:
            # Each bucket is written by one task as one file. Small buckets are coalesced into a shared task.
            if not dealt:
                output_df = (
                    output_df.withColumn("_bucket", bucket_id)
                    .hint("rebalance", "_bucket")
                    .drop("_bucket")
                )
            with _temporary_table_name(spark) as name:
                writer = output_df.write.bucketBy(n_buckets, key).sortBy(_ADDRESS)
                writer.saveAsTable(
                    name,
                    "parquet",
                    "overwrite",
                    path=qualified(spark, path),
                    **_PARQUET_OPTIONS,
                )
        mark_committed(
            spark,
            path,
            {
                "key": key,
                "n_buckets": n_buckets,
                "schema": ddl(dict(output_df.dtypes)),
                **metadata,
            },
        )

    def read(self, keys: KeyFilter) -> DataFrame:
        """Read the rows matching ``keys``."""
        if keys.are_few_for(self.rows):
            return self.around(keys)
        # Repartition the keys to match the buckets, or Spark would shuffle the table to match distinct()'s output.
        return self.rows.join(
            keys.distinct().repartition(self.n_buckets, self.key), self.key, "left_semi"
        )

    def around(self, keys: KeyFilter) -> DataFrame:
        """Read a superset of the matching rows, for callers that join a materialized DataFrame on the key anyway."""
        if not keys.are_few_for(self.rows):
            return self.rows
        return self._stored.where(keys.address_condition(self.n_buckets)).drop(_ADDRESS)


def bucket_count(
    reference_df: DataFrame, max_rows_per_bucket: int = _MOST_ROWS_PER_BUCKET
) -> int:
    """Return the configured bucket count, or derive one from the row count of the materialized ``reference_df``."""
    spark = reference_df.sparkSession
    if configured := spark.conf.get(BUCKETS_SETTING, None):
        return int(configured)
    n_rows = reference_df.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _FEWEST_ROWS_PER_BUCKET
    )
    return min(
        max(math.ceil(n_rows / max_rows_per_bucket), parallelism, 2), _MAX_BUCKETS
    )


def get_or_create_sorted_table(
    path: str, key: str, reference_df: DataFrame, build: Callable[[], DataFrame]
) -> SortedTable:
    """Return the table at ``path``, building it on first use with a bucket count sized for ``reference_df``."""
    spark = reference_df.sparkSession
    if not is_committed(spark, path):
        with scratch_scope(spark):
            SortedTable.write(build(), path, key, bucket_count(reference_df))
    return SortedTable(spark, path)


def write_buckets(rows: DataFrame, path: str, key: str, n_buckets: int) -> DataFrame:
    """Write rows already partitioned by ``key`` as a bucketed table, and return it for shuffle-free joins on the key."""
    spark = rows.sparkSession
    with _temporary_table_name(spark) as name:
        rows.write.bucketBy(n_buckets, key).saveAsTable(
            name, "parquet", "overwrite", path=qualified(spark, path)
        )
        return spark.table(name)


def _hash_offset(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _OFFSET_BITS)


def _sql_literal(value: str | int) -> str:
    """Format a value as a SQL literal. Hex encoding avoids session-dependent escaping and variable substitution."""
    if isinstance(value, int):
        return f"{value}L"
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w /-]*", value, re.ASCII)
        else f"string(X'{value.encode().hex()}')"
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark only supports bucketing through a catalog. The table is external, so its files and DataFrames stay valid.
    """
    name = f"spark_catalog.default.ordersight_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
