"""Foreign key checks for the source tables. Violations silently become dropped rows or nulls in the order facts."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.numeric import total
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.schemas import SCHEMAS
from ordersight.sources.storage import local_table


class ForeignKey(NamedTuple):
    """A column whose values should be among the keys of a parent table."""

    child_table: str
    child_column: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "market_orders"),
    ForeignKey("order_payments", "order_id", "market_orders"),
    ForeignKey("order_reviews", "order_id", "market_orders"),
    ForeignKey("market_orders", "customer_id", "customers"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "seller_id", "sellers"),
    ForeignKey("products", "product_category_name", "category_translation"),
    ForeignKey("customers", "customer_zip_code_prefix", "geolocation"),
    ForeignKey("sellers", "seller_zip_code_prefix", "geolocation"),
)


def count_foreign_keys(
    market: Marketplace, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return counts per foreign key: one row per ``orphan_key`` (as a string), and a null-key row for all other values.

    A parent and all its children are counted by key in one shuffle with map-side aggregation. There is no join, so
    hot keys and duplicate parent keys cause neither skew nor fan-out.
    """
    parents = dict.fromkeys(fk.parent_table for fk in foreign_keys)
    counts_per_parent = [
        _count_keys_for_parent(
            market, [fk for fk in foreign_keys if fk.parent_table == parent]
        )
        for parent in parents
    ]
    return reduce(DataFrame.union, counts_per_parent)


def link_report(
    key_counts: DataFrame, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Summarize each foreign key: child rows, nulls, orphans, unused parent keys and maximum rows per key."""
    foreign_keys_df = local_table(
        key_counts.sparkSession,
        foreign_keys,
        ", ".join(f"{field} string" for field in ForeignKey._fields),
    )
    return (
        key_counts.unionByName(foreign_keys_df, allowMissingColumns=True)
        .groupBy(*ForeignKey._fields)
        .agg(
            total("n_rows").alias("n_rows"),
            total("n_null").alias("n_null"),
            total(F.when(F.isnotnull("orphan_key"), F.col("n_rows"))).alias(
                "n_orphan_rows"
            ),
            F.count("orphan_key").alias("n_orphan_keys"),
            total("n_unused_keys").alias("n_unused_keys"),
            F.zeroifnull(F.max("max_rows_per_key")).alias("max_rows_per_key"),
        )
    )


def _count_keys_for_parent(
    market: Marketplace, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    parent = foreign_keys[0].parent_table
    key_sources = [
        (parent, next(iter(SCHEMAS[parent]))),
        *(fk[:2] for fk in foreign_keys),
    ]
    key_dfs = [
        market[table].select(column, F.lit(side))
        for side, (table, column) in enumerate(key_sources)
    ]
    parent_count, *child_counts = (
        F.count_if(F.col("side") == side) for side in range(len(key_sources))
    )
    count_structs = [
        F.struct(
            *[F.lit(name).alias(field) for field, name in fk._asdict().items()],
            n_rows.alias("n"),
        )
        for fk, n_rows in zip(foreign_keys, child_counts, strict=True)
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .toDF("key", "side")
        .groupBy("key")
        .agg(
            (parent_count > 0).alias("is_known"), F.array(*count_structs).alias("links")
        )
        .selectExpr("key", "is_known", "inline(links)")
        .groupBy(
            *ForeignKey._fields,
            F.expr("if(n > 0 AND NOT is_known, string(key), NULL) AS orphan_key"),
        )
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n) FILTER (WHERE key IS NULL) AS n_null"),
            F.expr("count_if(key IS NOT NULL AND is_known AND n = 0) AS n_unused_keys"),
            F.expr("max(n) FILTER (WHERE key IS NOT NULL) AS max_rows_per_key"),
        )
    )
