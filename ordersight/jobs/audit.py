"""Check the referential integrity of the source tables and write out orphan rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.joins import lookup, plan_salting
from ordersight.operators.links import (
    FOREIGN_KEYS,
    ForeignKey,
    count_foreign_keys,
    link_report,
)
from ordersight.session import run_concurrently
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.schemas import CORE_TABLES, SCHEMAS
from ordersight.sources.storage import materialize, scratch_scope, write_table


def audit_foreign_keys(market: Marketplace, folder: str) -> DataFrame:
    """Write and return the ``link_report``. Orphans do not fail the job, and the source tables are not modified.

    The orphans of each foreign key are written to ``orphans/<table>.<column>``, overwriting any previous run. Each
    output row has the fields that identify the foreign key, and the full source ``row`` as a struct.
    """
    market.require(*CORE_TABLES)

    def write_orphans(fk: ForeignKey) -> None:
        write_table(
            _find_orphans(market, fk, key_counts),
            f"{folder}/orphans/{fk.child_table}.{fk.child_column}",
        )

    with scratch_scope(market.spark):
        key_counts = materialize(count_foreign_keys(market))
        run_concurrently(
            market.spark, {fk: partial(write_orphans, fk) for fk in FOREIGN_KEYS}
        )
        return write_table(link_report(key_counts), f"{folder}/link_report")


def _find_orphans(
    market: Marketplace, fk: ForeignKey, key_counts: DataFrame
) -> DataFrame:
    table, column, _ = fk
    fk_counts = key_counts.where(
        (F.col("child_table") == table) & (F.col("child_column") == column)
    )
    orphan_keys = fk_counts.select(
        F.col("orphan_key").try_cast(SCHEMAS[table][column]).alias("key")
    )
    child_rows = (
        market[table]
        .select(column, F.struct("*"), F.hash(*SCHEMAS[table]))
        .toDF("key", "row", "lot")
    )
    orphans = lookup(
        child_rows,
        orphan_keys,
        "key",
        "left_semi",
        plan_salting(child_rows, "key", "lot", orphan_keys),
    )
    return orphans.select(
        *[F.lit(name).alias(field) for field, name in fk._asdict().items()], "row"
    )
