"""Ingest the marketplace's CSV exports into a data folder of typed tables."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators.quality import column_profile
from ordersight.session import run_concurrently
from ordersight.sources.csv_files import read_export, write_export
from ordersight.sources.marketplace import Marketplace, MissingInputError, table_path
from ordersight.sources.schemas import CORE_TABLES
from ordersight.sources.storage import exists, scratch_scope, write_table

# Maps each table to its file name in the export folder, or to an ordered list of part file names.
FileNames = Mapping[str, str | Sequence[str]]


def export_tables(market: Marketplace, export_folder: str) -> None:
    """Write the nine core tables as ``<table>.csv``."""
    market.require(*CORE_TABLES)
    writes = {
        table: partial(write_export, market[table], f"{export_folder}/{table}.csv")
        for table in CORE_TABLES
    }
    run_concurrently(market.spark, writes)


def load_exports(
    spark: SparkSession,
    export_folder: str,
    data_folder: str,
    file_names: FileNames,
    single_line: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Load the tables in ``file_names`` into ``data_folder``, overwriting existing ones, and return the written tables.

    Nothing is written there until all files are found and have the required columns. ``single_line`` lists the tables
    with no multiline fields, which are loaded in one pass instead of two.
    """
    paths = {
        table: [
            f"{export_folder}/{name}"
            for name in ([names] if isinstance(names, str) else names)
        ]
        for table, names in file_names.items()
    }
    if missing_paths := [
        path
        for part_paths in paths.values()
        for path in part_paths
        if not exists(spark, path)
    ]:
        raise MissingInputError(f"Missing input: {', '.join(missing_paths)}")
    reads = {
        name: partial(
            read_export, spark, paths[name], name, single_line=name in single_line
        )
        for name in paths
    }
    with scratch_scope(spark):
        typed_dfs = run_concurrently(spark, reads)
        writes = {
            table: partial(write_table, df, table_path(data_folder, table))
            for table, df in typed_dfs.items()
        }
        return run_concurrently(spark, writes)


def ingest_exports(
    spark: SparkSession,
    export_folder: str,
    data_folder: str,
    file_names: FileNames | None = None,
    single_line: Collection[str] = (),
    tables: Sequence[str] = CORE_TABLES,
) -> DataFrame:
    """Run :func:`load_exports` and profile the loaded tables. File names default to ``<table>.csv``."""
    names = {table: (file_names or {}).get(table, f"{table}.csv") for table in tables}
    return column_profile(
        load_exports(spark, export_folder, data_folder, names, single_line)
    )
