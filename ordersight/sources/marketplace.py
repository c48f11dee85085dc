"""Load and validate the source tables of a marketplace."""

import hashlib
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.session import run_concurrently
from ordersight.sources.schemas import (
    SCHEMAS,
    STRING_TIMESTAMP_COLUMNS,
    missing_columns,
)
from ordersight.sources.storage import exists


class MissingInputError(LookupError):
    """Raised when required tables or columns are missing. The message lists all of them."""


def table_path(folder: str, name: str) -> str:
    """Return the path of a source table within a data folder."""
    return f"{folder}/{name}.parquet"


class Marketplace:
    """Source tables by name, read from ``<folder>/<name>.parquet`` or from a DataFrame passed under that name.

    Pass DataFrames to use tables from a catalog, JDBC or any other source. Extra columns are allowed.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self.folder = folder
        self._frames = tables
        self._checked: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.require(name)._checked[name]

    def __contains__(self, name: str) -> bool:
        if name in self._frames:
            return True
        return self.folder is not None and exists(
            self.spark, table_path(self.folder, name)
        )

    def with_tables(self, **tables: DataFrame) -> "Marketplace":
        """Return a copy of this marketplace with the given tables replaced."""
        return Marketplace(
            self.spark, self.folder, **{**self._frames, **self._checked, **tables}
        )

    def require(self, *names: str) -> "Marketplace":
        """Load tables and validate their columns, or raise :class:`MissingInputError`. No rows are read."""
        loaders = {
            name: partial(self._open, name)
            for name in names
            if name not in self._checked
        }
        tables = run_concurrently(self.spark, loaders)
        missing = []
        for name, df in tables.items():
            missing += [name] if df is None else missing_columns(name, df.columns)
        if missing:
            raise MissingInputError(f"Missing input: {', '.join(missing)}")
        self._checked.update(
            {name: _cast_to_declared_types(name, df) for name, df in tables.items()}
        )
        return self

    def stamp(self, *names: str) -> str:
        """Return a fingerprint of the tables' files. It changes on every call if a table is not file-backed.

        A table loaded before a file was added lacks that file's rows, so its fingerprint differs from a later load's.
        """
        components = [sorted(self[name].inputFiles()) or uuid.uuid4() for name in names]
        if paths := [
            table_path(self.folder, name) for name in names if name not in self._frames
        ]:
            files_df = self.spark.read.load(
                paths, "binaryFile", recursiveFileLookup=True
            )
            components.append(
                files_df.agg(
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
                ).first()[0]
            )
        return hashlib.sha256(repr(components).encode()).hexdigest()[:16]

    def _open(self, name: str) -> DataFrame | None:
        if name in self._frames:
            return self._frames[name]
        return (
            self.spark.read.parquet(table_path(self.folder, name))
            if name in self
            else None
        )


def _cast_to_declared_types(table: str, df: DataFrame) -> DataFrame:
    schema = SCHEMAS[table]
    casts = {
        name: F.col(name).cast(schema[name])
        for name, dtype in df.dtypes
        if schema.get(name, dtype) != dtype
        and not (name in STRING_TIMESTAMP_COLUMNS and dtype == "string")
    }
    return df.withColumns(casts) if casts else df
