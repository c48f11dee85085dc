"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import csv
import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def read_csv_folder(folder: Path) -> list[dict[str, str]]:
    """Read the records of a CSV output folder in file order, without Spark."""
    records = []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = sorted(map(tuple, df.collect()), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if not all(_values_match(*values) for values in zip(*pair, strict=True))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as (actual, expected) {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` matches the schema and rows of a DuckDB query, and return the row count."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, spark_types))
        expected = result.fetchall()
    assert_rows(df, expected)
    return len(expected)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop join, unpartitioned window or row-at-a-time Python UDF."""
    plan = physical_plan(df)
    assert not re.search(
        r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    ), plan
