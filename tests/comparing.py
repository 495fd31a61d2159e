"""Helpers for comparing Spark results with DuckDB query results and plain Python values."""

import math
import re
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from courtledger.expected import expand_fragments

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query(data_dir: str, statement: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(expand_fragments(statement)).fetchall()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_scalable(df: DataFrame) -> None:
    """Assert that the physical plan has no cross joins, forced broadcasts or unpartitioned windows."""
    plan = physical_plan(df)
    assert not re.search("CartesianProduct|Broadcast", plan), plan
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) NULLS)", plan
    ), plan


def assert_equals_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` and the DuckDB result have the same column names, types and rows, ignoring order."""
    with connect(data_dir) as connection:
        relation = connection.sql(expand_fragments(statement))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert dict(df.dtypes) == dict(zip(relation.columns, expected_types))
        expected = Counter(map(_normalize_row, relation.fetchall()))
        actual = Counter(map(_normalize_row, df.select(*relation.columns).collect()))
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not (
        extra or missing
    ), f"{len(extra)} extra, such as {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def _normalize_row(row) -> tuple:
    return tuple(
        (
            ("NaN" if math.isnan(value) else float(f"{value:.12g}"))
            if isinstance(value, float)
            else value
        )
        for value in row
    )
