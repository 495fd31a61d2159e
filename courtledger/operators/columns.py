"""Helpers for validating, adding, cleaning and aligning DataFrame columns."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField

from courtledger.functions.cells import null_if_marker_sql, null_if_nan


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns. The message lists every missing column."""

    def __init__(self, missing: Iterable[str], source_name: str):
        self.missing = sorted(missing)
        super().__init__(
            f"Columns missing from {source_name}: {', '.join(self.missing)}"
        )


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str = "the input"
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing."""
    if missing := set(required) - set(available):
        raise MissingColumnsError(missing, source_name)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select each of the given columns once, raising ``MissingColumnsError`` if any are missing."""
    names = list(dict.fromkeys(columns))
    require_columns(df.columns, names)
    return df.selectExpr(*map(quoted, names))


def add_missing_columns(
    df: DataFrame, expected_fields: Iterable[StructField]
) -> DataFrame:
    """Add any missing expected columns as typed nulls, leaving existing columns unchanged."""
    missing_fields = [
        field for field in expected_fields if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def nullify_missing_markers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace missing-value markers with null in the given string columns."""
    cleaned = {
        name: f"{null_if_marker_sql(quoted(name))} AS {quoted(name)}"
        for name in columns
    }
    return df.selectExpr(*(cleaned.get(name, quoted(name)) for name in df.columns))


def nullify_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: null_if_nan(quoted(name)) for name in float_columns})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
