"""Deduplicate to one row per key using an explicit ordering.

These operators are aggregations, so rows are combined map-side before the shuffle and even a heavily skewed
key shuffles only one row per task. The ordering must have no ties within a key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct
from pyspark.sql.types import BooleanType, IntegralType, StructType


def distinct_in_order(
    df: DataFrame, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return each distinct combination of ``columns`` with its minimum ``order_by``, treating nulls as equal."""
    return df.groupBy(*columns).agg(F.min(order_by).alias(order_by))


def pre_deduplicate(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Pre-aggregate heavily duplicated rows to speed up ``distinct_in_order`` without changing its result.

    Spark uses sort aggregation for the minimum of a struct, but hash aggregation for the minimum of a number. When
    ``order_by`` is a struct of integers or booleans, group by its leading fields and take the minimum of the last.
    """
    dtype = df.schema[order_by].dataType
    if not isinstance(dtype, StructType) or not all(
        isinstance(f.dataType, (BooleanType, IntegralType)) for f in dtype
    ):
        return df
    *leading, last = fields = {f"_order_{name}": name for name in dtype.names}
    flattened = df.select(
        *columns, *(col(order_by)[name].alias(alias) for alias, name in fields.items())
    )
    reduced = flattened.groupBy(*columns, *leading).agg(F.min(last).alias(last))
    return reduced.select(
        *columns,
        struct(*(col(alias).alias(name) for alias, name in fields.items())).alias(
            order_by
        ),
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the earliest row for each key, preserving its null values."""
    return _one_per_key(df, key, order_by, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the latest row for each key, preserving its null values."""
    return _one_per_key(df, key, order_by, max_by)


def _one_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str, agg_func: Callable
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    return (
        df.groupBy(*key)
        .agg(agg_func(struct(*value_columns), order_by).alias("_row"))
        .select(*key, "_row.*")
    )
