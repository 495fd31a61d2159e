"""Order-dependent operators that never send a whole table or a hot key to a single task.

Non-skewed keys use a regular window. Whole tables and hot-key rows are range-partitioned into evenly sized
partitions. Each is processed independently, and one summary row per partition carries results across boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from courtledger.operators.joins import lookup
from courtledger.operators.lineage import materialize
from courtledger.operators.skew import apply_with_skew_handling

_BLOCK = "_block"
_SLOT = "_slot"
_POSITION = "_position"
# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def _sort_into_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, then checkpoint them because range boundaries are nondeterministic."""
    fields = [
        field
        for name in order_by
        for field in _sort_fields(name, df.schema[name].dataType)
    ]
    sorted_df = df.repartitionByRange(*fields).sortWithinPartitions(*fields)
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return materialize(
        sorted_df.withColumns({_BLOCK: spark_partition_id(), _SLOT: row_offset})
    )


def _sort_fields(name: str, data_type: DataType) -> list[str]:
    """Flatten a struct sort key into its leaf fields, which give the same order but sort much faster."""
    if not isinstance(data_type, StructType):
        return [name]
    return [
        leaf
        for field in data_type
        for leaf in _sort_fields(f"{name}.{field.name}", field.dataType)
    ]


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties."""
    sorted_df = _sort_into_range_partitions(df, order_by)
    sizes = dict(sorted_df.groupBy(_BLOCK).count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=after + 1,
    )
    row_number = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_BLOCK}] + {_SLOT}"
    )
    return sorted_df.withColumn(output_col, row_number).drop(_BLOCK, _SLOT)


def with_row_number_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``row_number`` within each non-null key, as a long."""

    def number_regular_keys(subset: DataFrame) -> DataFrame:
        return subset.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*key).orderBy(*order_by))
            .cast("long"),
        )

    def number_hot_keys(subset: DataFrame) -> DataFrame:
        numbered_df = with_global_row_number(subset, [*key, *order_by], _POSITION)
        offsets = numbered_df.groupBy(*key).agg(F.min(_POSITION).alias("_start"))
        row_number = col(_POSITION) - col("_start") + 1
        return (
            lookup(numbered_df, offsets, key, "inner")
            .withColumn(output_col, row_number)
            .drop(_POSITION, "_start")
        )

    return apply_with_skew_handling(df, key, number_regular_keys, number_hot_keys)


def with_lead(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    page_size: int = 5000,
) -> DataFrame:
    """Add ``lead(value_col)`` within each key."""

    def lead_regular_keys(subset: DataFrame) -> DataFrame:
        return subset.withColumn(
            output_col,
            lead(value_col).over(Window.partitionBy(*key).orderBy(*order_by)),
        )

    def lead_hot_keys(subset: DataFrame) -> DataFrame:
        """Compute ``lead`` over pages of the global order, each extended with a copy of the next page's first row."""
        page_id = expr(f"{_POSITION} div {page_size}")
        page_ids = sequence(expr(f"({_POSITION} - 1) div {page_size}"), page_id)
        page_window = Window.partitionBy("_page").orderBy(_POSITION)
        same_key = lead(struct(*key)).over(page_window).eqNullSafe(struct(*key))
        return (
            with_global_row_number(subset, [*key, *order_by], _POSITION)
            .withColumn("_page", explode(page_ids))
            .withColumn(output_col, when(same_key, lead(value_col).over(page_window)))
            .filter(col("_page") == page_id)
            .drop("_page", _POSITION)
        )

    return apply_with_skew_handling(df, key, lead_regular_keys, lead_hot_keys)


def find_consecutive_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, range_col: str
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same ``value_col`` per non-null key (gaps and islands).

    Returns the key, ``run_no`` (starting at 1 per key), the value, ``length``, and the run's minimum and maximum
    ``range_col`` as ``run_from`` and ``run_to``.
    """

    def aggregate_runs(
        subset: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
        is_run_start = (
            ~lag(struct(value_col)).over(window).eqNullSafe(struct(value_col))
        )
        run_no = count_if(is_run_start).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            subset.withColumn("run_no", run_no)
            .groupBy(*group_cols, "run_no", value_col)
            .agg(
                count("*").alias("length"),
                F.min(range_col).alias("run_from"),
                F.max(range_col).alias("run_to"),
            )
        )

    def find_hot_key_runs(subset: DataFrame) -> DataFrame:
        partial_runs = aggregate_runs(
            _sort_into_range_partitions(subset, [key, *order_by]),
            [_BLOCK, key],
            [_SLOT],
        )
        return _merge_runs_across_partitions(
            materialize(partial_runs.withColumnRenamed("run_no", "_piece")),
            key,
            value_col,
        )

    return apply_with_skew_handling(
        df,
        [key],
        lambda subset: aggregate_runs(subset, [key], order_by),
        find_hot_key_runs,
    )


def _merge_runs_across_partitions(
    partial_runs: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Renumber per-partition runs across each key, merging runs that span a partition boundary."""
    key_window = Window.partitionBy(key).orderBy(_BLOCK)
    continues_run = (
        lag("closing").over(key_window).eqNullSafe(col("opening")).cast("int")
    )
    run_offset = F.sum(col("pieces") - continues_run).over(key_window) - col("pieces")
    offsets = (
        partial_runs.groupBy(_BLOCK, key)
        .agg(
            F.max("_piece").alias("pieces"),
            min_by(struct(value_col), "_piece").alias("opening"),
            max_by(struct(value_col), "_piece").alias("closing"),
        )
        .select(_BLOCK, key, run_offset.alias("_shift"))
        .filter(col("_shift") != 0)
    )
    # Only a partition's first key can start in an earlier partition, so there is at most one offset per partition.
    return (
        partial_runs.join(offsets, [_BLOCK, key], "left")
        .groupBy(
            key, (col("_piece") + coalesce("_shift", lit(0))).alias("run_no"), value_col
        )
        .agg(
            F.sum("length").alias("length"),
            F.min("run_from").alias("run_from"),
            F.max("run_to").alias("run_to"),
        )
    )
