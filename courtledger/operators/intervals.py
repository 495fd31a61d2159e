"""Compute the maximum over overlapping intervals at each position without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from courtledger.operators.joins import lookup, disable_broadcast
from courtledger.operators.lineage import materialize_if_shuffled


def max_over_covering_intervals(
    intervals: DataFrame, positions: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """For each covered ``position``, return each value column's maximum over the ``[start, end)`` intervals containing it.

    As in a segment tree, each interval is split into at most two aligned blocks per power of two, and each position
    joins to the one block of each size that contains it. The cost is O(n log n) however many intervals overlap.
    """
    intervals = materialize_if_shuffled(intervals)
    max_length = intervals.agg(F.max(col("end") - col("start"))).first()[0] or 1
    level = explode(sequence(lit(0), lit(max_length.bit_length() - 1))).alias("level")
    max_exprs = [F.max(name).alias(name) for name in value_columns]
    blocks = (
        intervals.select("*", level)
        .selectExpr(
            "*",
            "shiftright(start - 1, level) + 1 AS low",
            "shiftright(end, level) AS high",
        )
        .filter("low < high")
        .selectExpr(
            "*",
            "explode(array(if(low & 1 = 1, low, NULL), if(high & 1 = 1, high - 1, NULL))) AS block",
        )
        .filter("block IS NOT NULL")
        .groupBy("level", "block")
        .agg(*max_exprs)
    )
    position_blocks = positions.select("position", level).withColumn(
        "block", expr("shiftright(position, level)")
    )
    return (
        lookup(position_blocks, disable_broadcast(blocks), ["level", "block"], "inner")
        .groupBy("position")
        .agg(*max_exprs)
    )
