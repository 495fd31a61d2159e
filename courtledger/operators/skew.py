"""Detect hot keys, which have too many rows for one task, so that skew handling applies only to them."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, pmod, posexplode, xxhash64

from courtledger.operators.lineage import materialize_if_shuffled
from courtledger.session import partitions_for, shuffle_partitions

# Salted keys are hash-partitioned, so an even distribution needs several salt values per partition.
SALTS_PER_PARTITION = 4
# A task keeps all the rows it sorts or hashes in memory, at several times their shuffle size.
ROWS_PER_TASK = 250_000

_MIN_HOT_ROWS = 1000
# With many shuffle partitions, keys are sharded across several sketches so that no single task merges them all.
_PARTITIONS_PER_SKETCH = 512
_COUNTERS_PER_PARTITION = 64


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], partitions: int | None = None
) -> tuple[int, ...]:
    """Return the hashes of keys, including null, that would each fill more than about half a shuffle partition.

    ``partitions`` defaults to the session's shuffle partition count.
    """
    return hot_keys_of_each(rows, [key], partitions)[0]


def hot_keys_of_each(
    rows: DataFrame, keys: Sequence[Sequence[str]], partitions: int | None = None
) -> list[tuple[int, ...]]:
    """Compute ``find_hot_keys`` for several keys in one pass, shuffling only frequent-item sketches.

    Each key has at most about twice as many hot values as there are partitions.
    """
    partitions = partitions or shuffle_partitions(rows.sparkSession)
    num_sketches = math.ceil(partitions / _PARTITIONS_PER_SKETCH)
    sketch_partitions = min(partitions, _PARTITIONS_PER_SKETCH)
    top_k_expr = f"approx_top_k(hashed, {4 * sketch_partitions}, {_COUNTERS_PER_PARTITION * sketch_partitions})"
    summaries = (
        rows.select(
            posexplode(array(*(xxhash64(*key) for key in keys))).alias("key", "hashed")
        )
        .groupBy("key", pmod("hashed", num_sketches))
        .agg(
            F.count("*").alias("rows"),
            expr(f"filter({top_k_expr}, x -> x.count >= {_MIN_HOT_ROWS}) AS heavy"),
        )
        .collect()
    )

    def get_hot_hashes(key_summaries: list[Row]) -> tuple[int, ...]:
        threshold = sum(summary.rows for summary in key_summaries) / (2 * partitions)
        return tuple(
            sorted(
                key_hash
                for summary in key_summaries
                for key_hash, count in summary.heavy
                if count > threshold
            )
        )

    return [
        get_hot_hashes([summary for summary in summaries if summary.key == index])
        for index in range(len(keys))
    ]


def is_hot_key(key_sql: str, hot_hashes: Sequence[int]) -> Column:
    """Check whether a key, given as comma-separated SQL expressions, matches a hash from ``find_hot_keys``."""
    return expr(
        f"xxhash64({key_sql}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
    )


def apply_with_skew_handling(
    rows: DataFrame,
    key: Sequence[str],
    regular_fn: Callable[[DataFrame], DataFrame],
    hot_key_fn: Callable[[DataFrame], DataFrame],
    partitions: int | None = None,
) -> DataFrame:
    """Apply ``hot_key_fn`` to hot keys and the cheaper ``regular_fn`` to the rest, then union the results.

    Both must compute the same per-key result, with ``hot_key_fn`` splitting each key across tasks.
    """
    rows = materialize_if_shuffled(rows)
    hot_hashes = find_hot_keys(rows, key, partitions)
    if not hot_hashes:
        return regular_fn(rows)
    is_hot = is_hot_key(", ".join(key), hot_hashes)
    return regular_fn(rows.filter(~is_hot)).unionByName(hot_key_fn(rows.filter(is_hot)))


def estimate_partitions(*dfs: DataFrame) -> int | None:
    """Estimate the partition count needed to sort or hash these DataFrames with bounded memory per task.

    Returns None if the rows fit in one task, since any partition count the session chooses will work.
    """
    row_count = sum(df.count() for df in dfs)
    return (
        partitions_for(dfs[0].sparkSession, row_count, ROWS_PER_TASK)
        if row_count > ROWS_PER_TASK
        else None
    )


def aggregate_high_cardinality(
    rows: DataFrame,
    key: Sequence[str],
    *aggregates: Column,
    partitions: int | None = None,
) -> DataFrame:
    """Compute ``rows.groupBy(*key).agg(*aggregates)`` for a nearly unique key.

    Non-skewed keys are aggregated after the shuffle, with ``partitions`` estimated from the row count by default.
    Hot keys are pre-aggregated map-side so that no single task receives all their rows.
    """
    rows = materialize_if_shuffled(rows)
    partitions = partitions or estimate_partitions(rows)

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(*aggregates)

    if not partitions:
        return aggregate(rows)
    return apply_with_skew_handling(
        rows,
        key,
        lambda df: aggregate(df.repartition(partitions, *key)),
        aggregate,
        partitions,
    )
