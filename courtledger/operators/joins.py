"""Equi-joins that stay parallel when the left table's join keys are skewed.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which rules out
a join to an aggregate. These joins detect the hot keys themselves and salt only those.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, when, xxhash64

from courtledger.operators.lineage import (
    fits_broadcast,
    has_small_source,
    materialize_if_shuffled,
    stage,
)
from courtledger.operators.skew import (
    SALTS_PER_PARTITION,
    is_hot_key,
    find_hot_keys,
    hot_keys_of_each,
)
from courtledger.session import shuffle_partitions

JoinKey = Sequence[str] | str

_SALT = "_salt"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKey,
    how: str = "left",
    partitions: int | None = None,
) -> DataFrame:
    """Run a skew-aware ``rows.join(table, on, how)`` against a lookup table with few rows per key.

    A table within the broadcast threshold is left for Spark to broadcast. Otherwise both sides are shuffled, and
    each hot key in ``rows`` is salted across all ``partitions`` (by default, the session's shuffle partitions).
    """
    return lookup_all(rows, (table, on), how=how, partitions=partitions)


def lookup_all(
    rows: DataFrame,
    *tables: tuple[DataFrame, JoinKey],
    how: str = "left",
    fans_out: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to several ``(table, key)`` pairs, detecting the hot keys for all joins in one pass.

    Set ``fans_out`` for one-to-many joins to also salt the lookup tables' hot keys. The rows that one join
    produces from a single input row are then distributed across the tasks of the next join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    join_keys = [[on] if isinstance(on, str) else list(on) for _, on in tables]
    hot_keys = {}
    if shuffle_indices := [
        i for i, (table, _) in enumerate(tables) if not fits_broadcast(table)
    ]:
        rows = materialize_if_shuffled(rows)
        hot_keys = dict(
            zip(
                shuffle_indices,
                hot_keys_of_each(
                    rows, [join_keys[i] for i in shuffle_indices], partitions
                ),
            )
        )
    for i, ((table, _), key) in enumerate(zip(tables, join_keys)):
        if fans_out and i > 0 and i in hot_keys:
            hot_keys[i] += find_hot_keys(table, key, partitions)
        if hot_keys.get(i):
            rows = _salted_join(rows, table, key, how, hot_keys[i], partitions)
        else:
            rows = join_with_partitions(
                rows, table, key, how, partitions if i in shuffle_indices else None
            )
    return rows


def left_join_stored(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join a batch with unique keys to a potentially much larger table, deduplicated by key.

    Spark would shuffle the whole table even for a tiny batch, so a small batch first filters it with a semi-join.
    """
    if not fits_broadcast(stored) and has_small_source(batch):
        batch = stage(batch)
        stored = stored.join(batch.select(*key), list(key), "left_semi")
    return batch.join(
        disable_broadcast(stored.dropDuplicates(list(key))), list(key), "left"
    )


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table with about as many rows as the other side.

    Spark greatly underestimates the in-memory size of a few columns selected from a compressed file.
    """
    return table.hint("merge")


def join_with_partitions(
    rows: DataFrame, table: DataFrame, key: list[str], how: str, partitions: int | None
) -> DataFrame:
    """Run ``rows.join(table, key, how)`` with the given number of ``partitions``, or the session default if None."""
    if partitions:
        rows = rows.repartition(partitions, *key)
        table = table.repartition(partitions, *key)
    return rows.join(table, key, how)


def add_salt(
    rows: DataFrame,
    key: str,
    hot_keys: Sequence[int],
    num_salts: int,
    name: str,
    hash_cols: Sequence[str],
) -> DataFrame:
    """Add a salt column ``name``: a deterministic hash bucket of ``hash_cols`` for hot keys, and 0 otherwise."""
    salt = pmod(xxhash64(*hash_cols), num_salts).cast("int")
    return rows.withColumn(name, when(is_hot_key(key, hot_keys), salt).otherwise(0))


def replicate_hot_keys(
    table: DataFrame, key: str, hot_keys: Sequence[int], num_salts: int, name: str
) -> DataFrame:
    """Replicate hot-key rows once per salt value, so the table can be joined to the output of ``add_salt``."""
    max_salt = when(is_hot_key(key, hot_keys), num_salts - 1).otherwise(0)
    return table.withColumn(name, explode(sequence(lit(0), max_salt)))


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    how: str,
    hot_keys: Sequence[int],
    partitions: int | None,
) -> DataFrame:
    num_salts = SALTS_PER_PARTITION * (
        partitions or shuffle_partitions(rows.sparkSession)
    )
    dtypes = dict(rows.dtypes)
    is_hot = is_hot_key(
        ", ".join(f"try_cast(`{name}` AS {dtypes[name]})" for name in key), hot_keys
    )
    # Derive the salt from the row's content, so a retried task sends each row to the same partition.
    row_salt = when(
        is_hot, pmod(xxhash64(*rows.columns), num_salts).cast("int")
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    rows = rows.withColumn(_SALT, row_salt)
    table = table.withColumn(_SALT, all_salts)
    return join_with_partitions(rows, table, [*key, _SALT], how, partitions).drop(_SALT)
