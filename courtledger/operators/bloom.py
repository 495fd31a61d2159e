"""A blocked Bloom filter stored as a table, so no single process has to hold it in memory.

Each key hashes to one block of four 64-bit words and sets two bits in each word. Probing is an equi-join on the
block. At 16 keys per block, the table takes 2.5 bytes per key with a false positive rate of about 0.15%.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

from courtledger.operators.joins import lookup

_KEYS_PER_BLOCK = 16
_WORDS = range(4)


def compute_num_blocks(key_count: int) -> int:
    """Return the number of blocks needed for ``key_count`` keys."""
    return key_count // _KEYS_PER_BLOCK + 1


def build_bloom_filter(df: DataFrame, key: Sequence[str], num_blocks: int) -> DataFrame:
    """Build a Bloom filter over the keys in ``df``, with one row per non-empty block."""
    words = [bit_or(f"_bits_{word}").alias(f"word_{word}") for word in _WORDS]
    return _with_bit_masks(df, key, num_blocks).groupBy("block").agg(*words)


def probe_bloom_filter(
    df: DataFrame,
    key: Sequence[str],
    bloom: DataFrame,
    num_blocks: int,
    output_col: str,
) -> DataFrame:
    """Add a boolean column that is true for every key in the filter, with occasional false positives."""
    all_set = " AND ".join(
        f"(word_{word} & _bits_{word}) <=> _bits_{word}" for word in _WORDS
    )
    return lookup(_with_bit_masks(df, key, num_blocks), bloom, "block").select(
        *df.columns, expr(all_set).alias(output_col)
    )


def _with_bit_masks(df: DataFrame, key: Sequence[str], num_blocks: int) -> DataFrame:
    def bit_mask(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(_draw, {6 * index}) & 63))"

    hashed = df.withColumns(
        {"block": pmod(xxhash64(*key), num_blocks), "_draw": xxhash64(lit(1), *key)}
    )
    return hashed.selectExpr(
        "*",
        *(
            f"{bit_mask(2 * word)} | {bit_mask(2 * word + 1)} AS _bits_{word}"
            for word in _WORDS
        ),
    )
