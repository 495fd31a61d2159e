"""An exact edit-distance self-join that avoids all-pairs comparison within a group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from courtledger.operators.joins import disable_broadcast


def find_pairs_one_edit_apart(
    df: DataFrame, group_col: str, text_col: str
) -> DataFrame:
    """Return each pair of strings in a group at Levenshtein distance 1, once, as ``text_col`` and ``other``.

    The input must be distinct. Each string is indexed by blocking keys that replace one code point with a
    wildcard. The probe side uses those keys plus keys with a wildcard inserted at each position. Different
    strings match only if they are one edit apart, and each block holds at most one string per code point,
    regardless of group size.
    """

    def build_blocking_keys(gap_width: int) -> DataFrame:
        prefix = substr(text_col, lit(1), "at")
        suffix = substr(text_col, col("at") + 1 + gap_width)
        return (
            df.filter(length(text_col) >= gap_width)
            .select(
                group_col,
                text_col,
                explode(sequence(lit(0), length(text_col) - gap_width)).alias("at"),
            )
            .select(
                group_col,
                text_col,
                xxhash64(prefix, suffix).alias("gap"),
                lit(gap_width == 0).alias("inserts"),
            )
        )

    index_df = build_blocking_keys(1).select(
        group_col, "gap", col(text_col).alias("other")
    )
    return (
        build_blocking_keys(0)
        .union(build_blocking_keys(1))
        .join(disable_broadcast(index_df), [group_col, "gap"])
        .filter(col("inserts") | (col(text_col) < col("other")))
        .filter(levenshtein(text_col, "other", 1) == 1)
        .select(group_col, text_col, "other")
        .distinct()
    )
