"""Approximate analytics using fixed-size, mergeable sketches, for when an exact answer is not worth the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from courtledger.catalog import job
from courtledger.functions.cells import compact_date, positive_integer
from courtledger.layout import MATCHES, MATCH_NAME_KEY
from courtledger.operators import bloom
from courtledger.operators.columns import all_not_null
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import latest_match_lines
from courtledger.sources.tables import VersionedTable

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_PERCENTILES = (10, 50, 90, 99)
# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2000


def estimate_feed_cardinalities(feed: DataFrame) -> DataFrame:
    """Estimate distinct players and match name keys per tour and season (depth 2), per tour (1) and overall (0).

    Sketches are built once per tour and season, then merged for the totals.
    """

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(
            when(all_not_null(columns), xxhash64(*columns)), _REGISTER_BITS
        )

    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("players", "match_keys")
    ]
    return (
        feed.groupBy("tour", year(compact_date("tourney_date")).alias("season"))
        .agg(
            count("*").alias("line_count"),
            hll_union(
                build_sketch("winner_name", "winner_ioc"),
                build_sketch("loser_name", "loser_ioc"),
            ).alias("players"),
            build_sketch(*MATCH_NAME_KEY).alias("match_keys"),
        )
        .rollup("tour", "season")
        .agg(
            (2 - bit_count(grouping_id())).alias("depth"),
            F.sum("line_count").alias("line_count"),
            *estimates,
        )
        .select("depth", "tour", "season", "line_count", "players", "match_keys")
    )


def estimate_duration_percentiles(feed: DataFrame) -> DataFrame:
    """Estimate duration percentiles in minutes per tour, surface and format, using each match's latest line."""
    percentiles = percentile_approx(
        "minutes", [percent / 100 for percent in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        latest_match_lines(feed, ["surface", "best_of", "minutes"])
        .withColumn("minutes", positive_integer("minutes"))
        .filter(col("minutes").isNotNull())
        .groupBy("tour", "surface", "best_of")
        .agg(
            count("*").alias("match_count"),
            *(
                percentiles[index].alias(f"p{percent}")
                for index, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Per string column, return every value with a frequency of at least ``support`` and none below half of that.

    Builds one frequent-items sketch per column in a single pass. The count error is at most
    3.5 * rows / tracked items, so tracking ``16 / support`` items keeps it within a quarter of ``support``.
    """
    top_k = int(2 / support)
    max_tracked = int(16 / support)
    sketches = ", ".join(
        f"struct('{name}' AS column_name, approx_top_k(`{name}`, {top_k}, {max_tracked}) AS top)"
        for name in columns
    )
    return (
        df.selectExpr("count(*) AS total_rows", f"array({sketches}) AS sketches")
        .selectExpr("total_rows", "inline(sketches)")
        .selectExpr(
            "column_name", "inline(top) AS (key_value, estimated_rows)", "total_rows"
        )
        .filter(
            col("key_value").isNotNull()
            & (col("estimated_rows") >= 0.75 * support * col("total_rows"))
        )
    )


def save_key_bloom_filter(matches: DataFrame, bloom_table: VersionedTable) -> None:
    """Save a Bloom filter of match keys for ``screen_matches`` to use in this and later loads."""
    num_blocks = bloom.compute_num_blocks(matches.count())
    bloom_table.replace(
        bloom.build_bloom_filter(matches, MATCHES.key, num_blocks), blocks=num_blocks
    )


def screen_matches(offered: DataFrame, bloom_table: VersionedTable) -> DataFrame:
    """Probe the Bloom filter for incoming matches with non-null keys. If ``maybe_stored`` is false, the key is new."""
    key_casts = {
        name: col(name).cast(MATCHES.schema[name].dataType) for name in MATCHES.key
    }
    valid_matches = offered.filter(all_not_null(MATCHES.key)).withColumns(key_casts)
    return bloom.probe_bloom_filter(
        valid_matches,
        MATCHES.key,
        bloom_table.read(),
        bloom_table.properties["blocks"],
        "maybe_stored",
    )


@job
def approx_feed_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate in one pass how many players and matches a feed load will process."""
    return estimate_feed_cardinalities(Dataset(spark, data_dir).feed())


@job
def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match duration percentiles for each tour, surface and format."""
    return estimate_duration_percentiles(Dataset(spark, data_dir).feed())


@job
def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tournament ids and names that appear in at least 0.2% of feed rows, as they skew joins and reports."""
    return find_frequent_values(Dataset(spark, data_dir).feed(), MATCH_NAME_KEY)


@job
def approx_stored_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming matches that are definitely new using a saved Bloom filter, without joining the matches table."""
    dataset = Dataset(spark, data_dir)
    bloom_table = dataset.empty_warehouse().side_table("match_key_summary")
    save_key_bloom_filter(dataset.stored(MATCHES), bloom_table)
    return screen_matches(
        dataset.offered(MATCHES).select("row_id", *MATCHES.key), bloom_table
    )
