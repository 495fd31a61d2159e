"""Read-only jobs that derive rows from the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from courtledger.catalog import job
from courtledger.layout import (
    CSV_HEADERS,
    MATCH_COLUMNS,
    ORDER,
    PLAYER_ATTRIBUTES,
    PLAYERS,
    TOURNAMENT_COLUMNS,
    TOURNAMENTS,
    TOURS,
)
from courtledger.operators.columns import union_all
from courtledger.plans.builders import (
    match_rows,
    player_appearances,
    player_rows,
    tournament_rows,
    with_player_ids,
    with_tournament_ids,
)
from courtledger.sources.csv_folders import CsvFolders
from courtledger.sources.dataset import Dataset


def feed_sizes(feed: DataFrame, tours: Sequence[str] = TOURS) -> DataFrame:
    """Count lines and distinct player, tournament and match rows, per tour and overall (``all``).

    Each distinct row gets a bitmask of the tours it appears in, so one shuffle covers every scope.
    """
    tour_masks = {tour: 1 << index for index, tour in enumerate(tours)}
    mask = coalesce(
        *(when(col("tour") == tour, bit) for tour, bit in tour_masks.items())
    )
    lines = feed.drop(ORDER).withColumn("mask", mask)
    combined_mask = bit_or("mask").alias("mask")
    metric_dfs = {
        "match_lines": lines,
        "player_rows": player_appearances(lines, ["mask"])
        .groupBy(*PLAYER_ATTRIBUTES)
        .agg(combined_mask),
        "tournament_rows": lines.groupBy(*TOURNAMENT_COLUMNS).agg(combined_mask),
        "match_rows": lines.groupBy(*MATCH_COLUMNS).agg(combined_mask),
    }
    scope_counts = [
        struct(
            lit(scope).alias("tour_scope"),
            *(
                expr(f"count_if(({metric} & {scope_mask}) > 0) AS {metric}")
                for metric in metric_dfs
            ),
        )
        for scope, scope_mask in {**tour_masks, "all": sum(tour_masks.values())}.items()
    ]
    masks_df = union_all(
        df.select(col("mask").alias(metric)) for metric, df in metric_dfs.items()
    )
    return masks_df.agg(array(*scope_counts).alias("scopes")).select(inline("scopes"))


@job
def scan_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record in the input files as strings, with its source file and position.

    Producers reorder, omit and add columns, so each file's values are mapped to columns using its own header.
    """
    return CsvFolders(spark, Dataset(spark, data_dir).unpacked_files()).read(
        [*CSV_HEADERS, "remarks"]
    )


@job
def build_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's distinct player records: raw name, hand, height and country.

    These are the candidate rows for the player load, so one player may have several.
    """
    return player_rows(Dataset(spark, data_dir).feed().drop(ORDER))


@job
def build_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's distinct tournament records, with the date parsed as a timestamp.

    These are the candidate rows for the tournament load, so one id may have several.
    """
    return tournament_rows(Dataset(spark, data_dir).feed().drop(ORDER))


@job
def feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's lines and distinct player, tournament and match rows, per tour and overall.

    Comparing line counts with distinct counts shows how much duplication a delivery contains.
    """
    return feed_sizes(Dataset(spark, data_dir).feed())


@job
def resolve_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored player and tournament ids that each match in the feed resolves to.

    Unmatched names or tournaments produce nulls and ambiguous names produce several rows, so both can be inspected.
    """
    dataset = Dataset(spark, data_dir)
    matches = with_tournament_ids(
        match_rows(dataset.feed().drop(ORDER)), dataset.stored(TOURNAMENTS)
    )
    resolved_df = with_player_ids(matches, dataset.stored(PLAYERS))
    return resolved_df.select(
        *MATCH_COLUMNS,
        "winner_id",
        "winner_ioc",
        "loser_id",
        "loser_ioc",
        "tournament_id",
    )
