"""Reports on the feed's results by season, tournament and ranking. Players are identified by source id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    row_number,
    struct,
    when,
    year,
)

from courtledger.catalog import job
from courtledger.functions.cells import positive_integer, whole_number
from courtledger.layout import SERVE_COLUMNS, SERVE_COUNTS
from courtledger.operators.columns import all_not_null
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import (
    appearances,
    play_order,
    match_results,
    wins_and_losses,
)

# Maps each rate to (numerator, denominator). The "other_" prefix marks the opponent's counts.
_RATES = {
    "ace_rate": ("ace", "svpt"),
    "df_rate": ("df", "svpt"),
    "first_in_rate": ("`1stin`", "svpt"),
    "serve_won_rate": ("`1stwon` + `2ndwon`", "svpt"),
    "bp_saved_rate": ("bpsaved", "bpfaced"),
    "return_won_rate": ("other_svpt - other_1stwon - other_2ndwon", "other_svpt"),
}


def rank_season_leaders(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top players per tour and season, ranked by most wins, then fewest losses, then source id.

    Spark also applies the rank limit before the shuffle, so a season's window receives few rows per task.
    """
    rank_window = Window.partitionBy("tour", "season").orderBy(
        desc("wins"), "losses", "source_id"
    )
    return (
        appearances(
            match_results(feed, ["round"]),
            ["tour", "day", "round"],
            source_id="{side}_id",
        )
        .groupBy("tour", year("day").alias("season"), "source_id")
        .agg(*wins_and_losses(), expr("count_if(won AND round = 'F') AS titles"))
        .select(
            "tour",
            "season",
            row_number().over(rank_window).alias("place"),
            "source_id",
            "wins",
            "losses",
            "titles",
        )
        .filter(col("place") <= top_n)
    )


def summarize_tournaments(feed: DataFrame) -> DataFrame:
    """Summarize each tournament's size, total minutes played and the result of its latest final, if any."""
    final = struct(play_order().alias("played"), "winner_name", "loser_id", "score")
    results = match_results(
        feed, ["round", "minutes", "winner_name", "score"]
    ).withColumns(
        {
            "minutes": positive_integer("minutes"),
            "final": when(col("round") == "F", final),
        }
    )
    champion = F.max(
        when(col("final").isNotNull(), struct("final", "source_id", "wins"))
    )
    return (
        appearances(
            results,
            ["tour", "tourney_id", "day", "minutes", "final"],
            source_id="{side}_id",
        )
        .groupBy("tour", "tourney_id", "source_id")
        .agg(
            count_if("won").alias("wins"),
            F.min("day").alias("day"),
            F.sum(when(col("won"), col("minutes"))).alias("minutes"),
            F.max(when(col("won"), col("final"))).alias("final"),
        )
        .groupBy("tour", "tourney_id")
        .agg(
            F.sum("wins").alias("match_count"),
            count("*").alias("players"),
            F.min("day").alias("first_day"),
            F.sum("minutes").alias("total_minutes"),
            champion["source_id"].alias("champion_id"),
            champion["final"]["winner_name"].alias("champion_name"),
            champion["final"]["loser_id"].alias("runner_up_id"),
            champion["final"]["score"].alias("final_score"),
            champion["wins"].alias("champion_wins"),
        )
    )


def compute_serve_return_rates(feed: DataFrame) -> DataFrame:
    """Compute serve and return rates per player and season, using only results where all 18 serve counts parse."""
    parsed = match_results(feed, SERVE_COLUMNS).withColumns(
        {name: whole_number(name) for name in SERVE_COLUMNS}
    )
    player_cols = {name: f"{{s}}_{name}" for name in SERVE_COUNTS}
    opponent_cols = {f"other_{name}": f"{{o}}_{name}" for name in SERVE_COUNTS}
    rates = [
        expr(f"try_divide(sum({numer}), sum({denom})) AS {name}")
        for name, (numer, denom) in _RATES.items()
    ]
    return (
        appearances(
            parsed, ["day"], source_id="{side}_id", **player_cols, **opponent_cols
        )
        .filter(all_not_null([*player_cols, *opponent_cols]))
        .groupBy("source_id", year("day").alias("season"))
        .agg(count("*").alias("match_count"), *rates)
    )


def compute_favourite_win_rates(feed: DataFrame) -> DataFrame:
    """Compute the better-ranked player's win rate, rolled up by tour, surface and log2 rank ratio (``doublings``)."""
    rank_cols = ("winner_rank", "loser_rank")
    # floor(log2(rank ratio)), using integer arithmetic to avoid floating-point rounding.
    log2_rank_ratio = expr(
        "length(bin(greatest(winner_rank, loser_rank) div least(winner_rank, loser_rank))) - 1"
    )
    return (
        match_results(feed, ["surface", *rank_cols])
        .withColumns({name: positive_integer(name) for name in rank_cols})
        .filter("winner_rank <> loser_rank")
        .withColumn("doublings", log2_rank_ratio)
        .rollup("tour", "surface", "doublings")
        .agg(
            (3 - bit_count(grouping_id())).alias("depth"),
            count("*").alias("match_count"),
            expr("count_if(winner_rank < loser_rank) AS favourite_wins"),
        )
        .select(
            "depth", "tour", "surface", "doublings", "match_count", "favourite_wins"
        )
        .withColumn("favourite_rate", col("favourite_wins") / col("match_count"))
    )


@job
def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten players by wins for each tour and season."""
    return rank_season_leaders(Dataset(spark, data_dir).feed())


@job
def tournament_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tournament's player count, match count, minutes played, champion and runner-up."""
    return summarize_tournaments(Dataset(spark, data_dir).feed())


@job
def serve_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute serve and return statistics per player and season."""
    return compute_serve_return_rates(Dataset(spark, data_dir).feed())


@job
def favourite_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well rankings alone predict winners, overall and by tour, surface and rank gap.

    This is the baseline that a useful forecast must beat.
    """
    return compute_favourite_win_rates(Dataset(spark, data_dir).feed())
