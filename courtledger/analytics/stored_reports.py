"""Reports on stored matches. Duplicates from same-name players count; self-matches have no winner and are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    grouping,
    least,
    posexplode_outer,
    struct,
    when,
)

from courtledger.catalog import job
from courtledger.functions import scores
from courtledger.layout import MATCHES, TABLES, TOURNAMENTS
from courtledger.operators.joins import lookup
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances, wins_and_losses


def exclude_self_matches(matches: DataFrame) -> DataFrame:
    """Keep only matches between two different players."""
    return matches.filter("winner_id <> loser_id")


def _win_rate() -> Column:
    return (col("wins") / (col("wins") + col("losses"))).alias("win_rate")


def compute_surface_records(
    players: DataFrame, tournaments: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute each player's record per surface, plus a ``career`` total. A null surface forms its own group."""
    per_tournament = (
        appearances(
            exclude_self_matches(matches), ["tourney_id"], player_id="{side}_id"
        )
        .groupBy("player_id", "tourney_id")
        .agg(*wins_and_losses())
    )
    records = (
        lookup(
            per_tournament,
            tournaments.select("tourney_id", "surface", "tourney_date"),
            "tourney_id",
        )
        .groupingSets([["player_id", "surface"], ["player_id"]], "player_id", "surface")
        .agg(
            (grouping("surface") == 1).alias("career"),
            F.sum("wins").alias("wins"),
            F.sum("losses").alias("losses"),
            count("*").alias("tournaments"),
            F.min("tourney_date").alias("first_date"),
            F.max("tourney_date").alias("last_date"),
        )
    )
    with_names = records.join(
        players.selectExpr("id AS player_id", "name", "ioc"), "player_id", "left"
    )
    return with_names.select(
        *("player_id", "career", "surface", "name", "ioc", "wins", "losses"),
        _win_rate(),
        *("tournaments", "first_date", "last_date"),
    )


def compute_head_to_head_records(
    tournaments: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute each pair's head-to-head record and latest match, ordering by date (nulls first), then id."""
    valid_matches = exclude_self_matches(matches).select("id", *MATCHES.key, "score")
    latest = F.max(struct("tourney_date", "id", "winner_id", "score"))
    return (
        lookup(
            valid_matches,
            tournaments.select("tourney_id", "tourney_date"),
            "tourney_id",
        )
        .groupBy(
            least("winner_id", "loser_id").alias("low_id"),
            greatest("winner_id", "loser_id").alias("high_id"),
        )
        .agg(
            count("*").alias("meetings"),
            expr("count_if(winner_id < loser_id) AS low_wins"),
            expr("count_if(winner_id > loser_id) AS high_wins"),
            latest["tourney_date"].alias("last_date"),
            latest["winner_id"].alias("last_winner_id"),
            latest["score"].alias("last_score"),
        )
    )


def compute_entry_records(tournaments: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each entry type's record per tournament level, overall and against direct entrants (null entry)."""
    entries = exclude_self_matches(matches).select(
        "id", "tourney_id", "winner_entry", "loser_entry"
    )
    with_level = lookup(
        entries, tournaments.select("tourney_id", "tourney_level"), "tourney_id"
    )
    won_against_direct = when(col("opponent_entry").isNull(), col("won").cast("int"))
    return (
        appearances(
            with_level,
            ["tourney_level"],
            entry_type="{side}_entry",
            opponent_entry="{other}_entry",
        )
        .groupBy("tourney_level", "entry_type")
        .agg(
            *wins_and_losses(),
            avg(col("won").cast("int")).alias("win_rate"),
            count(won_against_direct).alias("against_direct"),
            avg(won_against_direct).alias("win_rate_against_direct"),
        )
    )


def explode_sets(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per set, numbered from 1. A match without sets gets one row, numbered 0."""
    exploded = matches.select(
        col("id").alias("match_id"), "score", scores.ending("score").alias("ending")
    ).select("*", posexplode_outer(scores.set_texts("score")).alias("index", "set"))
    fields = [
        value.alias(name) for name, value in scores.parse_set_fields(col("set")).items()
    ]
    return exploded.select(
        "match_id", expr("coalesce(index + 1, 0) AS set_no"), *fields, "ending"
    )


@job
def player_surface_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored player's win-loss record by surface, with a career total."""
    return compute_surface_records(*map(Dataset(spark, data_dir).stored, TABLES))


@job
def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the head-to-head record and latest match for each pair of stored players who have played each other."""
    dataset = Dataset(spark, data_dir)
    return compute_head_to_head_records(
        dataset.stored(TOURNAMENTS), dataset.stored(MATCHES)
    )


@job
def entry_type_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report win rates by tournament level and entry type, such as qualifier."""
    dataset = Dataset(spark, data_dir)
    return compute_entry_records(dataset.stored(TOURNAMENTS), dataset.stored(MATCHES))


@job
def parse_set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored score into sets, so that games and tiebreaks can be queried."""
    return explode_sets(Dataset(spark, data_dir).stored(MATCHES))
