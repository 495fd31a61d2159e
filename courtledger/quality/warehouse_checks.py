"""Data quality checks for the stored tables, which have no foreign keys and identify players by exact name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    struct,
)

from courtledger.catalog import job
from courtledger.layout import MATCHES, MATCH_NAME_KEY, PLAYERS, SIDES, TABLES
from courtledger.operators.columns import union_all
from courtledger.operators.constraints import key_collisions, key_health
from courtledger.operators.joins import lookup_all
from courtledger.operators.lineage import materialize, stage
from courtledger.operators.similarity import find_pairs_one_edit_apart
from courtledger.plans.builders import prefix_with_side
from courtledger.sources.dataset import Dataset


def measure_namesake_fanout(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare stored and distinct match counts for each name shared by multiple players."""
    name_collisions = stage(
        key_collisions(players.select("id", "name"), ["name"]).withColumnRenamed(
            "name", "shared"
        )
    )
    side_lookups = [
        (prefix_with_side(name_collisions, side, ["id", "shared"]), f"{side}_id")
        for side in SIDES
    ]
    match_counts = (
        lookup_all(
            matches.select("winner_id", "loser_id", *MATCH_NAME_KEY), *side_lookups
        )
        .withColumn(
            "name", explode(array_distinct(array("winner_shared", "loser_shared")))
        )
        .filter(col("name").isNotNull())
        .groupBy("name")
        .agg(
            count("*").alias("match_rows"),
            count_distinct(struct(*MATCH_NAME_KEY)).alias("named_matches"),
            count_if(col("winner_id") == col("loser_id")).alias("self_matches"),
        )
    )
    duplicate_count_expr = "match_rows - named_matches AS surplus_rows"
    return (
        name_collisions.filter("id = first_id")
        .selectExpr("shared AS name", "holders AS players")
        .join(match_counts, "name", "left")
        .fillna(0)
        .selectExpr(
            "name",
            "players",
            "match_rows",
            "named_matches",
            duplicate_count_expr,
            "self_matches",
        )
    )


def find_integrity_violations(
    players: DataFrame, tournaments: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return matches that reference a missing tournament or player, or have the same winner and loser."""
    player_ids = players.selectExpr("id", "true AS known")
    joined = lookup_all(
        matches.select("id", *MATCHES.key),
        (
            tournaments.selectExpr("tourney_id", "true AS tournament_known").distinct(),
            "tourney_id",
        ),
        *(
            (prefix_with_side(player_ids, side, player_ids.columns), f"{side}_id")
            for side in SIDES
        ),
    )
    flags = {
        **{
            f"no_{target}": f"{target}_known IS NULL"
            for target in ("tournament", *SIDES)
        },
        "self_match": "winner_id = loser_id",
    }
    flagged = joined.selectExpr(
        "id", *MATCHES.key, *(f"{rule} AS {name}" for name, rule in flags.items())
    )
    return flagged.filter(" OR ".join(flags))


def find_likely_duplicate_players(players: DataFrame) -> DataFrame:
    """Return pairs of players from the same country whose lowercased names are within edit distance 1."""
    normalized = materialize(
        players.select(
            "ioc", lower("name").alias("text"), struct("id", "name").alias("one")
        )
    )
    name_counts = normalized.groupBy("ioc", "text").count()
    exact_pairs = name_counts.filter(col("count") > 1).selectExpr(
        "ioc", "text", "text AS other", "0 AS distance"
    )
    fuzzy_pairs = find_pairs_one_edit_apart(name_counts, "ioc", "text").withColumn(
        "distance", lit(1)
    )
    player_lookups = (normalized, ["ioc", "text"]), (
        normalized.toDF("ioc", "other", "another"),
        ["ioc", "other"],
    )
    return (
        lookup_all(
            exact_pairs.unionByName(fuzzy_pairs),
            *player_lookups,
            how="inner",
            fans_out=True,
        )
        .filter("distance = 1 OR one.id < another.id")
        .withColumns(
            {"low": least("one", "another"), "high": greatest("one", "another")}
        )
        .select("low.id", "high.id", "ioc", "low.name", "high.name", "distance")
        .toDF("low_id", "high_id", "ioc", "low_name", "high_name", "distance")
    )


@job
def namesake_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate match rows caused by join fan-out for each name shared by multiple players."""
    dataset = Dataset(spark, data_dir)
    return measure_namesake_fanout(dataset.stored(PLAYERS), dataset.stored(MATCHES))


@job
def orphan_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored matches that reference a missing tournament or player, or have the same winner and loser."""
    return find_integrity_violations(*map(Dataset(spark, data_dir).stored, TABLES))


@job
def similar_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List possible duplicate players: same country and names within edit distance 1."""
    return find_likely_duplicate_players(Dataset(spark, data_dir).stored(PLAYERS))


@job
def check_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored table's id and natural key are non-null and unique, returning two rows per table."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        key_health(dataset.stored(spec), key).select(
            lit(spec.name).alias("table_name"),
            lit(",".join(key)).alias("unique_key"),
            "*",
        )
        for spec in TABLES
        for key in (["id"], spec.key)
    )
