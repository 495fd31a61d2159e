"""Feed-to-warehouse reconciliation: which rows a load would insert, which it would skip, and why."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    min_by,
    when,
)

from courtledger.catalog import job
from courtledger.layout import MATCHES, MATCH_NAME_KEY, ORDER, PLAYERS, SIDES
from courtledger.operators.columns import all_not_null
from courtledger.operators.joins import lookup_all, disable_broadcast
from courtledger.plans.builders import prefix_with_side
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances


def count_players_per_name(players: DataFrame) -> DataFrame:
    """Count stored players per name (``holders``), including the player's id (``sole_id``) if the name is unique."""
    count = F.count("*")
    return players.groupBy("name").agg(
        count.alias("holders"), when(count == 1, F.min("id")).alias("sole_id")
    )


def predict_match_load_outcomes(
    feed: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Predict the match load's ``outcome`` for each line, with its ``candidates`` and ``new_keys`` counts.

    Lines with the same tournament and player names have identical candidate keys, which no other lines share.
    Keys are therefore counted per group rather than enumerated, avoiding join fan-out on duplicate player names.
    """
    match_keys = matches.select(*MATCHES.key).distinct()
    stored_name_keys = lookup_all(
        match_keys,
        *(
            (prefix_with_side(players, side, ["id", "name"]), f"{side}_id")
            for side in SIDES
        ),
    ).select(*MATCH_NAME_KEY, lit(True).alias("is_stored"))
    key_summary = (
        feed.select(*MATCH_NAME_KEY, "line_id", ORDER)
        .unionByName(stored_name_keys, allowMissingColumns=True)
        .groupBy(*MATCH_NAME_KEY)
        .agg(
            min_by("line_id", ORDER).alias("first_line_id"),
            F.count("is_stored").alias("stored_keys"),
        )
    )
    name_lookups = [
        (
            prefix_with_side(
                count_players_per_name(players), side, ["name", "holders"]
            ),
            f"{side}_name",
        )
        for side in SIDES
    ]

    candidate_count = when(
        col("tourney_id").isNotNull(), col("winner_holders") * col("loser_holders")
    )
    new_key_count = candidate_count - col("stored_keys")
    is_first = col("line_id") == col("first_line_id")
    outcome = (
        when(col("tourney_id").isNull(), "no_tourney_id")
        .when(col("winner_holders").isNull(), "unknown_winner")
        .when(col("loser_holders").isNull(), "unknown_loser")
        .when(new_key_count == 0, "stored")
        .when(is_first, "inserted")
        .otherwise("repeat")
    )
    return (
        lookup_all(
            feed.select("line_id", *MATCH_NAME_KEY),
            (disable_broadcast(key_summary), MATCH_NAME_KEY),
            *name_lookups,
        )
        .select(
            "line_id",
            outcome.alias("outcome"),
            candidate_count.alias("candidates"),
            when(is_first, new_key_count).alias("new_keys"),
        )
        .fillna(0, ["candidates", "new_keys"])
    )


def find_unknown_names(feed: DataFrame, players: DataFrame) -> DataFrame:
    """Return feed names that match no stored player. A name whose country is always null cannot be loaded."""
    return (
        appearances(
            feed, ["line_id", "tourney_id"], name="{side}_name", ioc="{side}_ioc"
        )
        .filter(col("name").isNotNull())
        .groupBy("name")
        .agg(
            count_if("won").alias("as_winner"),
            count_if(~col("won")).alias("as_loser"),
            count_distinct("tourney_id").alias("tournaments"),
            F.min("line_id").alias("first_line_id"),
            (F.count("ioc") > 0).alias("has_country"),
        )
        .join(players.select("name"), "name", "left_anti")
    )


def reconcile_feed_with_warehouse(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare feed and warehouse row counts and first scores for each (tournament, winner name, loser name)."""

    def summarize_by_key(df: DataFrame, prefix: str, order_column: str) -> DataFrame:
        first_score = min_by("score", order_column).alias(f"{prefix}_score")
        valid_rows = df.filter(all_not_null(MATCH_NAME_KEY))
        return valid_rows.groupBy(*MATCH_NAME_KEY).agg(
            F.count("*").alias(f"{prefix}_rows"), first_score
        )

    status = (
        when(col("stored_rows") == 0, "feed_only")
        .when(col("feed_rows") == 0, "store_only")
        .when(col("feed_score").eqNullSafe(col("stored_score")), "same")
        .otherwise("score_differs")
    )
    return (
        summarize_by_key(feed, "feed", ORDER)
        .join(summarize_by_key(matches, "stored", "id"), list(MATCH_NAME_KEY), "full")
        .fillna(0, ["feed_rows", "stored_rows"])
        .select(
            *MATCH_NAME_KEY,
            "feed_rows",
            "stored_rows",
            "feed_score",
            "stored_score",
            status.alias("status"),
        )
    )


def resolve_player_ids(feed: DataFrame, players: DataFrame) -> DataFrame:
    """Resolve each side of each line to at most one stored player, recording the matching rule as its ``basis``.

    Match on name and country first, then fall back to name alone if exactly one stored player has that name.
    """
    ids_by_key = players.groupBy(*PLAYERS.key).agg(F.min("id").alias("exact_id"))
    lookups, output_columns = [], []
    for side in SIDES:
        lookups.append(
            (
                prefix_with_side(ids_by_key, side, ids_by_key.columns),
                [f"{side}_name", f"{side}_ioc"],
            )
        )
        lookups.append(
            (
                prefix_with_side(
                    count_players_per_name(players),
                    side,
                    ["name", "holders", "sole_id"],
                ),
                f"{side}_name",
            )
        )
        basis = (
            when(col(f"{side}_exact_id").isNotNull(), "name_and_country")
            .when(col(f"{side}_holders") == 1, "name_only")
            .when(col(f"{side}_holders") > 1, "ambiguous")
            .otherwise("unknown")
        )
        player_id = coalesce(f"{side}_exact_id", f"{side}_sole_id")
        output_columns += [
            player_id.alias(f"{side}_player_id"),
            basis.alias(f"{side}_basis"),
        ]
    lines = feed.select(
        "line_id", *(f"{side}_{name}" for side in SIDES for name in PLAYERS.key)
    )
    return lookup_all(lines, *lookups).select("line_id", *output_columns)


@job
def explain_ignored_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why each feed line would or would not insert a match.

    A load reports only a total of ignored rows, which does not distinguish harmless duplicates from data loss.
    """
    dataset = Dataset(spark, data_dir)
    return predict_match_load_outcomes(
        dataset.feed(), dataset.stored(PLAYERS), dataset.stored(MATCHES)
    )


@job
def unresolved_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List player names whose matches cannot be loaded because the player is missing from the warehouse.

    Names where ``has_country`` is true can be resolved by running the player load first.
    """
    dataset = Dataset(spark, data_dir)
    return find_unknown_names(dataset.feed(), dataset.stored(PLAYERS))


@job
def reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed and stored matches by name to find score mismatches and rows missing from either side."""
    dataset = Dataset(spark, data_dir)
    return reconcile_feed_with_warehouse(dataset.feed(), dataset.stored(MATCHES))


@job
def resolve_ids_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the winner and loser ids of each line, using country to disambiguate players with the same name.

    Unlike the match load's lookup by name, this never fans out a line into multiple rows.
    """
    dataset = Dataset(spark, data_dir)
    return resolve_player_ids(dataset.feed(), dataset.stored(PLAYERS))
