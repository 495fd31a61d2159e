"""Career analytics: winning streaks, country history, draw brackets and player identity resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from courtledger.catalog import job
from courtledger.operators.columns import all_not_null
from courtledger.operators.components import connected_components
from courtledger.operators.graph import find_roots
from courtledger.operators.joins import lookup, disable_broadcast
from courtledger.operators.lineage import materialize, stage
from courtledger.operators.ordering import find_consecutive_runs, with_lead
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances, play_order, match_results


def compute_streaks(feed: DataFrame) -> DataFrame:
    """Return each player's longest winning streak (earliest on ties) and current streak (negative for losses)."""
    results = materialize(
        match_results(feed).select(
            "winner_id", "loser_id", play_order().alias("played")
        )
    )
    player_matches = appearances(results, ["played"], source_id="{side}_id")
    streak_sort_key = struct(
        "length", (-col("run_no")).alias("earliness"), "run_from", "run_to"
    )
    longest = F.max(when(col("won"), streak_sort_key))
    return (
        find_consecutive_runs(
            player_matches, "source_id", ["played"], "won", "played.day"
        )
        .groupBy("source_id")
        .agg(
            F.sum("length").alias("match_count"),
            coalesce(longest["length"], lit(0)).alias("longest_wins"),
            longest["run_from"].alias("longest_from"),
            longest["run_to"].alias("longest_to"),
            expr("max_by(if(won, length, -length), run_no) AS current_run"),
        )
    )


def build_country_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's country. Each period is valid until the next one starts."""
    player_cols = ["winner_id", "winner_ioc", "loser_id", "loser_ioc"]
    results = materialize(
        match_results(feed, player_cols).select(
            *player_cols, play_order().alias("played")
        )
    )
    player_matches = appearances(
        results, ["played"], source_id="{side}_id", ioc="{side}_ioc"
    ).filter("ioc IS NOT NULL")
    periods = materialize(
        find_consecutive_runs(
            player_matches, "source_id", ["played"], "ioc", "played.day"
        )
    )
    next_periods = periods.selectExpr(
        "source_id", "run_no - 1 AS run_no", "run_from AS valid_to"
    ).filter("run_no > 0")
    return periods.join(next_periods, ["source_id", "run_no"], "left").selectExpr(
        "source_id",
        "int(run_no) AS spell_no",
        "ioc",
        "run_from AS valid_from",
        "valid_to",
        "length AS appearances",
    )


def get_knockout_results(feed: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the tour, players, play order and ``columns`` of results with a round other than round robin (RR)."""
    results = (
        match_results(feed, ["round", *columns])
        .filter("round <> 'RR'")
        .withColumn("played", play_order())
    )
    output_cols = ("tour", "winner_id", "loser_id", *columns)
    return materialize(
        results.selectExpr(*output_cols, "round = 'F' AS is_final", "played.*")
    )


def build_draw_trees(knockouts: DataFrame) -> DataFrame:
    """Link each knockout match to its winner's next match in the tournament and find the root of each tree."""
    order_cols = ["day", "match_no", "line_id"]
    player_matches = appearances(
        knockouts, ["tour", "tourney_id", *order_cols], source_id="{side}_id"
    )
    with_next = with_lead(
        player_matches,
        ["tour", "tourney_id", "source_id"],
        order_cols,
        "line_id",
        "next_line_id",
    )
    edges = materialize(with_next.filter("won").select("line_id", "next_line_id"))

    roots = find_roots(edges.dropna().toDF("node", "parent")).withColumnRenamed(
        "node", "line_id"
    )
    with_roots = edges.join(disable_broadcast(roots), "line_id", "left").selectExpr(
        *edges.columns,
        "coalesce(root, line_id) AS root_line_id",
        "int(coalesce(hops, 0)) AS hops"
    )
    root_matches = knockouts.selectExpr(
        "line_id AS root_line_id",
        "winner_id AS root_winner_id",
        "is_final AS reaches_final",
    )
    return lookup(with_roots, disable_broadcast(root_matches), "root_line_id").select(
        *with_roots.columns, *root_matches.columns[1:]
    )


def resolve_player_identities(feed: DataFrame) -> DataFrame:
    """Resolve the feed's (source_id, name, ioc) identities to persons, matching on id or on name and country.

    Ids that share a name and country are linked to their minimum id rather than pairwise, so the graph
    has no more edges than there are identities.
    """
    identity_cols = ("source_id", "name", "ioc")
    identities = materialize(
        appearances(feed, source_id="{side}_id", name="{side}_name", ioc="{side}_ioc")
        .filter(all_not_null(identity_cols))
        .groupBy(*identity_cols)
        .agg(count("*").alias("appearances"))
    )
    duplicate_groups = (
        identities.groupBy("name", "ioc")
        .agg(F.min("source_id").alias("one"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    edges = lookup(identities, duplicate_groups, ["name", "ioc"], "inner").selectExpr(
        "one", "source_id AS other"
    )
    components = connected_components(edges).withColumnRenamed("node", "source_id")
    resolved = stage(
        lookup(identities, components, "source_id").selectExpr(
            *identities.columns, "coalesce(root, source_id) AS person_id"
        )
    )
    identity_counts = resolved.groupBy("person_id").agg(count("*").alias("identities"))
    return lookup(resolved, identity_counts, "person_id", "inner").select(
        *resolved.columns, "identities"
    )


@job
def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest winning streak and current winning or losing streak."""
    return compute_streaks(Dataset(spark, data_dir).feed())


@job
def player_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the periods in which each player competed for each country.

    In the warehouse a change of country creates a new player record, so the link is only visible here.
    """
    dataset = Dataset(spark, data_dir)
    history = dataset.empty_warehouse().side_table("country_history")
    history.replace(build_country_history(dataset.feed()))
    return history.read()


@job
def rebuild_draw_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild draw brackets by tracing each knockout match through its winner's later matches to the final.

    A chain that does not reach a final indicates missing feed lines.
    """
    return build_draw_trees(get_knockout_results(Dataset(spark, data_dir).feed()))


@job
def link_player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one person id to each connected group of source ids, names and countries in the feed."""
    return resolve_player_identities(Dataset(spark, data_dir).feed())
