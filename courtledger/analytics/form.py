"""Point-in-time form features for both players before each match. Same-day results are always excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    count,
    count_if,
    sort_array,
    struct,
)

from courtledger.catalog import job
from courtledger.operators.columns import union_all
from courtledger.operators.graph import find_triangles
from courtledger.operators.joins import lookup, lookup_all, disable_broadcast
from courtledger.operators.lineage import materialize, materialize_if_shuffled, stage
from courtledger.operators.skew import apply_with_skew_handling
from courtledger.session import partitions_for
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances, match_results, side_name

RECENT_DAYS = 364
FORM_SCOPES = ("prior", "recent", "surface", "h2h")
# A task holds its appearances in three sort orders at once, so it needs many times their shuffle size in memory.
APPEARANCES_PER_TASK = 200_000

_FIRST_MEETINGS = 6
_COUNT_METRICS = ("matches", "wins")
_FORM_COUNT_COLUMNS = [
    f"{scope}_{metric}" for scope in FORM_SCOPES for metric in _COUNT_METRICS
]


def _build_form_window_exprs() -> dict[tuple[str, ...], list[str]]:
    """Build the form SQL window expressions by partition key. They require ``day``, ``matches`` and ``wins``."""
    player_key = ("source_id",)
    surface_key = ("source_id", "surface")
    h2h_key = ("source_id", "opponent_id")

    def over_clause(key: Sequence[str], lag_days: int = 1) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {lag_days} PRECEDING"
        return f"OVER (PARTITION BY {', '.join(key)} ORDER BY day {frame})"

    def sum_prior(metric: str, key: Sequence[str], lag_days: int = 1) -> str:
        return f"coalesce(sum({metric}) {over_clause(key, lag_days)}, 0)"

    overall = [
        f"{sum_prior(name, player_key)} AS prior_{name}" for name in _COUNT_METRICS
    ]
    recent = [
        f"{sum_prior(name, player_key)} - {sum_prior(name, player_key, RECENT_DAYS + 1)} AS recent_{name}"
        for name in _COUNT_METRICS
    ]
    days_rested = f"datediff(day, max(day) {over_clause(player_key)}) AS days_rested"
    return {
        player_key: [*overall, *recent, days_rested],
        surface_key: [
            f"nvl2(surface, {sum_prior(name, surface_key)}, 0) AS surface_{name}"
            for name in _COUNT_METRICS
        ],
        h2h_key: [
            f"{sum_prior(name, h2h_key)} AS h2h_{name}" for name in _COUNT_METRICS
        ],
    }


def estimate_form_partitions(played: DataFrame) -> int:
    """Estimate the number of partitions needed to process these appearances with bounded memory per task."""
    return partitions_for(played.sparkSession, played.count(), APPEARANCES_PER_TASK)


def with_form(played: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add prior match and win counts and ``days_rested`` to each appearance.

    Requires ``source_id``, ``opponent_id``, ``surface``, ``day`` and ``won``. Windows for non-skewed players share
    one shuffle into ``partitions`` partitions, estimated from the row count by default. Hot keys are
    pre-aggregated by day, so their window size is bounded by the number of calendar days.
    """
    window_exprs = _build_form_window_exprs()
    played = materialize_if_shuffled(played)
    partitions = partitions or estimate_form_partitions(played)

    def compute_per_row(df: DataFrame) -> DataFrame:
        with_counts = df.repartition(partitions, "source_id").selectExpr(
            "*", "1 AS matches", "int(won) AS wins"
        )
        return with_counts.selectExpr(
            *df.columns, *(expr for exprs in window_exprs.values() for expr in exprs)
        )

    def compute_per_day(df: DataFrame) -> DataFrame:
        lookups = []
        for key, exprs in window_exprs.items():
            daily = df.groupBy(*key, "day").agg(
                count("*").alias("matches"), count_if("won").alias("wins")
            )
            lookups.append((daily.selectExpr(*key, "day", *exprs), [*key, "day"]))
        return lookup_all(df, *lookups).fillna(0, _FORM_COUNT_COLUMNS)

    return apply_with_skew_handling(
        played, ["source_id"], compute_per_row, compute_per_day, partitions
    )


def compute_player_form(feed: DataFrame) -> DataFrame:
    """Compute overall, recent, surface and head-to-head records and rest days for both players in each result."""
    played = appearances(
        stage(match_results(feed, ["surface"])),
        ["line_id", "day", "surface"],
        source_id="{side}_id",
        opponent_id="{other}_id",
    )
    return with_form(played).select(
        "line_id", side_name(), "source_id", *_FORM_COUNT_COLUMNS, "days_rested"
    )


def compute_common_opponent_records(feed: DataFrame) -> DataFrame:
    """For each result, compute both players' prior records against opponents that both had already played.

    A pair and a common opponent form a triangle in the opponent graph, so the cost scales with the number
    of triangles rather than quadratically with a player's opponent count.
    """
    results = materialize(
        match_results(feed).selectExpr(
            "line_id",
            "day",
            "least(winner_id, loser_id) AS low",
            "greatest(winner_id, loser_id) AS high",
            "winner_id < loser_id AS low_won",
        )
    )
    daily = results.groupBy("low", "high", "day").agg(
        F.expr("count_if(low_won) AS low_wins"),
        F.expr("count_if(NOT low_won) AS high_wins"),
    )
    # The array is bounded at one entry per calendar day, however often the pair plays.
    daily_records = sort_array(collect_list(struct("day", "low_wins", "high_wins")))
    totals = _aggregate_common_opponents(
        stage(daily.groupBy("low", "high").agg(daily_records.alias("days")))
    )
    record_exprs = [
        f"coalesce(if(low_won, {own}_{outcome}, {other}_{outcome}), 0) AS {side}_{outcome}"
        for side, own, other in (("winner", "low", "high"), ("loser", "high", "low"))
        for outcome in ("wins", "losses")
    ]
    joined = lookup(results, disable_broadcast(totals), ["low", "high", "day"])
    return joined.selectExpr(
        "line_id", "coalesce(shared, 0) AS shared_opponents", *record_exprs
    )


def _aggregate_common_opponents(pairs: DataFrame) -> DataFrame:
    """Per pair and match day, count prior common opponents (``shared``) and each player's record against them.

    A match against a third player counts for the pair from an effective date onwards. Each is emitted once, as a
    delta on that date, and accumulated with a running total, so the cost is linear in a triangle's match days.
    """
    # Unpivot each triangle so that every edge is the pair in turn. As a < b < c, the flags say whether each player
    # has a lower id than the third vertex, which determines which of the two daily counts holds their wins.
    unpivot_expr = (
        "stack(3,"
        " a, b, ab, ac, true, bc, true,"
        " a, c, ac, ab, true, bc, false,"
        " b, c, bc, ab, false, ac, false"
        ") AS (low, high, meetings, low_days, low_is_lower, high_days, high_is_lower)"
    )
    record_exprs = {
        f"{player}_{outcome}": f"if({is_own_match}, if({player}_is_lower, met.{own}, met.{other}), 0)"
        for player, is_own_match in (
            ("low", "place < low_count"),
            ("high", "place >= low_count"),
        )
        for outcome, own, other in (
            ("wins", "low_wins", "high_wins"),
            ("losses", "high_wins", "low_wins"),
        )
    }
    delta_exprs = {"shared": "int(place = 0)", **record_exprs}
    # Totals are only needed on a pair's match days, and most pairs have only a few. Rolling each delta forward
    # to the next match day leaves far fewer rows to shuffle.
    next_match_cases = " ".join(
        map(
            "WHEN day <= get(meetings, {0}).day THEN meetings[{0}].day".format,
            range(_FIRST_MEETINGS),
        )
    )
    deltas = (
        find_triangles(pairs.toDF("one", "other", "days"), "days")
        .selectExpr(unpivot_expr)
        .selectExpr(
            "*",
            "size(low_days) AS low_count",
            "greatest(low_days[0].day + 1, high_days[0].day + 1, meetings[0].day) AS shared_from",
            "element_at(meetings, -1).day AS last_day",
        )
        .filter("shared_from <= last_day")
        .selectExpr("*", "posexplode(concat(low_days, high_days)) AS (place, met)")
        .filter("met.day < last_day")
        .withColumn("day", F.expr("greatest(met.day + 1, shared_from)"))
        .withColumn("day", F.expr(f"CASE {next_match_cases} ELSE day END"))
        .withColumn("meets", F.expr("day = meetings[0].day"))
        .selectExpr(
            "low",
            "high",
            "day",
            "meets",
            *(f"{expr} AS {name}" for name, expr in delta_exprs.items()),
        )
    )
    # A pair's first match day needs no extra row: it either has deltas already or has nothing to report.
    match_days = pairs.selectExpr(
        "low", "high", "explode(slice(days.day, 2, size(days))) AS day", "true AS meets"
    )
    running_window = (
        Window.partitionBy("low", "high")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([deltas, match_days])
        .groupBy("low", "high", "day")
        .agg(
            bool_or("meets").alias("meets"),
            *(F.sum(name).alias(name) for name in delta_exprs),
        )
        .withColumns({name: F.sum(name).over(running_window) for name in delta_exprs})
        .filter("meets AND shared > 0")
    )


@job
def prematch_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both players' form before each match, as features for forecasting."""
    return compute_player_form(Dataset(spark, data_dir).feed())


@job
def common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both players' prior records against their common opponents for each match.

    Useful for comparing players who have rarely or never played each other.
    """
    return compute_common_opponent_records(Dataset(spark, data_dir).feed())
