"""Views of the feed shared across jobs.

* The *feed* is every ingested line, including duplicates, with missing-value markers set to null.
* The *current lines* are the feed deduplicated to the latest line per match.
* The *results* are the current lines that have a valid date and two distinct players.
* An *appearance* is one player's side of a line, so each line has two.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, expr, lit, struct, when

from courtledger.functions.cells import compact_date, integer
from courtledger.layout import FEED_COLUMNS, MATCH_KEY, ORDER, TOURS
from courtledger.operators.columns import (
    all_not_null,
    nullify_missing_markers,
    select_columns,
)
from courtledger.operators.dedup import last_per_key
from courtledger.operators.joins import disable_broadcast, join_with_partitions
from courtledger.operators.lineage import materialize_if_shuffled
from courtledger.operators.skew import aggregate_high_cardinality, estimate_partitions

# For wider rows, joining back on the latest line id is cheaper than sorting twice for an aggregate.
_NARROW_COLUMNS = 12
_NON_INTEGER_SORT_KEY = 1 << 31
_PREFIXES = {
    True: {"side": "winner", "other": "loser", "s": "w", "o": "l"},
    False: {"side": "loser", "other": "winner", "s": "l", "o": "w"},
}


def as_feed(lines: DataFrame, tours: Sequence[str] = TOURS) -> DataFrame:
    """Filter landed lines to ``tours``, add the sort key and set missing-value markers to null."""
    ordered_lines = with_feed_order(
        lines.filter(col("tour").isin(*tours)), tours, ["line_id"]
    )
    return nullify_missing_markers(ordered_lines, FEED_COLUMNS)


def with_feed_order(
    lines: DataFrame, tours: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Add the sort key that defines load order: position in ``tours``, then ``order_columns``."""
    tour_no = array_position(lit(list(tours)), col("tour")).alias("tour_no")
    return lines.withColumn(ORDER, struct(tour_no, *order_columns))


def latest_match_lines(feed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the latest line for each non-null match key, selecting the key, ``line_id`` and ``columns``."""
    keyed_lines = select_columns(feed, [*MATCH_KEY, "line_id", *columns]).filter(
        all_not_null(MATCH_KEY)
    )
    if len(keyed_lines.columns) <= _NARROW_COLUMNS:
        return last_per_key(keyed_lines, MATCH_KEY, "line_id")
    keyed_lines = materialize_if_shuffled(keyed_lines)
    num_partitions = estimate_partitions(keyed_lines)
    latest = aggregate_high_cardinality(
        keyed_lines,
        MATCH_KEY,
        F.max("line_id").alias("line_id"),
        partitions=num_partitions,
    )
    if not num_partitions:
        return keyed_lines.join(
            disable_broadcast(latest.select("line_id")), "line_id", "left_semi"
        )
    # Spark would push a semi join below the repartition that sizes its tasks, so inner join to distinct ids instead.
    latest_ids = (
        latest.select("line_id").repartition(num_partitions, "line_id").distinct()
    )
    return join_with_partitions(
        keyed_lines, disable_broadcast(latest_ids), ["line_id"], "inner", num_partitions
    )


def match_results(feed: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Return match results with the match key, ``line_id``, ``day``, both source player ids and ``columns``."""
    return as_results(
        latest_match_lines(feed, ["tourney_date", "winner_id", "loser_id", *columns])
    )


def as_results(lines: DataFrame) -> DataFrame:
    """Parse ``tourney_date`` into ``day`` and keep lines with a valid date and two distinct source player ids."""
    dated_lines = lines.withColumn("day", compact_date("tourney_date")).drop(
        "tourney_date"
    )
    return dated_lines.filter("day IS NOT NULL AND winner_id <> loser_id")


def play_order() -> Column:
    """Return the chronological sort key for results. Non-integer match numbers sort last."""
    match_no = coalesce(integer("match_num"), lit(_NON_INTEGER_SORT_KEY))
    return struct("day", "tourney_id", match_no.alias("match_no"), "line_id")


def appearances(
    lines: DataFrame, passthrough_columns: Iterable[str] = (), **column_templates: str
) -> DataFrame:
    """Unpivot each line into two rows in one scan, with ``passthrough_columns``, ``won`` and one column per keyword.

    Each keyword's value is a source column name template, with ``{side}`` for the player's prefix (``winner`` or
    ``loser``) and ``{other}`` for the opponent's. ``{s}`` and ``{o}`` are the short prefixes used for serve counts.
    """
    side_structs = []
    for won, prefixes in _PREFIXES.items():
        fields = [
            f"`{template.format(**prefixes)}` AS `{name}`"
            for name, template in column_templates.items()
        ]
        side_structs.append(f"struct({won} AS won, {', '.join(fields)})")
    return lines.selectExpr(
        *passthrough_columns, f"inline(array({', '.join(side_structs)}))"
    )


def side_name() -> Column:
    """Return an appearance's ``side`` column: ``winner`` or ``loser``."""
    return when(col("won"), "winner").otherwise("loser").alias("side")


def wins_and_losses() -> list[Column]:
    """Return aggregate expressions that count ``wins`` and ``losses`` over appearances."""
    return [expr("count_if(won) AS wins"), expr("count_if(NOT won) AS losses")]
