"""Derive player, tournament and match rows from feed lines.

The builders accept string or typed columns and preserve raw values. If the input has the feed's ordering column,
each distinct row keeps the position of its first occurrence, which determines the row that a load inserts.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from courtledger.functions.cells import compact_date
from courtledger.layout import (
    MATCH_COLUMNS,
    ORDER,
    PLAYER_ATTRIBUTES,
    PLAYER_COLUMNS,
    SIDES,
    TOURNAMENT_COLUMNS,
)
from courtledger.operators.columns import select_columns, require_columns
from courtledger.operators.dedup import distinct_in_order, pre_deduplicate
from courtledger.operators.joins import replicate_hot_keys, lookup, lookup_all, add_salt
from courtledger.operators.lineage import materialize_if_shuffled
from courtledger.operators.skew import (
    SALTS_PER_PARTITION,
    is_hot_key,
    find_hot_keys,
    hot_keys_of_each,
)
from courtledger.session import shuffle_partitions
from courtledger.sources.feed import appearances

_NAME_COLUMNS = tuple(f"{side}_name" for side in SIDES)
_SALT_COLUMNS = tuple(f"_{side}_slice" for side in SIDES)
# Columns that ``build_match_candidates`` may partition by. All are functionally dependent on the match key.
CANDIDATE_PARTITION_COLUMNS = (*_NAME_COLUMNS, *_SALT_COLUMNS)


def select_side_players(
    lines: DataFrame, side: str, extra_cols: Iterable[str] = ()
) -> DataFrame:
    """Select the winner or loser columns of each line, removing the side prefix."""
    rename_map = {f"{side}_{name}": name for name in PLAYER_ATTRIBUTES}
    return select_columns(lines, [*extra_cols, *rename_map]).withColumnsRenamed(
        rename_map
    )


def player_appearances(lines: DataFrame, extra_cols: Iterable[str] = ()) -> DataFrame:
    """Unpivot each line into one row per player. In load order, all of a tour's winners precede its losers."""
    require_columns(lines.columns, PLAYER_COLUMNS)
    dtypes = dict(lines.dtypes)
    mismatched_attrs = [
        name
        for name in PLAYER_ATTRIBUTES
        if dtypes[f"winner_{name}"] != dtypes[f"loser_{name}"]
    ]
    cols_to_cast = [f"{side}_{name}" for side in SIDES for name in mismatched_attrs]
    lines = lines.withColumns({name: col(name).cast("string") for name in cols_to_cast})

    attributes = {name: f"{{side}}_{name}" for name in PLAYER_ATTRIBUTES}
    if ORDER not in dtypes:
        return appearances(lines, extra_cols, **attributes)
    tour_field, *arrival_fields = (
        f"{ORDER}.{name}" for name in lines.schema[ORDER].dataType.fieldNames()
    )
    sort_key = struct(tour_field, (~col("won")).alias("lost"), *arrival_fields)
    return appearances(lines, [*extra_cols, ORDER], **attributes).withColumn(
        ORDER, sort_key
    )


def player_rows(lines: DataFrame) -> DataFrame:
    """Return the distinct (name, hand, ht, ioc) rows across both sides. A player may have several rows."""
    return _distinct(player_appearances(lines), PLAYER_ATTRIBUTES, recurring=True)


def tournament_rows(lines: DataFrame) -> DataFrame:
    """Return the distinct rows of the six tournament columns, adding a start timestamp at midnight on the date."""
    start_ts = compact_date("tourney_date").cast("timestamp_ntz")
    return _distinct(lines, TOURNAMENT_COLUMNS, recurring=True).withColumn(
        "tourney_start_date", start_ts
    )


def match_rows(lines: DataFrame, extra_cols: Iterable[str] = ()) -> DataFrame:
    """Return the distinct combinations of tournament id, score, and each side's seed, entry and name."""
    return _distinct(lines, list(dict.fromkeys([*extra_cols, *MATCH_COLUMNS])))


def prefix_with_side(
    players: DataFrame, side: str, columns: Iterable[str] = ("id", "name", "ioc")
) -> DataFrame:
    """Select player columns and prefix them with the match side, e.g. ``winner_id``."""
    return players.selectExpr(*(f"{name} AS {side}_{name}" for name in columns))


def with_player_ids(
    matches: DataFrame, players: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Add each side's stored id and country, joining on exact name only.

    Unmatched names produce nulls. Names shared by several players fan out to one row per candidate pair.
    """
    return lookup_all(
        matches,
        *((prefix_with_side(players, side), f"{side}_name") for side in sides),
        fans_out=True,
    )


def with_tournament_ids(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Add the stored tournament's id as ``tournament_id``, or null if the tournament is not found."""
    return lookup(
        matches,
        tournaments.selectExpr("id AS tournament_id", "tourney_id"),
        "tourney_id",
    )


def enrich_matches(
    matches: DataFrame,
    players: DataFrame,
    tournaments: DataFrame,
    player_columns: Sequence[str],
    tournament_columns: Sequence[str],
) -> DataFrame:
    """Enrich stored matches with columns from both players and the tournament. Unmatched keys produce nulls."""
    player_lookups = [
        (prefix_with_side(players, side, ["id", *player_columns]), f"{side}_id")
        for side in SIDES
    ]
    tournament_lookup = tournaments.withColumnRenamed("id", "tournament_id").select(
        "tourney_id", *tournament_columns
    )
    prefixed_cols = [f"{side}_{name}" for side in SIDES for name in player_columns]
    enriched_df = lookup_all(
        matches, *player_lookups, (tournament_lookup, "tourney_id")
    )
    return enriched_df.select(*matches.columns, *prefixed_cols, *tournament_columns)


def build_match_candidates(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Build the match load's input: the ``match_rows`` of ordered lines, one per pair of players matched by name.

    The lines are shuffled once per name column and deduplicated in the process. Hot names are salted so that the
    rows of a match stay co-located, which lets the load find each key's first row without another shuffle.
    """
    lines = materialize_if_shuffled(select_columns(lines, [*MATCH_COLUMNS, ORDER]))
    num_salts = SALTS_PER_PARTITION * shuffle_partitions(lines.sparkSession)
    hot_winners, hot_losers = hot_keys_of_each(
        lines, [[name] for name in _NAME_COLUMNS]
    )
    if hot_winners:
        # Salting cannot spread duplicates of the same line, so deduplicate them map-side.
        is_hot = is_hot_key("winner_name", hot_winners)
        lines = lines.filter(~is_hot).unionByName(match_rows(lines.filter(is_hot)))

    def prepare_join(
        df: DataFrame, side: str, hot_hashes: Sequence[int], *salt_by: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        name_col = f"{side}_name"
        salt_col = f"_{side}_slice"
        lookup_df = prefix_with_side(players, side)
        if not hot_hashes:
            return df, lookup_df, [name_col]
        salt_args = (
            f"try_cast({name_col} AS {dict(df.dtypes)[name_col]})",
            hot_hashes,
            num_salts,
            salt_col,
        )
        return (
            add_salt(df, *salt_args, ["tourney_id", *_NAME_COLUMNS, *salt_by]),
            replicate_hot_keys(lookup_df, *salt_args),
            [name_col, salt_col],
        )

    matches, winners, join_key = prepare_join(lines, "winner", hot_winners)
    matches = match_rows(matches.repartition(*join_key), join_key).join(
        winners, join_key, "left"
    )
    matches, losers, join_key = prepare_join(
        matches, "loser", hot_losers + find_hot_keys(players, ["name"]), "winner_id"
    )
    return matches.join(losers, join_key, "left").withColumn(
        ORDER, struct(f"{ORDER}.*", "winner_id", "loser_id")
    )


def _distinct(
    lines: DataFrame, columns: Sequence[str], recurring: bool = False
) -> DataFrame:
    require_columns(lines.columns, columns)
    if ORDER in lines.columns:
        return distinct_in_order(
            pre_deduplicate(lines, columns, ORDER) if recurring else lines,
            columns,
            ORDER,
        )
    return lines.select(*columns).distinct()
