"""Upserts, corrections and backfills from the feed, for rows that the insert-only loads never update."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    max_by,
    struct,
    when,
    xxhash64,
)

from courtledger.catalog import job
from courtledger.functions.cells import integer
from courtledger.layout import MATCH_KEY, MATCHES, MATCH_NAME_KEY, ORDER, PLAYERS
from courtledger.operators.columns import all_not_null, select_columns
from courtledger.operators.dedup import first_per_key
from courtledger.operators.joins import lookup, disable_broadcast
from courtledger.operators.lineage import materialize
from courtledger.operators.ordering import with_global_row_number
from courtledger.plans.builders import player_appearances
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import latest_match_lines
from courtledger.sources.tables import VersionedTable

log = logging.getLogger(__name__)

_SEED_COLUMNS = ("winner_seed", "loser_seed")


def get_source_lines(feed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the line each match was loaded from: the first in feed order per non-null ``MATCH_NAME_KEY``."""
    keyed_lines = select_columns(feed, [*MATCH_NAME_KEY, ORDER, *columns]).filter(
        all_not_null(MATCH_NAME_KEY)
    )
    return first_per_key(keyed_lines, MATCH_NAME_KEY, ORDER).drop(ORDER)


def merge_players(feed: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert players with their latest hand and latest parsable height from the feed.

    Nulls never overwrite existing values. Returns the ``outcome`` for each id: inserted, updated or unchanged.
    """
    arrival_order = struct("line_id", (~col("won")).alias("lost"))
    updates = (
        player_appearances(feed.drop(ORDER), ["line_id"])
        .filter(all_not_null(PLAYERS.key))
        .withColumn("ht", integer("ht"))
        .groupBy(*PLAYERS.key)
        .agg(
            max_by("hand", when(col("hand").isNotNull(), arrival_order)).alias(
                "new_hand"
            ),
            max_by("ht", when(col("ht").isNotNull(), arrival_order)).alias("new_ht"),
            F.min(arrival_order).alias("first_seen"),
        )
    )
    existing = table.read()
    new_values = {name: coalesce(f"new_{name}", name) for name in ("hand", "ht")}
    is_unchanged = new_values["hand"].eqNullSafe(col("hand")) & new_values[
        "ht"
    ].eqNullSafe(col("ht"))
    outcome = (
        when(col("id").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged = materialize(
        existing.join(updates, list(PLAYERS.key), "full").withColumns(
            {**new_values, "outcome": outcome}
        )
    )

    outcome_counts = [
        count_if(col("outcome") == name).alias(name)
        for name in ("inserted", "updated", "unchanged")
    ]
    stats = merged.agg(F.max("id").alias("highest_id"), *outcome_counts).first()
    new_players = merged.filter(col("id").isNull())
    merged = merged.filter(col("id").isNotNull()).unionByName(
        with_global_row_number(
            new_players, ["first_seen"], "id", after=stats.highest_id or 0
        )
    )
    if stats.inserted or stats.updated:
        table.replace(merged.select(*existing.columns))
    log.info(
        "players: %d inserted, %d updated, %d unchanged",
        stats.inserted,
        stats.updated,
        stats.unchanged,
    )
    return merged.select("id", "outcome")


def correct_scores(
    feed: DataFrame, table: VersionedTable, change_log: VersionedTable
) -> DataFrame:
    """Update each stored match's score from its latest feed line, provided the player names still match.

    Returns this run's changes. They are written to ``change_log`` before being applied, and reruns do not
    duplicate log entries.
    """
    latest_lines = latest_match_lines(
        feed, ["winner_name", "loser_name", "score"]
    ).filter(col("score").isNotNull())
    # The join key is unique on both sides, so the join cannot be skewed.
    join_key = [*MATCH_KEY, "winner_name", "loser_name"]
    matched_lines = get_source_lines(feed, MATCH_KEY).join(
        disable_broadcast(latest_lines), join_key
    )
    latest_scores = disable_broadcast(
        matched_lines.selectExpr(
            *MATCH_NAME_KEY, "score AS new_score", "line_id AS corrected_by"
        )
    )
    existing = table.read()
    changes = materialize(
        lookup(
            existing.selectExpr("id", *MATCH_NAME_KEY, "score AS old_score"),
            latest_scores,
            MATCH_NAME_KEY,
            "inner",
        )
        .filter(~col("new_score").eqNullSafe(col("old_score")))
        .select("id", "old_score", "new_score", "corrected_by")
    )
    if not changes.isEmpty():
        change_log.append_unseen(changes)
        joined = existing.join(changes.select("id", "new_score"), "id", "left")
        table.replace(
            joined.withColumn("score", coalesce("new_score", "score")).select(
                *existing.columns
            )
        )
    return changes


def restore_seeds(feed: DataFrame, table: VersionedTable) -> DataFrame:
    """Rewrite the matches table with both seed columns backfilled from each match's source line.

    Raises ``RuntimeError`` without writing if the row count or ids would change. Returns each id's ``source_line_id``.
    """
    existing = table.read().drop(*_SEED_COLUMNS)
    seeds = get_source_lines(feed, ["line_id", *_SEED_COLUMNS]).withColumns(
        {name: integer(name) for name in _SEED_COLUMNS}
    )
    backfilled = materialize(lookup(existing, disable_broadcast(seeds), MATCH_NAME_KEY))
    before, after = (
        _id_fingerprint(existing).union(_id_fingerprint(backfilled)).collect()
    )
    if before != after:
        raise RuntimeError(
            f"Restoring seeds would change the rows of {table.path}: {before} against {after}"
        )
    table.replace(
        backfilled.select(*existing.columns, *_SEED_COLUMNS),
        revision="without_draw_order",
    )
    return backfilled.selectExpr("id", "line_id AS source_line_id")


def _id_fingerprint(df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias("rows"), bit_xor(xxhash64("id")).alias("ids"))


@job
def upsert_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert player hands and heights from the feed, and return the players table with each row's outcome.

    The regular load never updates a player's initial values, even if they are null.
    """
    dataset = Dataset(spark, data_dir)
    table = dataset.table_copy(PLAYERS)
    outcomes = merge_players(dataset.feed(), table)
    return table.read().join(outcomes, "id")


@job
def apply_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upstream score corrections to the stored matches, and return the matches table.

    Corrected rows also include the previous score and the id of the feed line that changed it.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy([MATCHES])
    table = warehouse.table(MATCHES)
    changes = correct_scores(
        dataset.feed(), table, warehouse.side_table("score_changes")
    )
    return table.read().join(changes.drop("new_score"), "id", "left")


@job
def backfill_match_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the seeds that a migration dropped, and return them with their source line ids."""
    dataset = Dataset(spark, data_dir)
    table = dataset.table_copy(MATCHES)
    source_line_ids = restore_seeds(dataset.feed(), table)
    return (
        table.read()
        .select("id", *MATCHES.key, *_SEED_COLUMNS)
        .join(disable_broadcast(source_line_ids), "id")
    )
