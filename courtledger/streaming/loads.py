"""Streaming upserts of feed lines into the players and matches tables.

Each streamed row records its source line in ``first_line_id``. If a line with the same key and a lower id arrives
late, the row is updated with that line's values and keeps its id, so the tables do not depend on batch boundaries.
Rows written by any other process have no ``first_line_id`` and are never updated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from courtledger.catalog import job
from courtledger.layout import (
    LONG,
    MATCH_COLUMNS,
    MATCHES,
    MATCH_NAME_KEY,
    PLAYER_COLUMNS,
    PLAYERS,
    SIDES,
    TableSpec,
    schema_of,
)
from courtledger.operators.columns import all_not_null, add_missing_columns
from courtledger.operators.dedup import first_per_key
from courtledger.operators.joins import left_join_stored, lookup_all
from courtledger.operators.lineage import stage
from courtledger.operators.ordering import with_global_row_number
from courtledger.plans.builders import (
    prefix_with_side,
    player_appearances,
    with_player_ids,
)
from courtledger.plans.loader import typed
from courtledger.sources.dataset import Dataset
from courtledger.sources.tables import VersionedTable
from courtledger.sources.warehouse import ParquetWarehouse
from courtledger.streaming.batches import MicroBatch, start_stream
from courtledger.streaming.replay import replay_feed

UNRESOLVED_LINES = "unresolved_lines"

_PROVENANCE_SCHEMA = schema_of(first_line_id=LONG)


def keep_players_current(
    feed: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert players from a streaming feed, deduplicated by name and country. Non-integer heights become null."""

    def process_batch(batch: MicroBatch) -> None:
        table = warehouse.table(PLAYERS)
        if not batch.is_in(table):
            valid_appearances = player_appearances(batch.rows, ["line_id"]).filter(
                all_not_null(PLAYERS.key)
            )
            first_appearances = first_per_key(
                valid_appearances, PLAYERS.key, struct("line_id", ~col("won"))
            )
            _upsert_first_lines(
                typed(first_appearances, PLAYERS), table, PLAYERS, batch
            )

    return start_stream(
        feed.select("line_id", *PLAYER_COLUMNS), checkpoint, process_batch, every
    )


def keep_matches_current(
    feed: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert deduplicated matches from a streaming feed, and quarantine lines with no resolvable match key."""

    def process_batch(batch: MicroBatch) -> None:
        matches_table = warehouse.table(MATCHES)
        unresolved_table = warehouse.side_table(UNRESOLVED_LINES)
        if batch.is_in(matches_table):
            return
        lines = stage(batch.rows)
        players = warehouse.table(PLAYERS).read()
        if not batch.is_in(unresolved_table):
            unresolved_table.append(
                _find_unresolved_lines(lines, players), **batch.receipt
            )
        # Each player id has one name, so the first line per name pair is also the first for every key it resolves to.
        first_lines = first_per_key(
            lines.filter(all_not_null(MATCH_NAME_KEY)), MATCH_NAME_KEY, "line_id"
        )
        resolved_lines = with_player_ids(first_lines, players).filter(
            all_not_null(MATCHES.key)
        )
        _upsert_first_lines(
            resolved_lines.select("line_id", *MATCHES.attributes),
            matches_table,
            MATCHES,
            batch,
        )

    return start_stream(
        feed.select("line_id", "tour", *MATCH_COLUMNS), checkpoint, process_batch, every
    )


def _find_unresolved_lines(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Return lines with no resolvable match key and the ``reason``. Names are deduplicated to avoid join fan-out."""
    names = players.selectExpr("name", "true AS known").distinct()
    reason = (
        when(col("tourney_id").isNull(), "no_tourney_id")
        .when(col("winner_known").isNull(), "unknown_winner")
        .when(col("loser_known").isNull(), "unknown_loser")
    )
    joined = lookup_all(
        lines,
        *(
            (prefix_with_side(names, side, names.columns), f"{side}_name")
            for side in SIDES
        ),
    )
    return joined.select(*lines.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def _upsert_first_lines(
    first_lines: DataFrame, table: VersionedTable, spec: TableSpec, batch: MicroBatch
) -> None:
    """Insert new keys and update streamed rows that came from a higher line id, in a single commit."""
    existing = add_missing_columns(table.read(), _PROVENANCE_SCHEMA)
    changes = stage(
        left_join_stored(
            first_lines, existing.select(*spec.key, "id", "first_line_id"), spec.key
        )
        .filter("id IS NULL OR line_id < first_line_id")
        .selectExpr(*spec.columns, "line_id AS first_line_id")
    )
    max_id = existing.agg(F.max("id")).first()[0] or 0
    inserts = with_global_row_number(
        changes.filter("id IS NULL"), ["first_line_id", *spec.key], "id", after=max_id
    )
    updates = changes.filter("id IS NOT NULL")
    if updates.isEmpty():
        table.append(inserts, **batch.receipt)
    else:
        table.delete_and_append(
            updates.select("id"), updates.unionByName(inserts), **batch.receipt
        )


@job
def stream_load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream into the players table, and return the table with new rows flagged as ``added``."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy([PLAYERS])
    lines = dataset.table("match_feed").select("line_id", "tour", *PLAYER_COLUMNS)
    replay_feed(
        lines,
        lambda feed, checkpoint: keep_players_current(feed, warehouse, checkpoint),
    )
    players = add_missing_columns(warehouse.table(PLAYERS).read(), _PROVENANCE_SCHEMA)
    return players.selectExpr(
        *PLAYERS.columns, "first_line_id IS NOT NULL AS added", "first_line_id"
    )


@job
def stream_load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream into the matches table, and return the inserted matches."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy([PLAYERS, MATCHES])
    lines = dataset.table("match_feed").select("line_id", "tour", *MATCH_COLUMNS)
    replay_feed(
        lines,
        lambda feed, checkpoint: keep_matches_current(feed, warehouse, checkpoint),
    )
    return add_missing_columns(
        warehouse.table(MATCHES).read(), _PROVENANCE_SCHEMA
    ).filter("first_line_id IS NOT NULL")
