"""Running win-loss record and latest rank per player, from a stream in which later lines correct earlier ones.

An append-only ledger stores every accepted version of a match, along with the line it replaced. New results are
added to the standings incrementally. The latest day and rank cannot be retracted, so the few players affected by
a correction are recomputed from the ledger. A resend with unchanged content is not treated as a correction.

Each batch appends rows only for the players it affects. The table is compacted once enough batches accumulate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, struct
from pyspark.sql.streaming import StreamingQuery

from courtledger.catalog import job
from courtledger.functions.cells import integer
from courtledger.layout import DATE, INT, LONG, MATCH_KEY, TEXT, schema_of
from courtledger.operators.columns import union_all
from courtledger.operators.dedup import last_per_key
from courtledger.operators.joins import left_join_stored, lookup
from courtledger.operators.lineage import stage
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import (
    appearances,
    as_results,
    latest_match_lines,
    play_order,
)
from courtledger.sources.storage import scratch_folder
from courtledger.sources.tables import VersionedTable
from courtledger.streaming.batches import MicroBatch, start_stream
from courtledger.streaming.replay import replay_feed

_CONTENT_COLUMNS = (
    "tourney_date",
    "winner_id",
    "loser_id",
    "winner_rank",
    "loser_rank",
)
_LINE_COLUMNS = (*MATCH_KEY, *_CONTENT_COLUMNS)
_BATCHES_PER_COMPACTION = 50
_LEDGER_SCHEMA = schema_of(
    **dict.fromkeys(_LINE_COLUMNS, TEXT),
    line_id=LONG,
    replaced=schema_of(line_id=LONG, **dict.fromkeys(_CONTENT_COLUMNS, TEXT)),
    entry_no=LONG,
)
_STANDINGS_SCHEMA = schema_of(
    source_id=TEXT,
    wins=LONG,
    losses=LONG,
    last_day=DATE,
    last_ranked=schema_of(
        played=schema_of(day=DATE, tourney_id=TEXT, match_no=LONG, line_id=LONG),
        rank=INT,
    ),
    entry_no=LONG,
)


class Standings:
    """The standings table and its ledger, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = VersionedTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        self._table = VersionedTable(spark, f"{folder}/standings", _STANDINGS_SCHEMA)

    def read(self) -> DataFrame:
        """Return one row for each player with at least one result after corrections."""
        standings = _latest_standings(self._table.read()).filter("wins + losses > 0")
        return standings.withColumn("latest_rank", col("last_ranked.rank")).drop(
            "last_ranked"
        )

    def follow(
        self, feed: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that keeps the standings up to date from a streaming feed."""
        return start_stream(
            feed.select("line_id", *_LINE_COLUMNS), checkpoint, self._apply, every
        )

    def _apply(self, batch: MicroBatch) -> None:
        if not batch.is_in(self._ledger):
            self._ledger.append(self._accepted(batch.rows), **batch.receipt)
        if not batch.is_in(self._table):
            updates = self._changed().withColumn(
                "entry_no", lit(self._ledger.version).cast("long")
            )
            self._table.append(updates, entry_no=self._ledger.version, **batch.receipt)
        if len(self._table.folders) >= _BATCHES_PER_COMPACTION:
            self._table.replace(
                last_per_key(self._table.read(), ["source_id"], "entry_no")
            )

    def _accepted(self, lines: DataFrame) -> DataFrame:
        """Return the lines that are now the latest version of their match, with the prior version in ``replaced``."""
        latest_lines = latest_match_lines(lines, _LINE_COLUMNS)
        latest_version = F.max(struct("line_id", *_CONTENT_COLUMNS)).alias("replaced")
        current_versions = self._ledger.read().groupBy(*MATCH_KEY).agg(latest_version)
        return (
            left_join_stored(latest_lines, current_versions, MATCH_KEY)
            .filter("replaced IS NULL OR line_id > replaced.line_id")
            .withColumn("entry_no", lit(self._ledger.version + 1).cast("long"))
        )

    def _changed(self) -> DataFrame:
        """Return updated standings for the players in ledger entries not yet applied to the table."""
        is_resend = struct(*_CONTENT_COLUMNS) == col("replaced").dropFields("line_id")
        pending = self._ledger.read().filter(
            col("entry_no") > self._table.properties.get("entry_no", 0)
        )
        # A resend adds no wins or losses, but its higher line id can break a tie in play order.
        resends = _reset_counts(
            _as_standings(_result_appearances(pending.filter(is_resend)))
        )
        deltas = stage(
            _aggregate_standings(
                _as_standings(
                    _result_appearances(pending.filter("replaced IS NULL"))
                ).unionByName(resends)
            )
        )
        previous = _latest_standings(
            self._table.read().join(
                deltas.select("source_id"), "source_id", "left_semi"
            )
        )
        merged = _aggregate_standings(previous.unionByName(deltas))
        corrections = pending.filter(~is_resend)
        if corrections.isEmpty():
            return merged

        affected_players = stage(
            corrections.select(_explode_players()).dropna().distinct()
        )
        return merged.join(affected_players, "source_id", "left_anti").unionByName(
            self._recounted(affected_players)
        )

    def _recounted(self, players: DataFrame) -> DataFrame:
        """Recompute standings for ``players`` in a single ledger scan. A player may have no matches left."""
        player_entries = lookup(
            self._ledger.read().select("*", _explode_players()),
            players,
            "source_id",
            "left_semi",
        )
        entries = stage(player_entries.drop("source_id").distinct())
        replaced_ids = entries.select("replaced.line_id").dropna()
        results = lookup(
            _result_appearances(entries.join(replaced_ids, "line_id", "left_anti")),
            players,
            "source_id",
            "left_semi",
        )
        return _aggregate_standings(
            union_all([_as_standings(results), _reset_counts(players)])
        )


def _latest_standings(standings: DataFrame) -> DataFrame:
    return last_per_key(standings, ["source_id"], "entry_no").drop("entry_no")


def _result_appearances(entries: DataFrame) -> DataFrame:
    """Return a winner row and a loser row for each entry that is a valid result."""
    results = as_results(entries).withColumn("played", play_order())
    return appearances(
        results, ["line_id", "played"], source_id="{side}_id", rank="{side}_rank"
    )


def _explode_players() -> Column:
    """Explode an entry into one row per distinct player, including the players of the line it replaced."""
    player_ids = array(
        "winner_id", "loser_id", "replaced.winner_id", "replaced.loser_id"
    )
    return explode(array_distinct(player_ids)).alias("source_id")


def _reset_counts(standings: DataFrame) -> DataFrame:
    return standings.withColumns(dict.fromkeys(("wins", "losses"), lit(0).cast("long")))


def _as_standings(player_appearances: DataFrame) -> DataFrame:
    """Convert each player appearance to a single-match standings row."""
    return player_appearances.withColumn("rank", integer("rank")).selectExpr(
        "source_id",
        "bigint(won) AS wins",
        "bigint(NOT won) AS losses",
        "played.day AS last_day",
        "CASE WHEN rank IS NOT NULL THEN struct(played, rank) END AS last_ranked",
    )


def _aggregate_standings(standings: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("wins", "losses")]
    max_exprs = [F.max(name).alias(name) for name in ("last_day", "last_ranked")]
    return standings.groupBy("source_id").agg(*sum_exprs, *max_exprs)


@job
def stream_player_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream, and return each player's wins, losses and rank after all corrections."""
    standings = Standings(spark, scratch_folder(spark, "standings"))
    replay_feed(
        Dataset(spark, data_dir).table("match_feed").select("line_id", *_LINE_COLUMNS),
        standings.follow,
    )
    return standings.read()
