"""Compute each entrant's exact probability of winning a knockout draw under a rank-based match model.

An entrant wins a match with probability ``opponent_rank / (rank + opponent_rank)``, or 0.5 if either is unranked.
Draws are replayed from first round to final: normal draws within one task, oversized draws with joins per round.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nvl

from courtledger.analytics.careers import build_draw_trees, get_knockout_results
from courtledger.catalog import job
from courtledger.functions.cells import positive_integer
from courtledger.operators.joins import lookup, lookup_all, disable_broadcast
from courtledger.operators.lineage import stage
from courtledger.shipping import ship_package
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances, side_name

MATCHES_PER_TASK = 2048

_ENTRANT_COLUMNS = ("line_id", "won", "source_id", "root_line_id", "entry_rank", "hops")
_PAIRING_BATCH_SIZE = 100_000


def compute_title_probabilities(
    feed: DataFrame, matches_per_task: int = MATCHES_PER_TASK
) -> DataFrame:
    """Return one row per entrant (a match side with no feeder match) for each draw that ends in a final."""
    knockouts = get_knockout_results(feed, ["winner_rank", "loser_rank"])
    matches = stage(
        build_draw_trees(knockouts)
        .filter("reaches_final")
        .join(disable_broadcast(knockouts), "line_id")
    )
    draw_sizes = matches.groupBy("root_line_id").agg(
        count("*").alias("matches"), F.max("hops").alias("depth")
    )
    large_draws = stage(draw_sizes.filter(col("matches") > matches_per_task))
    probs = _replay_by_draw(lookup(matches, large_draws, "root_line_id", "left_anti"))
    if (depth := large_draws.agg(F.max("depth")).first()[0]) is not None:
        probs = probs.unionByName(
            _replay_by_round(
                stage(lookup(matches, large_draws, "root_line_id", "left_semi")), depth
            )
        )
    wins_needed = (col("hops") + 1).alias("wins_needed")
    return probs.select(
        "line_id",
        side_name(),
        "source_id",
        "root_line_id",
        "entry_rank",
        wins_needed,
        "title_chance",
        "champion",
    )


def _explode_sides(matches: DataFrame) -> DataFrame:
    tree_columns = ["line_id", "next_line_id", "root_line_id", "hops"]
    sides = appearances(
        matches, tree_columns, source_id="{side}_id", entry_rank="{side}_rank"
    )
    return sides.withColumn("entry_rank", positive_integer("entry_rank"))


def _replay_by_draw(matches: DataFrame) -> DataFrame:
    sides = _explode_sides(
        matches.repartition("root_line_id").sortWithinPartitions("root_line_id")
    )
    schema = sides.selectExpr(
        *_ENTRANT_COLUMNS, "0D AS title_chance", "false AS champion"
    ).schema.toNullable()
    ship_package(sides.sparkSession)
    return sides.mapInArrow(_replay_draw_batches, schema)


def _rebatch_by_draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no draw spans two batches. The input must be sorted by draw."""
    buffered = []
    for batch in filter(len, batches):
        sides = pa.concat_batches([*buffered, batch])
        draw_ids = sides["root_line_id"].to_numpy()
        if last_draw_start := int(np.searchsorted(draw_ids, draw_ids[-1])):
            yield sides[:last_draw_start]
        buffered = [sides[last_draw_start:]]
    yield from buffered


def _replay_draw_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay all draws in each batch together, round by round. Rows must come in (winner, loser) pairs.

    An entrant's slot is the row index of the match side they have reached.
    """
    for sides in _rebatch_by_draw(batches):
        next_slots = _get_next_slots(sides)
        hops = sides["hops"].to_numpy()
        slots = np.delete(np.arange(len(sides)), next_slots[hops[::2] > 0])
        slots = slots[np.argsort(-hops[slots], kind="stable")]
        entrants = sides.select(_ENTRANT_COLUMNS).take(slots)
        ranks = entrants["entry_rank"].to_numpy(zero_copy_only=False) * 1.0
        probs = np.ones(len(slots))
        unbeaten = np.ones(len(slots), bool)
        for n_entered in np.cumsum(np.bincount(hops[slots])[::-1]):
            probs[:n_entered] *= _compute_advance_probabilities(
                slots[:n_entered], ranks[:n_entered], probs[:n_entered]
            )
            unbeaten[:n_entered] &= slots[:n_entered] % 2 == 0
            slots[:n_entered] = next_slots[slots[:n_entered] // 2]
        yield entrants.append_column("title_chance", pa.array(probs)).append_column(
            "champion", pa.array(unbeaten)
        )


def _get_next_slots(sides: pa.RecordBatch) -> np.ndarray:
    """Return the slot each match's winner advances to. The winner of a final keeps the same slot."""
    winners = sides.filter(sides["won"])
    next_match_idx = pc.index_in(
        pc.coalesce(winners["next_line_id"], winners["line_id"]), winners["line_id"]
    )
    loses_next = pc.not_equal(
        winners["source_id"].take(next_match_idx), winners["source_id"]
    )
    return 2 * next_match_idx.to_numpy() + loses_next.to_numpy(zero_copy_only=False)


def _compute_advance_probabilities(
    slots: np.ndarray, ranks: np.ndarray, reach_probs: np.ndarray
) -> np.ndarray:
    """Return each entrant's probability of beating whichever opponent reaches the opposite slot."""
    slot_order = np.argsort(slots, kind="stable")
    starts, ends = (
        np.searchsorted(slots[slot_order], slots ^ 1, side)
        for side in ("left", "right")
    )
    opponent_counts = ends - starts
    advance_probs = np.empty(len(slots))
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(opponent_counts) // _PAIRING_BATCH_SIZE)) + 1
    )
    for chunk in np.split(np.arange(len(slots)), split_points):
        counts = opponent_counts[chunk]
        offsets = np.cumsum(counts) - counts
        opponents = slot_order[
            np.arange(counts.sum()) + np.repeat(starts[chunk] - offsets, counts)
        ]
        win_probs = np.nan_to_num(
            ranks[opponents] / (np.repeat(ranks[chunk], counts) + ranks[opponents]),
            nan=0.5,
        )
        advance_probs[chunk] = np.add.reduceat(
            win_probs * reach_probs[opponents], offsets
        )
    return advance_probs


def _replay_by_round(matches: DataFrame, depth: int) -> DataFrame:
    """Replay each round by joining every ``seat`` in a ``match`` to its possible opponents, aggregated by rank."""
    feeders = matches.filter("hops > 0").selectExpr(
        "next_line_id AS line_id", "winner_id AS source_id", "true AS fed"
    )
    sides = stage(
        _explode_sides(matches).join(
            disable_broadcast(feeders), ["line_id", "source_id"], "left"
        )
    )
    entrants = sides.filter("fed IS NULL").selectExpr(
        *_ENTRANT_COLUMNS,
        "1D AS title_chance",
        "true AS champion",
        "line_id AS match",
        "source_id AS seat",
    )
    winners = sides.filter("won").selectExpr(
        "line_id AS match", "source_id AS winning_seat", "next_line_id"
    )
    group_key = ("match", "seat", "rank")
    win_prob_sql = "if(rank > 0 AND rival_rank > 0, rival_rank / (double(rank) + rival_rank), 0.5D)"
    active = entrants.filter(lit(False))
    for hops in range(depth, -1, -1):
        active = active.union(entrants.filter(col("hops") == hops)).withColumn(
            "rank", nvl("entry_rank", lit(0))
        )
        rank_probs = stage(active.groupBy(*group_key).agg(F.sum("title_chance")))
        advance_probs = (
            lookup(
                rank_probs,
                disable_broadcast(
                    rank_probs.toDF("match", "rival_seat", "rival_rank", "present")
                ),
                "match",
            )
            .filter("seat <> rival_seat")
            .groupBy(*group_key)
            .agg(expr(f"sum(present * {win_prob_sql}) AS survives"))
        )
        active = stage(
            lookup_all(
                active, (advance_probs, group_key), (winners, "match")
            ).selectExpr(
                *_ENTRANT_COLUMNS,
                "title_chance * survives AS title_chance",
                "champion AND seat = winning_seat AS champion",
                "next_line_id AS match",
                "winning_seat AS seat",
            )
        )
    return active.drop("match", "seat")


@job
def title_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every knockout entrant's title probability using only the draw and the rankings."""
    return compute_title_probabilities(Dataset(spark, data_dir).feed())
