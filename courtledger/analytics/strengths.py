"""Iterative player ranking with PageRank and the Bradley-Terry model."""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, greatest, lit

from courtledger.analytics.stored_reports import exclude_self_matches
from courtledger.catalog import job
from courtledger.layout import MATCHES
from courtledger.operators.lineage import materialize
from courtledger.operators.loops import MessagePassingLoop
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances, wins_and_losses

_FLOOR, _DAMPING = 0.15, 0.85
_STEPS_PER_EXTRAPOLATION = 5
_MOMENTUM = 0.3
_MAX_LOG_STEP = 2
_MAX_PASSES = 1000


def _records(matches: DataFrame) -> DataFrame:
    return (
        appearances(exclude_self_matches(matches), node="{side}_id")
        .groupBy("node")
        .agg(*wins_and_losses())
    )


def compute_pagerank(matches: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Compute PageRank on the loser-to-winner graph, normalized to a mean of 1.

    The rank of dangling nodes (unbeaten players) is redistributed uniformly. This only rescales the solution,
    so the final normalization handles it. ``tolerance`` is a guaranteed error bound: if an iteration changes no
    score by more than a given fraction of ``_FLOOR``, every score's relative error is within that fraction.
    """
    match_edges = exclude_self_matches(matches).selectExpr(
        "loser_id AS sender", "winner_id AS receiver"
    )
    weighted_edges = materialize(
        match_edges.groupBy("sender", "receiver").agg(count("*").alias("games"))
    )
    loop = MessagePassingLoop(weighted_edges, weighted_edges.count())
    iterate_cols = [f"x{index}" for index in range(_STEPS_PER_EXTRAPOLATION + 1)]
    latest_col = iterate_cols[-1]
    edges = loop.edges()
    scores = loop.start(
        _records(matches).withColumns(dict.fromkeys(iterate_cols, lit(1.0)))
    )
    shift_exprs = [f"{curr} AS {prev}" for prev, curr in pairwise(iterate_cols)]
    update_exprs = [
        "wins",
        "losses",
        *shift_exprs,
        f"{_FLOOR}D + {_DAMPING}D * received AS {latest_col}",
    ]

    for _ in range(_MAX_PASSES):
        for _ in range(_STEPS_PER_EXTRAPOLATION):
            scores = loop.step(
                scores,
                edges,
                f"games * {latest_col} / losses",
                {"received": "heard"},
                update_exprs,
            )
        prev_expr, latest_expr = _build_extrapolation_exprs(scores, iterate_cols)
        scores = materialize(
            scores.withColumns(
                {iterate_cols[-2]: expr(prev_expr), latest_col: expr(latest_expr)}
            )
        )
        # Use less than half the tolerance because normalizing by the mean can double the error.
        if scores.filter(
            f"abs({latest_col} - {iterate_cols[-2]}) > {0.45 * tolerance * _FLOOR}D"
        ).isEmpty():
            converged = loop.finish(scores).withColumnRenamed("node", "player_id")
            normalized = greatest(
                col(latest_col) / converged.agg(avg(latest_col)).first()[0], lit(_FLOOR)
            )
            return converged.select(
                "player_id", "wins", "losses", normalized.alias("prestige")
            )
    raise RuntimeError("The prestige scores did not settle")


def _build_extrapolation_exprs(
    scores: DataFrame, iterate_cols: list[str]
) -> tuple[str, str]:
    """Build SQL for the minimum-residual combination of successive iterates and for its next iterate.

    This is reduced rank extrapolation. It halves the iteration count, as little rank flows between the tours.
    """
    deltas = [f"({curr} - {prev})" for prev, curr in pairwise(iterate_cols)]
    dot_products = scores.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a in deltas for b in deltas)
    ).first()
    gram = np.reshape(dot_products, (len(deltas), len(deltas)))
    ridge = 1e-12 * np.trace(gram) or 1.0
    weights = np.linalg.solve(gram / ridge + np.eye(len(deltas)), np.ones(len(deltas)))

    def build_weighted_sum(names: list[str]) -> str:
        return f"({' + '.join(f'{weight}D * {name}' for weight, name in zip(weights / weights.sum(), names))})"

    return build_weighted_sum(iterate_cols[:-1]), build_weighted_sum(iterate_cols[1:])


def fit_bradley_terry(matches: DataFrame, tolerance: float = 0.018) -> DataFrame:
    """Fit a Bradley-Terry strength per player, where strength s beats strength t with probability s / (s + t).

    A prior of one win and one loss against strength 1 keeps every strength finite. At the optimum, a player's
    wins and losses balance when each is weighted by the probability of the opposite outcome. All players are
    updated simultaneously using Newton steps with momentum, until each ``expected_wins`` is within the relative
    ``tolerance`` of ``wins + 1``.
    """
    head_to_head = materialize(
        appearances(
            exclude_self_matches(matches), receiver="{side}_id", sender="{other}_id"
        )
        .groupBy("sender", "receiver")
        .agg(expr("count_if(won) AS beat"), expr("count_if(NOT won) AS lost_to"))
    )
    loop = MessagePassingLoop(head_to_head, head_to_head.count())
    edges = loop.edges()
    state = loop.start(
        _records(matches).selectExpr(
            "*", "(wins + 1) / (losses + 1) AS trial", "0D AS last_step"
        )
    )

    for _ in range(_MAX_PASSES):
        state = loop.step(state, edges, "trial", *_build_newton_step_exprs())
        if state.filter(
            f"abs(expected_wins / (wins + 1) - 1) > {tolerance}D"
        ).isEmpty():
            return loop.finish(state).selectExpr(
                "node AS player_id", "wins", "losses", "strength", "expected_wins"
            )
    raise RuntimeError("The strengths did not settle")


def _build_newton_step_exprs() -> tuple[dict[str, str], list[str]]:
    """Build the sum and state expressions that evaluate each player's ``trial`` strength and update it."""
    win_prob = "trial / (trial + heard)"
    loss_prob = "heard / (trial + heard)"
    sum_exprs = {
        "real_wins": f"beat * {loss_prob}",
        "real_losses": f"lost_to * {win_prob}",
        "win_slope": f"beat * {win_prob} * {loss_prob}",
        "loss_slope": f"lost_to * {win_prob} * {loss_prob}",
    }

    # Weighted wins and losses including the prior, and the rate at which their log ratio falls with log strength.
    weighted_wins = "(real_wins + 1 / (trial + 1))"
    weighted_losses = "(real_losses + trial / (trial + 1))"
    prior_slope = "trial / (trial + 1) / (trial + 1)"
    slope = f"((win_slope + {prior_slope}) / {weighted_wins} + (loss_slope + {prior_slope}) / {weighted_losses})"

    # Update in log space to keep the strength positive.
    raw_step = (
        f"ln({weighted_wins} / {weighted_losses}) / {slope} + {_MOMENTUM}D * last_step"
    )
    step = f"least(greatest({raw_step}, -{_MAX_LOG_STEP}), {_MAX_LOG_STEP})"
    outputs = [
        "wins",
        "losses",
        "trial AS strength",
        f"wins + 1 - {weighted_wins} + {weighted_losses} AS expected_wins",
    ]
    return sum_exprs, [
        *outputs,
        f"trial * exp({step}) AS trial",
        f"{step} AS last_step",
    ]


@job
def player_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored players with PageRank, so that wins over highly scored players count for more."""
    return compute_pagerank(Dataset(spark, data_dir).stored(MATCHES))


@job
def paired_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored player's Bradley-Terry strength, which gives the win probability for any pairing."""
    return fit_bradley_terry(Dataset(spark, data_dir).stored(MATCHES))
