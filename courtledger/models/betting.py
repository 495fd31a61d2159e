"""Value bet selection and backtesting from win forecasts and bookmaker odds."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    sqrt,
    struct,
    try_divide,
    year,
)

from courtledger.analytics.markets import (
    MARKET_KEY,
    get_opening_closing_quotes,
    settled,
    filter_valid_quotes,
)
from courtledger.catalog import job
from courtledger.models.winner import (
    forecast_winners,
    build_match_features,
    build_typed_results,
)
from courtledger.operators.dedup import last_per_key
from courtledger.operators.joins import lookup, disable_broadcast
from courtledger.operators.lineage import materialize, materialize_if_shuffled
from courtledger.operators.skew import aggregate_high_cardinality, estimate_partitions
from courtledger.sources.dataset import Dataset
from courtledger.sources.storage import scratch_folder

log = logging.getLogger(__name__)

# A quote this far from the market's mean implied probability has its players swapped and would not be honoured.
_MISQUOTE_GAP = 0.15


def get_closing_odds(
    odds: DataFrame, feed: DataFrame, known_results: DataFrame | None = None
) -> DataFrame:
    """Return each bookmaker's last pre-match odds for each result, excluding obvious misquotes.

    In-play odds are ignored because they leak the outcome. ``known_results`` is passed through to ``settled``.
    """
    odds_columns = (
        "closing.first_price AS first_odds",
        "closing.second_price AS second_odds",
    )
    closing = materialize(
        get_opening_closing_quotes(filter_valid_quotes(odds)).selectExpr(
            *MARKET_KEY, "bookmaker", *odds_columns
        )
    )
    implied_prob = expr("second_odds / (first_odds + second_odds)")
    num_partitions = estimate_partitions(closing)
    consensus = aggregate_high_cardinality(
        closing,
        MARKET_KEY,
        avg(implied_prob).alias("consensus"),
        partitions=num_partitions,
    )
    with_consensus = lookup(
        closing, disable_broadcast(consensus), MARKET_KEY, partitions=num_partitions
    )
    valid_quotes = with_consensus.filter(
        F.abs(implied_prob - col("consensus")) < _MISQUOTE_GAP
    )
    return settled(valid_quotes, feed, known_results).select(
        "line_id", "bookmaker", "first_odds", "second_odds"
    )


def find_value_bets(
    forecasts: DataFrame,
    odds: DataFrame,
    min_edge: float = 0.05,
    kelly_fraction: float = 0.25,
) -> DataFrame:
    """Return the bets whose ``edge`` (expected profit per unit staked) is at least ``min_edge``.

    ``forecasts`` is the output of ``forecast_winners``. ``odds`` has ``line_id``, ``bookmaker`` and the decimal
    ``first_odds`` and ``second_odds``. Each match gets at most one bet, at the best available odds. ``stake`` is
    ``kelly_fraction`` of the full Kelly stake on a bankroll of 1. The match outcome affects only ``profit``, never
    selection or sizing.
    """
    odds = materialize_if_shuffled(odds)
    candidate_bets = (
        lookup(
            odds,
            disable_broadcast(forecasts),
            "line_id",
            "inner",
            estimate_partitions(odds, forecasts),
        )
        .selectExpr(
            "line_id",
            "day",
            "bookmaker AS odds_source",
            "stack(2, first_id, second_id, p_first, first_odds, first_won,"
            " second_id, first_id, 1 - p_first, second_odds, NOT first_won)"
            " AS (backed_id, opponent_id, chance, odds, won)",
        )
        .withColumn("edge", col("chance") * col("odds") - 1)
        .filter((col("odds") > 1) & (col("odds") < float("inf")))
        .filter((col("edge") > 0) & (col("edge") >= min_edge))
    )
    return (
        last_per_key(
            candidate_bets, ["line_id"], struct("edge", "backed_id", "odds_source")
        )
        .withColumn("stake", kelly_fraction * col("edge") / (col("odds") - 1))
        .withColumn("profit", expr("if(won, stake * (odds - 1), -stake)"))
    )


def compute_bet_returns(
    bets: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's expected and actual return per unit staked, and its standard error under the model."""
    total_stake = F.sum("stake")
    variance = F.sum(
        (col("stake") * col("odds")) ** 2 * col("chance") * (1 - col("chance"))
    )
    return bets.groupBy(*group_columns).agg(
        count("*").alias("bets"),
        count_if("won").alias("bets_won"),
        total_stake.alias("staked"),
        F.sum("profit").alias("profit"),
        try_divide(F.sum(col("stake") * col("edge")), total_stake).alias(
            "expected_return"
        ),
        try_divide(F.sum("profit"), total_stake).alias("actual_return"),
        try_divide(sqrt(variance), total_stake).alias("standard_error"),
    )


@job
def select_value_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the winner model against closing odds, and return the selected bets with their profit.

    The model is trained only on seasons before 2023. The overall return is logged.
    """
    dataset = Dataset(spark, data_dir)
    feed = dataset.feed()
    results = build_typed_results(feed)
    forecasts = forecast_winners(
        build_match_features(feed, results), scratch_folder(spark, "winner_model")
    )
    bets = materialize(
        find_value_bets(
            forecasts, get_closing_odds(dataset.table("match_odds"), feed, results)
        )
    )
    log.info("Return of the value bets: %s", compute_bet_returns(bets).first().asDict())
    return bets


@job
def value_bet_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected value bet returns by season and by favourite versus underdog."""
    group_exprs = {"season": year("day"), "on_favourite": col("odds") < 2}
    return compute_bet_returns(
        select_value_bets(spark, data_dir).withColumns(group_exprs), list(group_exprs)
    )
