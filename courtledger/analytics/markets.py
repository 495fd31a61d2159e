"""Betting market analytics: bookmaker accuracy and arbitrage detection.

A *market* is the set of valid quotes for one match and pair of players, with the lower source id first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least, struct, year

from courtledger.catalog import job
from courtledger.layout import MATCH_KEY
from courtledger.operators.dedup import last_per_key
from courtledger.operators.intervals import max_over_covering_intervals
from courtledger.operators.joins import lookup, lookup_all, disable_broadcast
from courtledger.operators.lineage import materialize_if_shuffled, stage
from courtledger.operators.ordering import with_global_row_number, with_lead
from courtledger.operators.skew import aggregate_high_cardinality, estimate_partitions
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import match_results

MARKET_KEY = (*MATCH_KEY, "first_id", "second_id")
PRICE_COLUMNS = ("first_price", "second_price")
# A smaller profit would be lost to commission and to price slippage while the bets are placed.
ARBITRAGE_COST_THRESHOLD = 0.99


def filter_valid_quotes(odds: DataFrame) -> DataFrame:
    """Keep pre-match quotes with no nulls, two different players and finite prices above 1."""
    valid_prices = " AND ".join(
        f"{name} > 1 AND {name} < double('inf')" for name in ("price_a", "price_b")
    )
    return (
        odds.dropna()
        .filter(f"player_a <> player_b AND quoted_at < starts_at AND {valid_prices}")
        .selectExpr(
            *MATCH_KEY,
            "least(player_a, player_b) AS first_id",
            "greatest(player_a, player_b) AS second_id",
            *("bookmaker", "quote_id", "quoted_at", "starts_at"),
            "if(player_a < player_b, price_a, price_b) AS first_price",
            "if(player_a < player_b, price_b, price_a) AS second_price",
        )
    )


def get_opening_closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return each bookmaker's ``opening`` and ``closing`` quote in each market."""
    sort_key = struct("quoted_at", "quote_id", *PRICE_COLUMNS)
    agg_exprs = F.min(sort_key).alias("opening"), F.max(sort_key).alias("closing")
    return aggregate_high_cardinality(quotes, [*MARKET_KEY, "bookmaker"], *agg_exprs)


def settled(
    df: DataFrame, feed: DataFrame, results: DataFrame | None = None
) -> DataFrame:
    """Inner join market rows to their match results, adding ``line_id``, ``day`` and ``first_won``.

    Pass ``results`` to reuse match results already computed from the feed.
    """
    outcomes = (match_results(feed) if results is None else results).selectExpr(
        *MATCH_KEY,
        "least(winner_id, loser_id) AS first_id",
        "greatest(winner_id, loser_id) AS second_id",
        *("line_id", "day", "winner_id < loser_id AS first_won"),
    )
    df = materialize_if_shuffled(df)
    return lookup(
        df,
        disable_broadcast(outcomes),
        MARKET_KEY,
        "inner",
        estimate_partitions(df, feed),
    )


def compute_accuracy_by_season(odds: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute margin, opening and closing log loss, and favourite and outsider payouts per bookmaker and season."""

    def implied_total_expr(quote: str) -> str:
        return f"(1 / {quote}.first_price + 1 / {quote}.second_price)"

    def price_expr(quote: str, use_first: str = "first_won") -> str:
        return f"if({use_first}, {quote}.first_price, {quote}.second_price)"

    winner_price = price_expr("closing")
    loser_price = price_expr("closing", "NOT first_won")
    metrics = {
        "mean_book": implied_total_expr("closing"),
        **{
            f"{quote}_log_loss": f"ln({price_expr(quote)} * {implied_total_expr(quote)})"
            for quote in ("opening", "closing")
        },
        "favourite_payback": f"CASE WHEN {winner_price} < {loser_price} THEN {winner_price} WHEN {winner_price} > {loser_price} THEN 0 END",
        "outsider_payback": f"CASE WHEN {winner_price} > {loser_price} THEN {winner_price} WHEN {winner_price} < {loser_price} THEN 0 END",
    }
    return (
        settled(get_opening_closing_quotes(filter_valid_quotes(odds)), feed)
        .groupBy("bookmaker", year("day").alias("season"))
        .agg(
            count("*").alias("markets"),
            *(F.expr(f"avg({expr}) AS {name}") for name, expr in metrics.items()),
        )
    )


def find_arbitrage_periods(
    odds: DataFrame, threshold: float = ARBITRAGE_COST_THRESHOLD
) -> DataFrame:
    """Find contiguous periods when backing both players at the best active prices costs less than ``threshold``.

    Quote start and end timestamps are numbered globally across markets. A quote then becomes an integer interval
    and a period a run of consecutive positions, so no step needs a whole market in one task.
    """
    cost = 1 / col("first_price") + 1 / col("second_price")
    quotes = filter_valid_quotes(odds)
    max_prices = quotes.groupBy(*MARKET_KEY).agg(
        *(F.max(price).alias(price) for price in PRICE_COLUMNS)
    )
    candidate_quotes = lookup(
        quotes,
        disable_broadcast(max_prices.filter(cost < threshold)),
        MARKET_KEY,
        "left_semi",
    )
    intervals = stage(_build_quote_intervals(candidate_quotes))

    boundaries = intervals.select(
        *MARKET_KEY, explode(array("quoted_at", "until")).alias("moment")
    ).distinct()
    timeline = with_global_row_number(boundaries, [*MARKET_KEY, "moment"], "position")
    position_lookups = [
        (
            disable_broadcast(timeline.toDF(*MARKET_KEY, time_col, position_col)),
            [*MARKET_KEY, time_col],
        )
        for time_col, position_col in (("quoted_at", "start"), ("until", "end"))
    ]
    best_prices = max_over_covering_intervals(
        lookup_all(intervals, *position_lookups).select("start", "end", *PRICE_COLUMNS),
        timeline,
        PRICE_COLUMNS,
    )

    # No quote is active at a market's last timestamp, so a run never crosses into the next market.
    runs = (
        with_global_row_number(
            best_prices.filter(cost < threshold), ["position"], "rank"
        )
        .groupBy(col("position") - col("rank"))
        .agg(
            F.min(struct("position", *PRICE_COLUMNS)).alias("opening"),
            (F.max("position") + 1).alias("end"),
            F.min(cost).alias("lowest_cost"),
        )
        .select("opening.*", "end", "lowest_cost")
    )
    return (
        runs.join(timeline.withColumnRenamed("moment", "opens_at"), "position")
        .join(timeline.selectExpr("position AS end", "moment AS closes_at"), "end")
        .select(*MARKET_KEY, "opens_at", "closes_at", *PRICE_COLUMNS, "lowest_cost")
    )


def _build_quote_intervals(quotes: DataFrame) -> DataFrame:
    """Keep each bookmaker's last quote per market and timestamp, valid ``until`` its next quote or the match start."""
    bookmaker_key = [*MARKET_KEY, "bookmaker"]
    deduped = last_per_key(quotes, [*bookmaker_key, "quoted_at"], "quote_id")
    with_next = with_lead(deduped, bookmaker_key, ["quoted_at"], "quoted_at", "next_at")
    return with_next.select(
        *MARKET_KEY,
        "quoted_at",
        least("starts_at", "next_at").alias("until"),
        *PRICE_COLUMNS,
    )


@job
def bookmaker_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each bookmaker's margin and accuracy by season, as a baseline for forecasts."""
    dataset = Dataset(spark, data_dir)
    return compute_accuracy_by_season(dataset.table("match_odds"), dataset.feed())


@job
def arbitrage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which backing both players in a match would guarantee a profit."""
    return find_arbitrage_periods(Dataset(spark, data_dir).table("match_odds"))
