"""Imputation of match durations and player heights missing from the feed and the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    try_divide,
    when,
)

from courtledger.catalog import job
from courtledger.functions import scores
from courtledger.functions.cells import integer, whole_number
from courtledger.layout import PLAYERS
from courtledger.models.regression import feature_array, row_use, with_estimates
from courtledger.models.winner import FORECAST_FROM
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances, match_results

PLAUSIBLE_MINUTES = (1, 720)
PLAUSIBLE_HEIGHTS = (120, 230)
# Nobody has served even 500 points in a match, so a count above this is a data error that would distort career totals.
MAX_PLAUSIBLE_POINTS = 999

_SURFACES = ("clay", "grass", "carpet")
_POINTS_PER_GAME = (3, 15)
# Prior rates per service point, and the prior's weight (a pseudo-count of points) when smoothing a player's rates.
_TYPICAL_SERVE_RATES = {
    "ace": 0.06,
    "df": 0.04,
    "1stin": 0.61,
    "1stwon": 0.43,
    "2ndwon": 0.19,
}
_PRIOR_POINTS = 200


def _null_if_out_of_range(value: Column, bounds: tuple[int, int]) -> Column:
    return when(value.between(*bounds), value)


def match_minutes(feed: DataFrame, test_start_date: str = FORECAST_FROM) -> DataFrame:
    """Return each result's known and estimated minutes, training on results before ``test_start_date``.

    Points served is the best predictor and is used when consistent with the score. Otherwise the model falls back
    to the game count.
    """

    def add_games(acc: Column, set_text: Column) -> Column:
        fields = scores.parse_set_fields(set_text)
        return acc + when(fields["match_tiebreak"], 1).otherwise(
            fields["winner_games"] + fields["loser_games"]
        )

    games, points = col("games"), col("points")
    points_served = whole_number("w_svpt") + whole_number("l_svpt")
    results = (
        match_results(
            feed, ["minutes", "score", "surface", "best_of", "w_svpt", "l_svpt"]
        )
        .withColumn(
            "known_minutes",
            _null_if_out_of_range(integer("minutes"), PLAUSIBLE_MINUTES),
        )
        .withColumn("sets", scores.set_texts("score"))
        .withColumn("games", coalesce(aggregate("sets", lit(0), add_games), lit(0)))
        .withColumn(
            "points",
            when(
                try_divide(points_served, games).between(*_POINTS_PER_GAME),
                points_served,
            ),
        )
    )
    best_of_five = integer("best_of") == 5
    pace_indicators = [
        col("tour") == "atp",
        best_of_five,
        *(col("surface").rlike(f"(?i){name}") for name in _SURFACES),
    ]
    features = [
        games,
        points,
        array_size("sets"),
        regexp_count("score", lit(r"\(")),
        col("score").contains("["),
        points.isNull(),
        games == 0,
        (games == 0) & best_of_five,
        *(when(condition, games) for condition in (points.isNull(), *pace_indicators)),
    ]
    split_column = row_use(
        "known_minutes", col("day") >= lit(test_start_date).cast("date")
    )
    model_input = results.select(
        "line_id", split_column, "known_minutes", feature_array(features)
    )
    return with_estimates(
        model_input, "known_minutes", "estimated_minutes", PLAUSIBLE_MINUTES
    )


def player_heights(players: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each stored player's known height and an estimate based only on tour and serve features.

    Every player gets an estimate. Players whose id is a multiple of five are held out as the test set. A player's
    serve statistics for a match are excluded if any count exceeds the points served, or if the points served
    exceed ``MAX_PLAUSIBLE_POINTS``.
    """
    serve_columns = {name: f"{{s}}_{name}" for name in ("svpt", *_TYPICAL_SERVE_RATES)}
    constraints = [
        f"svpt <= {MAX_PLAUSIBLE_POINTS}",
        *(f"`{name}` <= svpt" for name in _TYPICAL_SERVE_RATES),
    ]
    is_valid = expr(" AND ".join(constraints))
    totals = [F.sum(when(is_valid, col(name))).alias(name) for name in serve_columns]
    career_stats = (
        appearances(
            feed, ["tour"], name="{side}_name", ioc="{side}_ioc", **serve_columns
        )
        .withColumns({name: whole_number(name) for name in serve_columns})
        .groupBy(*PLAYERS.key)
        .agg(expr("avg(int(tour = 'atp')) AS atp"), *totals)
    )
    smoothed_deviations = [
        (col(name) - prior_rate * col("svpt")) / (col("svpt") + _PRIOR_POINTS)
        for name, prior_rate in _TYPICAL_SERVE_RATES.items()
    ]
    observed_weight = col("svpt") / (col("svpt") + _PRIOR_POINTS)
    features = [
        col("atp"),
        col("atp").isNull(),
        observed_weight,
        observed_weight * col("atp"),
        *smoothed_deviations,
    ]
    model_input = (
        players.join(career_stats, list(PLAYERS.key), "left")
        .withColumn("known_ht", _null_if_out_of_range(col("ht"), PLAUSIBLE_HEIGHTS))
        .select(
            "id",
            row_use("known_ht", col("id") % 5 == 0),
            "known_ht",
            feature_array(features),
        )
    )
    return with_estimates(model_input, "known_ht", "estimated_ht", PLAUSIBLE_HEIGHTS)


@job
def estimate_match_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duration of every result from its score and points served, to impute missing durations."""
    return match_minutes(Dataset(spark, data_dir).feed())


@job
def estimate_player_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the height of every stored player from tour and serve statistics, to impute missing heights."""
    dataset = Dataset(spark, data_dir)
    return player_heights(dataset.stored(PLAYERS), dataset.feed())
