"""Forecast match winners from rankings and the results of earlier days.

The two players are ordered by source id. Every feature is the first player's value minus the second's and the
model has no intercept, so a player's side in the source row (winner or loser) cannot leak into the forecast.
"""

import logging
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    signum,
    when,
    year,
    zip_with,
)
from pyspark.sql.types import ArrayType

from courtledger.analytics.form import FORM_SCOPES, estimate_form_partitions, with_form
from courtledger.catalog import job
from courtledger.functions.cells import (
    decimal_number,
    integer,
    positive_integer,
    whole_number,
)
from courtledger.layout import DOUBLE, INT, LONG, MATCH_KEY, SIDES, schema_of
from courtledger.models.regression import feature_array, prepare_training_data
from courtledger.operators.joins import lookup
from courtledger.operators.lineage import run_concurrently, stage
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances, match_results
from courtledger.sources.storage import scratch_folder
from courtledger.sources.tables import VersionedTable, literal_table

log = logging.getLogger(__name__)

FORECAST_FROM = "2023-01-01"

_PLAYER_COLUMN_PARSERS = {
    "rank": integer,
    "rank_points": whole_number,
    "seed": positive_integer,
    "entry": isnotnull,
    "age": decimal_number,
}
# Ridge penalty strength, measured in matches so that regularization weakens as the training set grows.
_RIDGE_MATCHES = 10.0
_MAX_LOG_ODDS = 7.0

# Pre-match features for one player, as SQL expressions that are null when the value is unknown.
PLAYER_FEATURE_EXPRS = (
    "ln(rank)",
    "ln(rank) IS NULL",
    "log1p(rank_points)",
    "seed IS NOT NULL",
    "entry",
    "CASE WHEN age BETWEEN 10 AND 60 THEN age END",
    "CASE WHEN age BETWEEN 10 AND 60 THEN pow(age - 26, 2) END",
)
# Additive smoothing (two wins and two losses) shrinks small samples towards even odds.
FORM_FEATURE_EXPRS = (
    "log1p(prior_matches)",
    "log1p(recent_matches)",
    *(
        f"ln(({scope}_wins + 2) / ({scope}_matches - {scope}_wins + 2))"
        for scope in FORM_SCOPES
    ),
)


def build_typed_results(feed: DataFrame) -> DataFrame:
    """Return match results with the surface and parsed player columns, staged for reuse."""
    parsers = {
        f"{side}_{name}": parse
        for name, parse in _PLAYER_COLUMN_PARSERS.items()
        for side in SIDES
    }
    return stage(
        match_results(feed, ["surface", *parsers]).withColumns(
            {name: parse(name) for name, parse in parsers.items()}
        )
    )


def build_match_features(
    feed: DataFrame, typed_results: DataFrame | None = None
) -> DataFrame:
    """Return one row per result with its day, both players and their ranks, ``first_won`` and ``features``.

    Pass ``typed_results`` to reuse the output of ``build_typed_results`` for the same feed.
    The output is staged because every model scans it many times.
    """
    player_matches = appearances(
        build_typed_results(feed) if typed_results is None else typed_results,
        ["line_id", "day", "surface"],
        source_id="{side}_id",
        opponent_id="{other}_id",
        **{name: f"{{side}}_{name}" for name in _PLAYER_COLUMN_PARSERS},
    )
    partitions = estimate_form_partitions(player_matches)
    # The two sides of a match rarely share a partition, so map-side aggregation would only waste memory.
    sides = with_form(player_matches, partitions).repartition(partitions, "line_id")
    is_first = col("source_id") < col("opponent_id")
    id_cols = ("source_id", "opponent_id")

    def feature_difference(expr: str) -> Column:
        """Return the first player's value minus the second's, or 0 if either is missing (NaN propagates in the sum)."""
        signed = F.expr(f"coalesce(double({expr}), double('NaN'))") * when(
            is_first, 1
        ).otherwise(-1)
        return nanvl(F.sum(signed), lit(0.0))

    by_match = sides.groupBy(
        "line_id",
        "day",
        least(*id_cols).alias("first_id"),
        greatest(*id_cols).alias("second_id"),
    )
    features = by_match.agg(
        F.max(col("won") == is_first).alias("first_won"),
        F.max(when(is_first, col("rank"))).alias("first_rank"),
        F.max(when(~is_first, col("rank"))).alias("second_rank"),
        feature_array(
            map(feature_difference, PLAYER_FEATURE_EXPRS + FORM_FEATURE_EXPRS)
        ),
    )
    return stage(features)


def fit_model(train_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on rows from ``build_match_features``. Return None if the input is empty."""
    count = train_df.count()
    if not count:
        return None
    estimator = LogisticRegression(
        family="binomial", fitIntercept=False, regParam=_RIDGE_MATCHES / count, tol=1e-4
    )
    return estimator.fit(
        prepare_training_data(
            train_df.selectExpr("features", "double(first_won) AS label"), count
        )
    )


def first_win_probability(model: LogisticRegressionModel | None) -> Column:
    """Return the model's prediction as a column expression strictly between 0 and 1, or 0.5 without a model."""
    return (
        lit(0.5) if model is None else _logistic_probability(lit(_get_weights(model)))
    )


def _get_weights(model: LogisticRegressionModel) -> list[float]:
    return model.coefficients.toArray().tolist()


def _logistic_probability(weights: Column) -> Column:
    terms = zip_with("features", weights, lambda feature, weight: feature * weight)
    log_odds = aggregate(terms, lit(0.0), lambda total, term: total + term)
    return 1 / (
        1 + exp(-least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)))
    )


def rank_baseline_probability() -> Column:
    """Return the rank-only baseline, ``second_rank / (first_rank + second_rank)``, or 0.5 if either is unknown."""
    return F.expr(
        "if(first_rank > 0 AND second_rank > 0, second_rank / (double(first_rank) + second_rank), 0.5D)"
    )


def _actual_winner_probability(p_first: Column) -> Column:
    return when(col("first_won"), p_first).otherwise(1 - p_first)


def forecast_winners(
    features: DataFrame, model_path: str, cutoff_date: str = FORECAST_FROM
) -> DataFrame:
    """Train on match features before ``cutoff_date`` and predict ``p_first`` for matches on or after it.

    The model is saved to ``model_path``, which must not exist yet, and reloaded to produce the forecasts.
    """
    is_train = col("day") < lit(cutoff_date).cast("date")
    model = fit_model(features.filter(is_train))
    if model is not None:
        model.save(model_path)
        log.info("Saved the winner model to %s", model_path)
        model = LogisticRegressionModel.load(model_path)
    forecasts = (
        features.filter(~is_train)
        .withColumn("p_first", first_win_probability(model))
        .drop("features")
    )

    losses = [
        avg(-F.log(_actual_winner_probability(prob)))
        for prob in (col("p_first"), rank_baseline_probability())
    ]
    count, model_loss, rank_loss = forecasts.agg(F.count("*"), *losses).first()
    if count:
        log.info(
            "Log loss over %d forecasts: %.4f; ranks alone give %.4f",
            count,
            model_loss,
            rank_loss,
        )
    return forecasts


def backtest(features: DataFrame, forecast_table: VersionedTable) -> DataFrame:
    """Run a walk-forward backtest, evaluating each season after the first with a model trained on earlier seasons.

    All forecasts are written to ``forecast_table``, and the metrics are computed from that table.
    """
    forecast_table.replace(_walk_forward(features.withColumn("season", year("day"))))
    return _evaluate_by_season(forecast_table.read())


def _walk_forward(features: DataFrame) -> DataFrame:
    spark = features.sparkSession
    match_counts = dict(features.groupBy("season").count().collect())
    seasons = sorted(match_counts)
    models = run_concurrently(
        spark,
        fit_model,
        [features.filter(col("season") < season) for season in seasons[1:]],
    )
    model_rows = zip(
        seasons[1:],
        accumulate(map(match_counts.get, seasons)),
        map(_get_weights, models),
    )
    season_models = literal_table(
        spark,
        model_rows,
        schema_of(season=INT, train_matches=LONG, weights=ArrayType(DOUBLE)),
    )
    test_df = lookup(features, season_models, "season", "inner")
    return test_df.withColumn("p_first", _logistic_probability(col("weights"))).drop(
        "features", "weights"
    )


def _evaluate_by_season(forecasts: DataFrame) -> DataFrame:
    def score_prediction(margin: Column) -> Column:
        """Return 1 if the margin's sign predicts the winner, 0 if it predicts the loser, and 0.5 if zero or null."""
        winner_margin = when(col("first_won"), margin).otherwise(-margin)
        return (coalesce(signum(winner_margin), lit(0.0)) + 1) / 2

    p_winner = _actual_winner_probability(col("p_first"))
    return forecasts.groupBy("season", "train_matches").agg(
        F.count("*").alias("test_matches"),
        avg(
            score_prediction(col("second_rank").cast("long") - col("first_rank"))
        ).alias("rank_accuracy"),
        avg(score_prediction(col("p_first") - 0.5)).alias("accuracy"),
        avg(-F.log(p_winner)).alias("log_loss"),
        avg((1 - p_winner) ** 2).alias("brier"),
    )


@job
def predict_match_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a win probability for every match since 2023, using a model trained only on earlier matches."""
    features = build_match_features(Dataset(spark, data_dir).feed())
    forecasts = forecast_winners(features, scratch_folder(spark, "winner_model"))
    return forecasts.select("line_id", "first_id", "second_id", "first_won", "p_first")


@job
def backtest_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the winner model against the rank baseline, retraining before every season."""
    features = build_match_features(Dataset(spark, data_dir).feed())
    return backtest(features, VersionedTable(spark, scratch_folder(spark, "forecasts")))
