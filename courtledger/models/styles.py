"""Cluster players by serve statistics."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from courtledger.catalog import job
from courtledger.functions.cells import whole_number
from courtledger.models.regression import with_feature_vectors, feature_array
from courtledger.operators.columns import all_not_null
from courtledger.operators.lineage import run_concurrently, materialize
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances, match_results
from courtledger.sources.storage import scratch_folder
from courtledger.sources.tables import VersionedTable

_COUNTS = ("ace", "df", "svpt", "1stin", "1stwon")
_RATES = {
    "ace_rate": ("ace", "svpt"),
    "df_rate": ("df", "svpt"),
    "first_in_rate": ("1stin", "svpt"),
    "first_won_rate": ("1stwon", "1stin"),
}
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = range(6)


def career_serve_rates(feed: DataFrame, min_points: int = 500) -> DataFrame:
    """Compute serve rates for players with at least ``min_points`` serve points in matches with valid counts."""
    results = match_results(
        feed, [f"{side}_{name}" for side in "wl" for name in _COUNTS]
    )
    return (
        appearances(
            results,
            source_id="{side}_id",
            **{name: f"{{s}}_{name}" for name in _COUNTS},
        )
        .withColumns({name: whole_number(name) for name in _COUNTS})
        .groupBy("source_id")
        .agg(
            *(
                F.sum(when(all_not_null(_COUNTS), col(name))).alias(name)
                for name in _COUNTS
            )
        )
        .filter((col("svpt") >= min_points) & (col("1stin") > 0))
        .select(
            "source_id",
            *(
                try_divide(num, denom).alias(name)
                for name, (num, denom) in _RATES.items()
            ),
        )
    )


def with_styles(rates: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``style`` column with each player's k-means cluster, fitted on standardized rates."""
    rates = materialize(rates)
    moments = rates.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _RATES)
    ).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_RATES, moments)
        if stddev
    ]
    if not scaled:
        return rates.withColumn("style", lit(0))
    points = with_feature_vectors(rates.select("*", feature_array(scaled)))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when initialized with fewer than k distinct centroids.
        return KMeans(
            k=num_clusters,
            seed=seed,
            solver="row",
            predictionCol="style",
            maxIter=100,
            tol=5e-3,
        ).fit(points)

    best_model = min(
        run_concurrently(rates.sparkSession, fit, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points).drop("features")


def style_centres(clustered: DataFrame) -> DataFrame:
    """Return the player count and mean serve rates for each style."""
    return clustered.groupBy("style").agg(
        count("*").alias("players"), *(avg(name).alias(name) for name in _RATES)
    )


@job
def cluster_playing_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four serving styles and write the centroid of each cluster."""
    clustered = with_styles(career_serve_rates(Dataset(spark, data_dir).feed()))
    VersionedTable(spark, scratch_folder(spark, "style_centres")).replace(
        style_centres(clustered)
    )
    return clustered
