"""End-to-end player report built from the raw CSV files alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, nullif

from courtledger.catalog import job
from courtledger.layout import MATCHES, PLAYERS
from courtledger.plans.runs import run_loads
from courtledger.sources.dataset import LANDING_SCHEMA, Dataset
from courtledger.sources.feed import (
    appearances,
    as_feed,
    match_results,
    wins_and_losses,
)
from courtledger.sources.storage import scratch_folder
from courtledger.sources.tables import VersionedTable
from courtledger.sources.warehouse import Warehouse
from courtledger.streaming.arrivals import replay_landing


def build_player_report(landing: VersionedTable, warehouse: Warehouse) -> DataFrame:
    """Join each player's warehouse stats to their landing table stats on name and country.

    The two differ where players sharing a name caused join fan-out, or rematches and corrections were not stored.
    """
    warehouse_stats = (
        appearances(
            warehouse.table(MATCHES).read(), id="{side}_id", opponent="{other}_id"
        )
        .groupBy("id")
        .agg(
            count_if("won").alias("stored_wins"),
            count_if(~col("won")).alias("stored_losses"),
            count_distinct(nullif("opponent", "id")).alias("opponents"),
        )
    )
    results = match_results(
        as_feed(landing.read()),
        ["round", "winner_name", "winner_ioc", "loser_name", "loser_ioc"],
    )
    landing_stats = (
        appearances(results, ["day", "round"], name="{side}_name", ioc="{side}_ioc")
        .groupBy(*PLAYERS.key)
        .agg(
            *wins_and_losses(),
            expr("count_if(won AND round = 'F') AS titles"),
            F.max("day").alias("last_day")
        )
    )
    players = warehouse.table(PLAYERS).read().select("id", *PLAYERS.key)
    report = (
        players.join(warehouse_stats, "id", "left")
        .join(landing_stats, list(PLAYERS.key), "left")
        .fillna(0)
    )
    return report.select(
        *players.columns,
        *warehouse_stats.columns[1:],
        *landing_stats.columns[len(PLAYERS.key) :]
    )


@job
def report_from_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files in batches, load a warehouse from the landing table, and build the player report."""
    dataset = Dataset(spark, data_dir)
    landing = VersionedTable(spark, scratch_folder(spark, "landing"), LANDING_SCHEMA)
    warehouse = dataset.empty_warehouse()
    replay_landing(dataset.table("feed_files"), landing)
    run_loads(as_feed(landing.read()), warehouse)
    return build_player_report(landing, warehouse)
