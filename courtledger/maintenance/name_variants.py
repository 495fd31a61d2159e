"""Deduplication of stored players whose names are spelling variants of each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from courtledger.catalog import job
from courtledger.functions.names import plain_form
from courtledger.layout import MATCHES, PLAYERS, SIDES
from courtledger.operators.joins import lookup, lookup_all
from courtledger.operators.lineage import materialize, stage
from courtledger.sources.dataset import Dataset
from courtledger.sources.warehouse import ParquetWarehouse


def build_variant_id_map(players: DataFrame) -> DataFrame:
    """Map each ``removed_id`` to its ``surviving_id``: the lowest id with the same normalized name and country."""
    normalized = materialize(
        players.select("id", "ioc", plain_form("name").alias("plain"))
    )
    duplicate_groups = (
        normalized.groupBy("plain", "ioc")
        .agg(F.min("id").alias("surviving_id"), count("*").alias("variants"))
        .filter(col("variants") > 1)
    )
    duplicates = lookup(normalized, duplicate_groups, ["plain", "ioc"], "inner").filter(
        "id <> surviving_id"
    )
    return duplicates.selectExpr("id AS removed_id", "surviving_id")


def remap_player_ids(matches: DataFrame, id_map: DataFrame) -> DataFrame:
    """Remap matches to the surviving player ids and deduplicate by key, keeping the lowest match id.

    ``merged_rows`` is the number of stored matches merged into each row.
    """
    lookups = [
        (
            id_map.selectExpr(
                f"removed_id AS {side}_id", f"surviving_id AS {side}_survivor"
            ),
            f"{side}_id",
        )
        for side in SIDES
    ]
    non_key_columns = [name for name in matches.columns if name not in MATCHES.key]
    return (
        lookup_all(matches, *lookups)
        .withColumns(
            {f"{side}_id": coalesce(f"{side}_survivor", f"{side}_id") for side in SIDES}
        )
        .groupBy(*MATCHES.key)
        .agg(
            min_by(struct(*non_key_columns), "id").alias("kept"),
            count("*").alias("merged_rows"),
        )
        .select(
            *(
                name if name in MATCHES.key else f"kept.{name}"
                for name in matches.columns
            ),
            "merged_rows",
        )
    )


def merge_variants(warehouse: ParquetWarehouse) -> DataFrame:
    """Merge player name variants in the warehouse, and return the deduplicated matches with ``merged_rows``.

    The id map is written first and the players table last. Until that final write, a rerun finds the same
    variants, so an interrupted run can be completed by retrying.
    """
    players = warehouse.table(PLAYERS)
    matches = warehouse.table(MATCHES)
    id_map = stage(build_variant_id_map(players.read()))
    deduplicated = materialize(remap_player_ids(matches.read(), id_map))
    if not id_map.isEmpty():
        warehouse.side_table("merged_player_ids").append_unseen(id_map)
        matches.replace(deduplicated.drop("merged_rows"))
        players.replace(
            players.read().join(
                id_map.selectExpr("removed_id AS id"), "id", "left_anti"
            )
        )
    return deduplicated


@job
def merge_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge players whose names differ only in case, accents or spacing, and return the deduplicated matches.

    Loads compare names exactly, so each spelling creates a separate player and splits the person's match history.
    """
    deduplicated = merge_variants(
        Dataset(spark, data_dir).warehouse_copy([PLAYERS, MATCHES])
    )
    return deduplicated.select("id", *MATCHES.key, "score", "merged_rows")
