"""Denormalized CSV exports of the warehouse, for tools that do not support joins."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from courtledger.catalog import job
from courtledger.layout import MATCHES, SIDES, TABLES
from courtledger.plans.builders import enrich_matches
from courtledger.sources.dataset import Dataset
from courtledger.sources.storage import Location, literal_path, scratch_folder

log = logging.getLogger(__name__)

_PLAYER_COLUMNS = ("name", "ioc", "ht")
_TOURNAMENT_COLUMNS = ("tourney_name", "surface", "tourney_date")
_MARKER_FILE = "_EXPORT"
# These options let every value round-trip: null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish_csv(df: DataFrame, output_dir: str, partition_column: str) -> DataFrame:
    """Replace ``output_dir`` with ``df`` as CSV partitioned by ``partition_column``, and read the result back.

    Data is written to a sibling staging directory, which is renamed once complete. Any previous export is moved to
    a sibling with a ``.retired-<run id>`` suffix. Raises ``FileExistsError`` if ``output_dir`` is non-empty and is
    not an export.
    """
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    target = Location(spark, output_dir)
    if target.exists() and not (
        target.is_empty() or Location(spark, f"{target.url}/{_MARKER_FILE}").exists()
    ):
        raise FileExistsError(f"{target.url} holds something other than an export")
    staging, backup = (
        Location(spark, f"{target.url}.{state}-{run_id}")
        for state in ("draft", "retired")
    )
    # Range partitioning keeps the file count per output partition low while still splitting skewed partitions.
    df.repartitionByRange(partition_column, df.columns[0]).write.partitionBy(
        partition_column
    ).options(**_CSV_OPTIONS).csv(staging.url)
    Location(spark, f"{staging.url}/{_MARKER_FILE}").publish(b"")
    if target.exists():
        target.move_to(backup)
        log.info("The earlier export is now at %s", backup.url)
    staging.move_to(target)

    # Spark always reads an unquoted empty field as null. A nullValue absent from the data keeps "" an empty string.
    reader = spark.read.schema(df.schema).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=run_id
    )
    return reader.csv(literal_path(target.url)).select(*df.columns)


def export_matches(
    players: DataFrame, tournaments: DataFrame, matches: DataFrame, output_dir: str
) -> DataFrame:
    """Export all matches with tournament and player details as CSV, partitioned by season (including null)."""
    projected = matches.select("id", *MATCHES.key, "score")
    enriched = enrich_matches(
        projected, players, tournaments, _PLAYER_COLUMNS, _TOURNAMENT_COLUMNS
    ).select(
        "id",
        "tourney_id",
        year("tourney_date").alias("season"),
        *_TOURNAMENT_COLUMNS,
        *(f"{side}_{name}" for side in SIDES for name in _PLAYER_COLUMNS),
        "score",
    )
    return publish_csv(enriched, output_dir, "season")


@job
def export_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored matches with player and tournament details as CSV, and return the rows read back."""
    players, tournaments, matches = map(Dataset(spark, data_dir).stored, TABLES)
    return export_matches(
        players, tournaments, matches, scratch_folder(spark, "export")
    )
