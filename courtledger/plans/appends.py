"""Append loads for rows supplied directly by callers, processed in ``row_id`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from courtledger.catalog import job
from courtledger.layout import MATCHES, PLAYER_ATTRIBUTES, PLAYERS, TOURNAMENTS
from courtledger.operators.columns import all_not_null, union_all
from courtledger.operators.joins import lookup
from courtledger.plans.loader import PreparedLoad, has_bad_integer, load, prepare_load
from courtledger.sources.dataset import Dataset
from courtledger.sources.tables import VersionedTable
from courtledger.sources.warehouse import Table


def load_players_with_outcomes(
    source_df: DataFrame, table: Table, rejections: VersionedTable
) -> DataFrame:
    """Load players in one transaction and return each row's outcome. All bad rows are written to ``rejections``.

    ``outcome`` is the first match among ``null_key``, ``stored``, ``repeat``, ``bad_height``,
    ``rolled_back`` (the batch was rejected for another row's height) and ``inserted``.
    """
    prepared = prepare_load(source_df, table, PLAYERS, "row_id")
    report = prepared.commit(rejections)
    inserted_df = table.read().filter(col("id") > report.highest_id_before)
    key_status_df = prepared.keys.selectExpr(
        *PLAYERS.key, "row_id AS first_row_id", "is_new", "is_bad"
    ).join(inserted_df.select(*PLAYERS.key, "id"), list(PLAYERS.key), "left")
    is_first = col("row_id") == col("first_row_id")
    outcome = (
        when(~all_not_null(PLAYERS.key), "null_key")
        .when(~col("is_new"), "stored")
        .when(~is_first, "repeat")
        .when(col("is_bad"), "bad_height")
        .otherwise("rolled_back" if report.rejected else "inserted")
    )
    return lookup(
        source_df.select("row_id", *PLAYERS.key), key_status_df, PLAYERS.key
    ).select(
        "row_id",
        outcome.alias("outcome"),
        when(is_first, col("id")).alias("new_id"),
        lit(report.rows_after).cast("long").alias("rows_after"),
    )


def load_players_with_quarantine(
    source_df: DataFrame, table: Table, quarantine: VersionedTable
) -> PreparedLoad:
    """Quarantine each row with a null key or invalid height once, with its ``reason``, and load the rest.

    Quarantined rows are excluded before deduplication, so a later valid row for the same player is inserted.
    """
    reason = when(~all_not_null(PLAYERS.key), "null_key").when(
        has_bad_integer(source_df, PLAYERS), "bad_height"
    )
    flagged_df = source_df.select("row_id", *PLAYER_ATTRIBUTES, reason.alias("reason"))
    quarantine.append_unseen(flagged_df.filter(col("reason").isNotNull()))
    prepared = prepare_load(
        flagged_df.filter(col("reason").isNull()), table, PLAYERS, "row_id"
    )
    prepared.commit()
    return prepared


@job
def append_players_or_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming players atomically and return each row's outcome.

    If the batch is rejected, the outcomes show the producer which heights to fix.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy([PLAYERS])
    rejections = warehouse.side_table("rejected_players")
    return load_players_with_outcomes(
        dataset.offered(PLAYERS), warehouse.table(PLAYERS), rejections
    )


@job
def append_players_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid incoming players, quarantine the rest, and return the inserted and quarantined rows.

    Use this when a few invalid rows should not block the whole batch.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy([PLAYERS])
    table = warehouse.table(PLAYERS)
    quarantine = warehouse.side_table("quarantined_players")
    load_result = load_players_with_quarantine(
        dataset.offered(PLAYERS), table, quarantine
    )
    inserted_df = (
        table.read()
        .filter(col("id") > load_result.report.highest_id_before)
        .join(
            load_result.keys.filter("is_new").select(*PLAYERS.key, "row_id"),
            list(PLAYERS.key),
        )
        .selectExpr("row_id", "'inserted' AS outcome", *PLAYERS.columns)
    )
    quarantined_df = quarantine.read().withColumnsRenamed(
        {"reason": "outcome", "ht": "raw_ht"}
    )
    return union_all([inserted_df, quarantined_df])


@job
def append_typed_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tournaments from a source with numeric columns and mixed date formats, and return the table.

    The missing tournament level and any unparseable dates are stored as null.
    """
    dataset = Dataset(spark, data_dir)
    table = dataset.table_copy(TOURNAMENTS)
    load(dataset.offered(TOURNAMENTS), table, TOURNAMENTS, "row_id")
    return table.read()


@job
def append_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load matches whose player ids were resolved upstream, and return the inserted rows.

    The ids are not validated.
    """
    dataset = Dataset(spark, data_dir)
    table = dataset.table_copy(MATCHES)
    report = load(dataset.offered(MATCHES), table, MATCHES, "row_id")
    return table.read().filter(col("id") > report.highest_id_before)
