"""Each load step as a standalone job, for debugging where a row was modified, duplicated or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.catalog import job
from courtledger.functions.cells import compact_date, integer, written_date
from courtledger.layout import (
    CSV_HEADERS,
    FEED_COLUMNS,
    MATCH_COLUMNS,
    MATCHES,
    ORDER,
    PLAYER_ATTRIBUTES,
    PLAYERS,
    SIDES,
    TABLES,
    TOURNAMENT_COLUMNS,
    TOURNAMENTS,
    TOURS,
    TableSpec,
)
from courtledger.operators.columns import (
    all_not_null,
    nullify_missing_markers,
    nullify_nans,
    add_missing_columns,
    select_columns,
    union_all,
)
from courtledger.operators.dedup import distinct_in_order, first_per_key
from courtledger.operators.joins import lookup
from courtledger.operators.lineage import run_concurrently, materialize
from courtledger.operators.ordering import with_global_row_number
from courtledger.plans.builders import (
    prefix_with_side,
    match_rows,
    player_appearances,
    player_rows,
    select_side_players,
    with_player_ids,
    with_tournament_ids,
)
from courtledger.plans.loader import has_bad_integer, load
from courtledger.plans.runs import RunReport, run_loads
from courtledger.plans.warehouse_jobs import copy_absent_rows
from courtledger.sources.csv_folders import CsvFolders
from courtledger.sources.database import chosen_database
from courtledger.sources.dataset import Dataset


@job
def csv_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records in the tours' CSV folders into the 49 standard columns, keeping duplicates."""
    return CsvFolders(spark, Dataset(spark, data_dir).unpacked_files()).read(
        CSV_HEADERS
    )


@job
def scan_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored players the same way a load does."""
    return Dataset(spark, data_dir).table_copy(PLAYERS).read()


@job
def scan_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored tournaments the same way a load does."""
    return Dataset(spark, data_dir).table_copy(TOURNAMENTS).read()


@job
def jdbc_round_trip(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Write the stored tournaments to the SQL database at ``url`` or ``DATABASE_URL`` and read them back.

    If neither is set, fall back to an embedded database (local mode only).
    """
    with chosen_database(spark, url) as database:
        copy_absent_rows(
            Dataset(spark, data_dir).stored(TOURNAMENTS), database, TOURNAMENTS
        )
        return materialize(database.table(TOURNAMENTS).read())


@job
def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers with null in the raw feed."""
    return nullify_missing_markers(
        Dataset(spark, data_dir).table("match_feed"), FEED_COLUMNS
    )


@job
def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the incoming tournaments."""
    return nullify_nans(Dataset(spark, data_dir).offered(TOURNAMENTS))


@job
def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each feed line."""
    feed = Dataset(spark, data_dir).feed()
    return feed.select(
        "line_id", "tourney_date", compact_date("tourney_date").alias("day")
    )


@job
def coerce_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed start date of each incoming tournament."""
    incoming = Dataset(spark, data_dir).offered(TOURNAMENTS)
    return incoming.select(
        "row_id", "tourney_start_date", written_date("tourney_start_date").alias("day")
    )


@job
def strict_int_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each incoming height to an integer and flag values that would cause a load to be rejected."""
    incoming = Dataset(spark, data_dir).offered(PLAYERS)
    is_invalid = has_bad_integer(incoming, PLAYERS)
    return incoming.select(
        "row_id", "ht", integer("ht").alias("height"), is_invalid.alias("is_bad")
    )


@job
def select_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six tournament columns from each feed line."""
    return select_columns(
        Dataset(spark, data_dir).feed(), ["line_id", *TOURNAMENT_COLUMNS]
    )


@job
def select_match_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight match columns from each feed line."""
    return select_columns(Dataset(spark, data_dir).feed(), ["line_id", *MATCH_COLUMNS])


@job
def select_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the winner of each feed line, using the column names of the players table."""
    return select_side_players(Dataset(spark, data_dir).feed(), "winner", ["line_id"])


@job
def unpivot_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each feed line into winner and loser rows, numbered in player load order."""
    unpivoted = player_appearances(Dataset(spark, data_dir).feed(), ["line_id"])
    return with_global_row_number(unpivoted, [ORDER], "place").select(
        "place", "line_id", "won", *PLAYER_ATTRIBUTES
    )


@job
def select_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the winner, loser and tournament lookup tables."""
    dataset = Dataset(spark, data_dir)
    tournaments = dataset.stored(TOURNAMENTS).selectExpr(
        "id AS tournament_id", "tourney_id"
    )
    return union_all(
        [
            *(prefix_with_side(dataset.stored(PLAYERS), side) for side in SIDES),
            tournaments,
        ]
    )


@job
def pad_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add any missing columns to the incoming matches as nulls."""
    expected_fields = [MATCHES.schema[name] for name in MATCHES.attributes]
    return add_missing_columns(
        Dataset(spark, data_dir).offered(MATCHES), expected_fields
    )


@job
def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incoming matches with a null tournament, winner or loser id."""
    return (
        Dataset(spark, data_dir).offered(MATCHES).filter(all_not_null(MATCHES.required))
    )


@job
def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union matches in the current and legacy schemas by column name."""
    dataset = Dataset(spark, data_dir)
    return union_all([dataset.stored(MATCHES), dataset.table("legacy_matches")])


@job
def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build player rows separately for each tour, then union and deduplicate them."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        player_rows(dataset.feed([tour]).drop(ORDER)) for tour in TOURS
    ).distinct()


@job
def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the incoming player rows, keeping the ``row_id`` of each first occurrence."""
    return distinct_in_order(
        Dataset(spark, data_dir).offered(PLAYERS), PLAYER_ATTRIBUTES, "row_id"
    )


@job
def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first incoming row for each name and country, with all its columns."""
    incoming = Dataset(spark, data_dir).offered(PLAYERS)
    return first_per_key(
        incoming.filter(all_not_null(PLAYERS.key)), PLAYERS.key, "row_id"
    )


@job
def anti_join_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming matches whose key has no nulls and is not already stored."""
    dataset = Dataset(spark, data_dir)
    valid_matches = dataset.offered(MATCHES).filter(all_not_null(MATCHES.key))
    return lookup(
        valid_matches,
        dataset.stored(MATCHES).select(*MATCHES.key),
        MATCHES.key,
        "left_anti",
    )


@job
def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids after the maximum stored id, treating every incoming match as new."""
    dataset = Dataset(spark, data_dir)
    max_id = dataset.stored(MATCHES).agg(F.max("id")).first()[0] or 0
    return with_global_row_number(
        dataset.offered(MATCHES), ["row_id"], "id", after=max_id
    )


@job
def lookup_winner_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed's distinct matches to every stored player with the winner's name."""
    dataset = Dataset(spark, data_dir)
    return with_player_ids(
        match_rows(dataset.feed().drop(ORDER)), dataset.stored(PLAYERS), ["winner"]
    )


@job
def lookup_loser_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed's distinct matches to every stored player with the loser's name."""
    dataset = Dataset(spark, data_dir)
    return with_player_ids(
        match_rows(dataset.feed().drop(ORDER)), dataset.stored(PLAYERS), ["loser"]
    )


@job
def lookup_tournament_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored tournament id for each distinct match in the feed."""
    dataset = Dataset(spark, data_dir)
    return with_tournament_ids(
        match_rows(dataset.feed().drop(ORDER)), dataset.stored(TOURNAMENTS)
    )


@job
def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the player load on the landed feed and return the resulting table."""
    return _load_and_read_table(Dataset(spark, data_dir), PLAYERS)


@job
def load_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the tournament load on the landed feed and return the resulting table."""
    return _load_and_read_table(Dataset(spark, data_dir), TOURNAMENTS)


@job
def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the match load on the landed feed, using the existing players, and return the resulting table."""
    return _load_and_read_table(Dataset(spark, data_dir), MATCHES)


@job
def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all loads on the landed feed and report incoming, inserted and ignored row counts for each."""
    dataset = Dataset(spark, data_dir)
    return run_loads(dataset.feed(), dataset.warehouse_copy()).audit(spark)


@job
def validated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each table's incoming rows in a single transaction and report any rejections."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    reports = run_concurrently(
        spark,
        lambda spec: load(dataset.offered(spec), warehouse.table(spec), spec, "row_id"),
        TABLES,
    )
    return RunReport(tuple(reports)).audit(
        spark, ["offered", "bad_rows", "inserted", "rows_after"]
    )


def _load_and_read_table(dataset: Dataset, spec: TableSpec) -> DataFrame:
    warehouse = dataset.warehouse_copy()
    run_loads(dataset.feed(), warehouse, [spec])
    return warehouse.table(spec).read()
