"""Read a dataset folder: the landed feed, a warehouse snapshot and incoming rows from other systems.

Each table is stored as ``<name>.parquet`` and read with a fixed schema. If the folder contains a ``landing``
table, it is used as the feed. If it contains a ``warehouse``, that is used as the snapshot.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import BooleanType, StructType, TimestampNTZType

from courtledger.layout import (
    DOUBLE,
    FEED_COLUMNS,
    INT,
    LONG,
    MATCHES,
    TABLES,
    TEXT,
    TOURS,
    TableSpec,
    schema_of,
)
from courtledger.sources.csv_folders import unpack_files
from courtledger.sources.feed import as_feed
from courtledger.sources.storage import literal_path, scratch_folder
from courtledger.sources.tables import VersionedTable
from courtledger.sources.warehouse import ParquetWarehouse

SCHEMAS = {
    "match_feed": schema_of(
        line_id=LONG, tour=TEXT, file_name=TEXT, **dict.fromkeys(FEED_COLUMNS, TEXT)
    ),
    "feed_files": schema_of(
        file_path=TEXT, modified_at=TimestampNTZType(), file_text=TEXT
    ),
    **{f"stored_{spec.name}": spec.schema for spec in TABLES},
    "legacy_matches": StructType(
        [
            *MATCHES.schema,
            *schema_of(
                loser_seed=INT, winner_seed=INT, player1_id=LONG, player2_id=LONG
            ),
        ]
    ),
    "offered_players": schema_of(
        row_id=LONG, batch_id=LONG, name=TEXT, hand=TEXT, ht=TEXT, ioc=TEXT
    ),
    "offered_tournaments": schema_of(
        row_id=LONG,
        tourney_id=TEXT,
        tourney_name=TEXT,
        surface=TEXT,
        draw_size=DOUBLE,
        tourney_date=LONG,
        tourney_start_date=TEXT,
    ),
    "offered_matches": schema_of(
        row_id=LONG,
        tourney_id=TEXT,
        winner_id=LONG,
        loser_id=LONG,
        winner_seed=INT,
        loser_seed=INT,
        winner_name=TEXT,
        loser_name=TEXT,
        score=TEXT,
    ),
    "match_odds": schema_of(
        quote_id=LONG,
        **dict.fromkeys(("tour", "tourney_id", "match_num", "bookmaker"), TEXT),
        quoted_at=TimestampNTZType(),
        starts_at=TimestampNTZType(),
        player_a=TEXT,
        price_a=DOUBLE,
        player_b=TEXT,
        price_b=DOUBLE,
    ),
    "player_reviews": schema_of(
        review_id=LONG, left_id=LONG, right_id=LONG, same_person=BooleanType()
    ),
}
LANDING_SCHEMA = schema_of(
    line_id=LONG,
    tour=TEXT,
    file_path=TEXT,
    record_no=LONG,
    **dict.fromkeys(FEED_COLUMNS, TEXT),
)


class Dataset:
    """Read-only access to the tables in a dataset folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        live_table = self._live_table(name)
        if live_table is None:
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                literal_path(self.path(name))
            )
        df = live_table.read()
        if name == "match_feed":
            df = df.withColumn("file_name", substring_index("file_path", "/", -1))
        return df.select(*SCHEMAS[name].names)

    def feed(self, tours: Sequence[str] = TOURS) -> DataFrame:
        """Return the landed lines for ``tours`` with a sort key added and missing-value markers set to null."""
        return as_feed(self.table("match_feed"), tours)

    def stored(self, spec: TableSpec) -> DataFrame:
        return self.table(f"stored_{spec.name}")

    def offered(self, spec: TableSpec) -> DataFrame:
        """Return the incoming rows that callers pass directly to a loader. ``row_id`` defines their order."""
        return self.table(f"offered_{spec.name}")

    def unpacked_files(self) -> str:
        """Restore the source files to a scratch folder and return its path for use as the feed root."""
        root = scratch_folder(self.spark, "feed")
        unpack_files(self.table("feed_files"), root)
        return root

    def empty_warehouse(self) -> ParquetWarehouse:
        return ParquetWarehouse(self.spark, scratch_folder(self.spark, "warehouse"))

    def warehouse_copy(self, specs: Iterable[TableSpec] = TABLES) -> ParquetWarehouse:
        """Create a scratch warehouse with shallow clones of the given snapshot tables."""
        warehouse = self.empty_warehouse()
        for spec in specs:
            live_table = self._live_table(f"stored_{spec.name}")
            if live_table is None:
                warehouse.table(spec).adopt(self.path(f"stored_{spec.name}"))
            else:
                warehouse.table(spec).adopt(
                    *live_table.paths(), **live_table.properties
                )
        return warehouse

    def table_copy(self, spec: TableSpec) -> VersionedTable:
        """Create a scratch table as a shallow clone of the snapshot table."""
        return self.warehouse_copy([spec]).table(spec)

    def _live_table(self, name: str) -> VersionedTable | None:
        """Return the landing or warehouse table backing a dataset table, or ``None`` if there is none."""
        table_paths = {
            "match_feed": "landing",
            **{f"stored_{spec.name}": f"warehouse/{spec.name}" for spec in TABLES},
        }
        if (
            name in table_paths
            and (
                table := VersionedTable(
                    self.spark, f"{self.folder}/{table_paths[name]}"
                )
            ).exists()
        ):
            return table
        return None
