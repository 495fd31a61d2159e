"""Feed columns and schema definitions for the three warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TOURS = ("wta", "atp")
SIDES = ("winner", "loser")

# Sort column that records the input order of rows.
ORDER = "offer_order"
# Table property that overrides a table's natural key after a migration has changed it.
UNIQUE_KEY = "unique_key"

# The 49 header names of a source CSV file, in their usual order.
CSV_HEADERS = tuple("""
    tourney_id tourney_name surface draw_size tourney_level tourney_date match_num
    winner_id winner_seed winner_entry winner_name winner_hand winner_ht winner_ioc winner_age
    loser_id loser_seed loser_entry loser_name loser_hand loser_ht loser_ioc loser_age
    score best_of round minutes
    w_ace w_df w_svpt w_1stIn w_1stWon w_2ndWon w_SvGms w_bpSaved w_bpFaced
    l_ace l_df l_svpt l_1stIn l_1stWon l_2ndWon l_SvGms l_bpSaved l_bpFaced
    winner_rank winner_rank_points loser_rank loser_rank_points
    """.split())

# DataFrame column names are lowercase.
FEED_COLUMNS = tuple(name.lower() for name in CSV_HEADERS)
RANKING_COLUMNS = tuple(name for name in FEED_COLUMNS if "_rank" in name)
SERVE_COLUMNS = tuple(name for name in FEED_COLUMNS if name.startswith(("w_", "l_")))
SERVE_COUNTS = tuple(
    name.removeprefix("w_") for name in SERVE_COLUMNS if name.startswith("w_")
)

# Source columns read by each of the three table loads.
TOURNAMENT_COLUMNS = (
    "tourney_id",
    "tourney_name",
    "surface",
    "draw_size",
    "tourney_level",
    "tourney_date",
)
PLAYER_ATTRIBUTES = ("name", "hand", "ht", "ioc")
PLAYER_COLUMNS = tuple(f"{side}_{name}" for side in SIDES for name in PLAYER_ATTRIBUTES)
MATCH_COLUMNS = (
    "tourney_id",
    "winner_seed",
    "winner_entry",
    "winner_name",
    "loser_seed",
    "loser_entry",
    "loser_name",
    "score",
)
REQUIRED_COLUMNS = tuple(
    dict.fromkeys(TOURNAMENT_COLUMNS + PLAYER_COLUMNS + MATCH_COLUMNS)
)

# Within a tournament, the source keys a match by its number; the warehouse can only key it by winner and loser.
MATCH_KEY = ("tour", "tourney_id", "match_num")
MATCH_NAME_KEY = ("tourney_id", "winner_name", "loser_name")

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """Definition of a warehouse table with a surrogate ``id``, a natural key and NOT NULL columns.

    If ``distinct_offers`` is set, duplicate rows count only once toward a load's input row count.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    distinct_offers: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """Caller-supplied columns: all except the surrogate ``id``."""
        return [name for name in self.columns if name != "id"]

    @property
    def required(self) -> list[str]:
        """Key and NOT NULL columns. Loads skip rows with a null in any of them."""
        return list(dict.fromkeys(self.key + self.not_null))


PLAYERS = TableSpec(
    "players",
    schema_of(id=LONG, name=TEXT, hand=TEXT, ht=INT, ioc=TEXT),
    key=("name", "ioc"),
    not_null=("name",),
    distinct_offers=True,
)
TOURNAMENTS = TableSpec(
    "tournaments",
    schema_of(
        id=LONG,
        tourney_id=TEXT,
        tourney_name=TEXT,
        surface=TEXT,
        draw_size=INT,
        tourney_level=TEXT,
        tourney_date=DATE,
        tourney_start_date=DATE,
    ),
    key=("tourney_id",),
    not_null=("tourney_name",),
)
MATCHES = TableSpec(
    "matches",
    schema_of(
        id=LONG,
        tourney_id=TEXT,
        winner_id=LONG,
        loser_id=LONG,
        winner_entry=TEXT,
        loser_entry=TEXT,
        winner_name=TEXT,
        loser_name=TEXT,
        score=TEXT,
    ),
    key=("tourney_id", "winner_id", "loser_id"),
    not_null=("tourney_id", "winner_id", "loser_id"),
)

DIMENSIONS = (PLAYERS, TOURNAMENTS)
TABLES = (*DIMENSIONS, MATCHES)
