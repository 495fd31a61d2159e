"""Data quality checks for the feed: invalid values and conflicts that deduplicating by key would hide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    length,
    min_by,
    struct,
    when,
)

from courtledger.catalog import job
from courtledger.functions.cells import MISSING_MARKERS, integer, whole_number
from courtledger.layout import (
    FEED_COLUMNS,
    MATCH_NAME_KEY,
    ORDER,
    PLAYER_ATTRIBUTES,
    PLAYERS,
    SERVE_COUNTS,
    TOURNAMENT_COLUMNS,
)
from courtledger.operators.columns import all_not_null
from courtledger.operators.joins import lookup
from courtledger.operators.lineage import materialize
from courtledger.operators.ordering import with_row_number_per_key
from courtledger.plans.builders import player_appearances
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import appearances, latest_match_lines, side_name

# Maps each serve count rule to the SQL condition that indicates a violation.
_SERVE_RULES = {
    "first_in": "`1stin` > svpt",
    "first_won": "`1stwon` > `1stin`",
    "second_won": "`2ndwon` + df > svpt - `1stin`",
    "aces": "ace > `1stwon` + `2ndwon`",
    "break_points": "bpsaved > bpfaced",
}


def profile_columns(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute exact statistics for string columns, grouped by ``group_column``.

    Counts are pre-aggregated by distinct value, so each value is classified once regardless of its frequency.
    """
    text, frequency = col("text"), col("count")
    has_value = ~col("is_marker")

    def count_cells_where(condition):
        return F.sum(when(condition, frequency).otherwise(0))

    most_frequent = F.min(when(has_value, struct((-frequency).alias("rarity"), text)))
    return (
        df.unpivot(group_column, list(columns), "column_name", "text")
        .groupBy(group_column, "column_name", "text")
        .count()
        .withColumn("is_marker", text.isin(*MISSING_MARKERS))
        .groupBy(group_column, "column_name")
        .agg(
            count_cells_where(text.isNull()).alias("null_cells"),
            count_cells_where(col("is_marker")).alias("marker_cells"),
            count_cells_where(has_value).alias("value_cells"),
            count_cells_where(integer(text).isNotNull()).alias("integer_cells"),
            count_if(has_value).alias("distinct_values"),
            F.max(when(has_value, length(text))).alias("max_length"),
            most_frequent["text"].alias("top_value"),
            F.max(when(has_value, frequency).otherwise(0)).alias("top_count"),
        )
    )


def find_inconsistent_players(feed: DataFrame) -> DataFrame:
    """Return players with conflicting (hand, ht) values in the feed, along with the values a load would keep."""
    first_attributes = min_by(struct("hand", "ht"), ORDER)
    return (
        player_appearances(feed)
        .filter(all_not_null(PLAYERS.key))
        .groupBy(*PLAYER_ATTRIBUTES)
        .agg(count("*").alias("appearances"), F.min(ORDER).alias(ORDER))
        .groupBy(*PLAYERS.key)
        .agg(
            F.sum("appearances").alias("appearances"),
            count("*").alias("variants"),
            first_attributes["hand"].alias("kept_hand"),
            first_attributes["ht"].alias("kept_ht"),
            F.min(integer("ht")).alias("min_ht"),
            F.max(integer("ht")).alias("max_ht"),
        )
        .filter(col("variants") > 1)
        .withColumn("height_lost", col("kept_ht").isNull() & col("min_ht").isNotNull())
    )


def find_conflicting_tournament_ids(feed: DataFrame) -> DataFrame:
    """Return tournament ids with multiple tours or conflicting attributes, along with the line a load would keep."""
    attributes = TOURNAMENT_COLUMNS[1:]
    # Wrap each column in a struct so that null is treated as a distinct value.
    conflicting_columns = [
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in attributes
    ]
    return (
        feed.filter(col("tourney_id").isNotNull())
        .groupBy("tour", *TOURNAMENT_COLUMNS)
        .agg(count("*").alias("feed_rows"), F.min(ORDER).alias(ORDER))
        .groupBy("tourney_id")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            count_distinct("tour").cast("int").alias("tours"),
            count_distinct(struct(*attributes)).alias("variants"),
            concat_ws(",", *conflicting_columns).alias("differing"),
            F.min(when(col("tourney_name").isNotNull(), col(ORDER)))["line_id"].alias(
                "kept_line_id"
            ),
        )
        .filter("tours > 1 OR variants > 1")
    )


def find_rematches(feed: DataFrame) -> DataFrame:
    """Return repeat wins over the same opponent within a tournament, using the latest line of each match."""
    latest_lines = latest_match_lines(
        feed, ["winner_name", "loser_name", "round", "score", ORDER]
    )
    valid_lines = materialize(
        latest_lines.filter(all_not_null(MATCH_NAME_KEY)).drop("tour", "match_num")
    )
    duplicate_keys = (
        valid_lines.groupBy(*MATCH_NAME_KEY)
        .agg(
            count("*").alias("meetings"),
            min_by("line_id", ORDER).alias("first_line_id"),
        )
        .filter(col("meetings") > 1)
    )
    numbered = with_row_number_per_key(
        lookup(valid_lines, duplicate_keys, MATCH_NAME_KEY, "inner"),
        MATCH_NAME_KEY,
        [ORDER],
        "meeting_no",
    )
    rematches = numbered.filter(col("meeting_no") > 1)
    return rematches.select(
        "line_id", *MATCH_NAME_KEY, "round", "score", "meeting_no", "first_line_id"
    )


def find_invalid_serve_counts(feed: DataFrame) -> DataFrame:
    """Return one row per line, side and violated rule. An unparseable count violates only ``not_a_count``."""
    raw_columns = {f"{name}_text": f"{{s}}_{name}" for name in SERVE_COUNTS}
    parse_failed = " OR ".join(
        f"(`{name}_text` IS NOT NULL AND `{name}` IS NULL)" for name in SERVE_COUNTS
    )
    violations = [
        when(expr(rule), name)
        for name, rule in {"not_a_count": parse_failed, **_SERVE_RULES}.items()
    ]
    return (
        appearances(feed, ["line_id"], **raw_columns)
        .withColumns({name: whole_number(f"{name}_text") for name in SERVE_COUNTS})
        .select("line_id", side_name(), explode(array(*violations)).alias("violation"))
        .filter(col("violation").isNotNull())
    )


@job
def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw feed column by tour to identify missing or invalid data."""
    return profile_columns(
        Dataset(spark, data_dir).table("match_feed"), "tour", FEED_COLUMNS
    )


@job
def player_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List players with conflicting handedness or height in the feed, and the values a load would store.

    ``height_lost`` flags players who would be stored with a null height even though the feed has one.
    """
    return find_inconsistent_players(Dataset(spark, data_dir).feed())


@job
def tournament_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tournament ids with conflicting records, and the line a load would store.

    An id may be used by both tours or have inconsistent attributes. The warehouse stores only one row per id.
    """
    return find_conflicting_tournament_ids(Dataset(spark, data_dir).feed())


@job
def lost_rematches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List repeat wins over the same opponent within a tournament, which are never stored.

    The warehouse's match key does not include the match number, so these are dropped as duplicates.
    """
    return find_rematches(Dataset(spark, data_dir).feed())


@job
def serve_stat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each player's serve counts that are non-numeric or mutually inconsistent."""
    return find_invalid_serve_counts(Dataset(spark, data_dir).feed())
