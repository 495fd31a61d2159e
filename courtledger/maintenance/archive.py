"""A typed archive of the full feed, including the statistics that the warehouse discards."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from courtledger.catalog import job
from courtledger.functions.cells import compact_date, decimal_number, integer
from courtledger.layout import FEED_COLUMNS, RANKING_COLUMNS, SERVE_COLUMNS, SIDES
from courtledger.operators.lineage import run_concurrently, materialize
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import latest_match_lines
from courtledger.sources.tables import VersionedTable

_INTEGER_COLUMNS = (
    *("draw_size", "match_num", "best_of", "minutes"),
    *(f"{side}_{name}" for side in SIDES for name in ("seed", "ht")),
    *SERVE_COLUMNS,
    *RANKING_COLUMNS,
)
_COLUMN_PARSERS = {
    "tourney_date": compact_date,
    "winner_age": decimal_number,
    "loser_age": decimal_number,
    **dict.fromkeys(_INTEGER_COLUMNS, integer),
}
_PARTITION_COLUMNS = ("tour", "season")


def archive_lines(
    feed: DataFrame,
    archive: VersionedTable,
    quarantine: VersionedTable,
    seasons: Collection[int] | None = None,
) -> None:
    """Parse the latest feed line for each match and write it to ``archive``, partitioned by tour and season.

    Lines with a missing date or an unparsable value go to ``quarantine`` as raw strings, with their ``bad_columns``.
    Both tables are overwritten in full, or only in the partitions for ``seasons`` if given.
    """
    parsed_struct = struct(
        *(parse(name).alias(name) for name, parse in _COLUMN_PARSERS.items())
    )
    invalid_conditions = {
        name: f"typed.{name} IS NULL AND {name} IS NOT NULL" for name in _COLUMN_PARSERS
    }
    invalid_conditions["tourney_date"] = "typed.tourney_date IS NULL"
    bad_columns_sql = ", ".join(
        f"CASE WHEN {invalid_conditions[name]} THEN '{name}' END"
        for name in sorted(invalid_conditions)
    )
    lines = (
        latest_match_lines(feed, FEED_COLUMNS)
        .withColumn("typed", parsed_struct)
        .selectExpr(
            "*",
            "year(typed.tourney_date) AS season",
            f"concat_ws(',', {bad_columns_sql}) AS bad_columns",
        )
    )
    lines = materialize(
        lines if seasons is None else lines.filter(col("season").isin(*seasons))
    )

    typed_columns = [
        f"typed.{name}" if name in _COLUMN_PARSERS else name for name in FEED_COLUMNS
    ]
    writes = [
        (
            archive,
            lines.filter("bad_columns = ''").selectExpr(
                "line_id", *_PARTITION_COLUMNS, *typed_columns
            ),
        ),
        (quarantine, lines.filter("bad_columns <> ''").drop("typed")),
    ]

    def should_retain(partition: dict[str, str]) -> bool:
        return seasons is not None and partition["season"] not in map(str, seasons)

    run_concurrently(
        feed.sparkSession,
        lambda write: write[0].replace_partitions(
            write[1], _PARTITION_COLUMNS, should_retain
        ),
        writes,
    )


@job
def typed_match_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every column of each match's latest feed line with parsed types, and return a status report.

    The report has each match's status, the columns that failed to parse and a few of the parsed values.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    archive = warehouse.side_table("match_archive")
    quarantine = warehouse.side_table("quarantined_lines")
    archive_lines(dataset.feed(), archive, quarantine)

    report_columns = ("tourney_date", "minutes", "winner_ht", "winner_age", "w_ace")
    archived = archive.read().selectExpr(
        "line_id",
        "tour",
        "'archived' AS status",
        "'' AS bad_columns",
        "season",
        *report_columns,
    )
    parsed_columns = [
        _COLUMN_PARSERS[name](name).alias(name) for name in report_columns
    ]
    status = lit("quarantined").alias("status")
    return archived.unionByName(
        quarantine.read().select(
            "line_id", status, "bad_columns", *_PARTITION_COLUMNS, *parsed_columns
        )
    )
