"""Pre-load validation of incoming files and rows."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    min_by,
    size,
    transform,
    when,
)

from courtledger.catalog import job
from courtledger.functions import csv_text
from courtledger.layout import (
    CSV_HEADERS,
    PLAYER_ATTRIBUTES,
    PLAYERS,
    REQUIRED_COLUMNS,
    TABLES,
    TOURS,
)
from courtledger.operators.columns import all_not_null, union_all
from courtledger.operators.constraints import append_violations
from courtledger.operators.dedup import distinct_in_order
from courtledger.operators.joins import lookup
from courtledger.plans.loader import has_bad_integer
from courtledger.quality.warehouse_checks import check_stored_keys
from courtledger.sources.dataset import Dataset

log = logging.getLogger(__name__)


def build_file_reports(files: DataFrame, tours: Sequence[str] = TOURS) -> DataFrame:
    """Summarize the header and record field counts of each file (``file_path``, ``file_text``) in one row.

    ``selected`` indicates whether a load would read the file. A file is ``complete`` if it has all required columns
    and no record with more fields than its header. No shuffle is needed, and malformed files do not fail the job.
    """
    header = col("header")
    header_size = size("header")
    field_counts = transform("records", csv_text.cell_count)
    missing_columns = array_except(lit(sorted(REQUIRED_COLUMNS)), header)
    known_columns = lit(list(CSV_HEADERS))
    tour_path_pattern = rf"^(?:{'|'.join(map(re.escape, tours))})/[^/]*\.csv\z"
    return (
        files.select("file_path", csv_text.records(col("file_text")).alias("records"))
        .withColumns(
            {
                "header": coalesce(csv_text.cells(get("records", 0)), array()),
                "widths": field_counts,
            }
        )
        .select(
            "file_path",
            col("file_path").rlike(tour_path_pattern).alias("selected"),
            header_size.alias("header_fields"),
            greatest(size("widths") - 1, lit(0)).cast("long").alias("records"),
            size(F.filter("widths", lambda count: count < header_size))
            .cast("long")
            .alias("short_records"),
            size(F.filter("widths", lambda count: count > header_size))
            .cast("long")
            .alias("long_records"),
            array_join(missing_columns, ",").alias("missing_required"),
            size(
                F.filter(header, lambda name: ~array_contains(known_columns, name))
            ).alias("unknown_fields"),
        )
        .withColumn(
            "complete", (col("missing_required") == "") & (col("long_records") == 0)
        )
    )


def dry_run_player_batches(incoming: DataFrame, players: DataFrame) -> DataFrame:
    """Simulate the player load independently for each ``batch_id``, without writing anything."""
    key_summary = (
        distinct_in_order(incoming, ["batch_id", *PLAYER_ATTRIBUTES], "row_id")
        .groupBy("batch_id", *PLAYERS.key)
        .agg(
            F.count("*").alias("offered"),
            F.min("row_id").alias("row_id"),
            min_by(has_bad_integer(incoming, PLAYERS), "row_id").alias("bad_height"),
        )
    )
    stored_keys = (
        players.select(*PLAYERS.key).distinct().withColumn("stored", lit(True))
    )
    is_new = all_not_null(PLAYERS.key) & col("stored").isNull()
    is_invalid = is_new & col("bad_height")
    is_accepted = count_if(is_invalid) == 0
    return (
        lookup(key_summary, stored_keys, PLAYERS.key)
        .groupBy("batch_id")
        .agg(
            F.sum("offered").alias("offered"),
            count_if(is_invalid).alias("bad_rows"),
            F.min(when(is_invalid, col("row_id"))).alias("first_bad_row_id"),
            is_accepted.alias("accepted"),
            when(is_accepted, count_if(is_new)).otherwise(0).alias("inserted"),
        )
        .withColumn("ignored", col("offered") - col("inserted"))
    )


@job
def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of each incoming file to catch malformed files before they fail a load."""
    return build_file_reports(Dataset(spark, data_dir).table("feed_files"))


@job
def check_player_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the player load and report the expected result for each incoming batch.

    Each batch is checked independently against the stored players, and nothing is written.
    """
    dataset = Dataset(spark, data_dir)
    return dry_run_player_batches(dataset.offered(PLAYERS), dataset.stored(PLAYERS))


@job
def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming rows that a database would reject and the constraint each one violates.

    The stored tables are also checked, and any id or natural key violations in them are logged as errors.
    """
    for violation in (
        check_stored_keys(spark, data_dir)
        .filter("unfilled_rows + surplus_rows > 0")
        .collect()
    ):
        log.error("A stored table breaks its own rules: %s", violation.asDict())
    dataset = Dataset(spark, data_dir)
    return union_all(
        append_violations(
            dataset.offered(spec),
            dataset.stored(spec),
            spec.key,
            spec.not_null,
            "row_id",
        ).select(lit(spec.name).alias("table_name"), "*")
        for spec in TABLES
    )
