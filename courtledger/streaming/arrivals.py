"""Incremental ingestion of new CSV files, which avoids rereading every folder on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, shiftleft, unix_micros
from pyspark.sql.streaming import StreamingQuery

from courtledger.catalog import job
from courtledger.layout import CSV_HEADERS
from courtledger.operators.columns import add_missing_columns
from courtledger.operators.joins import left_join_stored, lookup
from courtledger.operators.lineage import stage
from courtledger.operators.ordering import with_global_row_number
from courtledger.sources.csv_folders import FILE_SCHEMA, CsvFile, CsvFolders
from courtledger.sources.dataset import LANDING_SCHEMA, Dataset
from courtledger.sources.storage import scratch_folder
from courtledger.sources.tables import VersionedTable, literal_table
from courtledger.streaming.batches import MicroBatch, start_stream
from courtledger.streaming.replay import replay_files

# Number of low bits in a line id that hold the record number. The high bits hold the file number.
_RECORD_BITS = 34


def land_new_files(
    folders: CsvFolders,
    landing_table: VersionedTable,
    checkpoint: str,
    every: str | None = None,
    deliveries: DataFrame | None = None,
) -> StreamingQuery:
    """Append the records of each new CSV file to ``landing_table`` exactly once, with a stable ``line_id``.

    Ids increase across batches. Within a batch they are ordered by file modification time, path and record number.
    If a copy did not preserve modification times, ``deliveries`` can supply ``modified_at`` for each ``file_path``.

    The stream contains only the list of new files. The batch reader parses them, so they are read exactly as in a
    batch run and very large files are split across tasks.
    """
    notifications_dir = f"{checkpoint}/hidden_files"
    spark, folders = folders.spark, folders.for_many_files()

    def ingest_batch(batch: MicroBatch) -> None:
        files = (
            []
            if batch.is_in(landing_table)
            else [CsvFile(*row) for row in batch.rows.dropna().collect()]
        )
        if files:
            offset = landing_table.properties.get("files_landed", 0)
            records = folders.read_with_headers(CSV_HEADERS, files).filter(
                col("record_no") > 0
            )
            file_numbers = _assign_file_numbers(
                literal_table(folders.spark, files, FILE_SCHEMA), deliveries, offset
            )
            line_id = shiftleft("file_no", _RECORD_BITS) + col("record_no")
            # Only large files can cause skew, and detecting hot keys requires parsing every file again.
            join_fn = lookup if folders.any_large(files) else DataFrame.join
            lines = join_fn(records, file_numbers, "file_path", "inner").withColumn(
                "line_id", line_id
            )
            landing_table.append(
                lines.select(*LANDING_SCHEMA.names),
                files_landed=offset + len(files),
                **batch.receipt,
            )
        if every:
            folders.announce_hidden(notifications_dir)

    # The rate source forces a batch on every trigger, so hidden files are detected even when no other files arrive.
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    heartbeats = add_missing_columns(rate_stream.select(), FILE_SCHEMA)
    return start_stream(
        heartbeats.union(folders.arrivals(notifications_dir)),
        checkpoint,
        ingest_batch,
        every,
    )


def _assign_file_numbers(
    files: DataFrame, deliveries: DataFrame | None, offset: int
) -> DataFrame:
    if deliveries is not None:
        logged_at = unix_micros(col("modified_at").cast("timestamp")).alias("logged")
        files = left_join_stored(
            files, deliveries.select("file_path", logged_at), ["file_path"]
        )
        files = files.withColumn(
            "modified_at", coalesce("logged", col("modified_at") * 1000)
        )
    return stage(
        with_global_row_number(
            files, ["modified_at", "file_path"], "file_no", offset
        ).select("file_path", "file_no")
    )


def replay_landing(files: DataFrame, table: VersionedTable) -> None:
    """Replay files into the landing table in ``modified_at`` buckets, restarting the stream after each bucket."""
    replay_files(
        files,
        lambda root, checkpoint: land_new_files(
            CsvFolders(table.spark, root), table, checkpoint, deliveries=files
        ),
    )


@job
def stream_csv_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay file arrivals in buckets, restarting the stream after each, and return the landing table.

    Each file is parsed once, whereas a batch load rereads all files on every run.
    """
    landing_table = VersionedTable(
        spark, scratch_folder(spark, "landing"), LANDING_SCHEMA
    )
    replay_landing(Dataset(spark, data_dir).table("feed_files"), landing_table)
    output_columns = (
        "tourney_id",
        "tourney_name",
        "tourney_date",
        "winner_name",
        "loser_name",
        "score",
    )
    return landing_table.read().select(
        "tour", "file_path", "record_no", *output_columns
    )
