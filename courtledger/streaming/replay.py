"""Replay of historical data into a streaming source folder in buckets, restarting the stream after each bucket."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from courtledger.sources.csv_folders import MAX_FILE_AGE, unpack_files
from courtledger.sources.dataset import SCHEMAS
from courtledger.sources.feed import as_feed
from courtledger.sources.storage import Location, scratch_folder


def read_feed_stream(
    spark: SparkSession, folder: str, max_batch_bytes: str = str(256 << 30)
) -> DataFrame:
    """Stream feed lines from the Parquet files that arrive under ``folder``, regardless of file age."""
    options = {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": MAX_FILE_AGE}
    reader = spark.readStream.schema(SCHEMAS["match_feed"]).options(**options)
    return as_feed(reader.parquet(folder, recursiveFileLookup=True))


def replay_feed(
    lines: DataFrame,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    buckets: int = 2,
) -> None:
    """Replay lines in ``line_id`` buckets, running ``start_query(feed, checkpoint)`` to completion after each."""
    spark = lines.sparkSession
    folder = scratch_folder(spark, "replay")
    lines.withColumn(
        "wave", _arrival_bucket(lines, col("line_id"), buckets)
    ).write.parquet(f"{folder}/due", partitionBy="wave")
    Location(spark, f"{folder}/landed").make_folder()
    for bucket in range(buckets):
        partition_dir = Location(spark, f"{folder}/due/wave={bucket}")
        if partition_dir.exists():
            partition_dir.move_to(Location(spark, f"{folder}/landed/{bucket}"))
            start_query(
                read_feed_stream(spark, f"{folder}/landed"), f"{folder}/progress"
            ).awaitTermination()


def replay_files(
    files: DataFrame,
    start_query: Callable[[str, str], StreamingQuery],
    buckets: int = 3,
) -> None:
    """Replay files in ``modified_at`` buckets, running ``start_query(root, checkpoint)`` to completion after each."""
    folder = scratch_folder(files.sparkSession, "replay")
    file_bucket = _arrival_bucket(
        files, unix_seconds(col("modified_at").cast("timestamp")), buckets
    )
    for bucket in range(buckets):
        unpack_files(files.filter(file_bucket == bucket), f"{folder}/landed")
        start_query(f"{folder}/landed", f"{folder}/progress").awaitTermination()


def _arrival_bucket(df: DataFrame, arrival_time: Column, buckets: int) -> Column:
    """Split the integer ``arrival_time`` range into equal-width buckets and return each row's zero-based index."""
    min_time, max_time = (
        value or 0 for value in df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    )
    boundaries = [
        min_time + (max_time - min_time) * bucket // buckets
        for bucket in range(1, buckets)
    ]
    return sum(
        ((arrival_time > boundary).cast("int") for boundary in boundaries), lit(0)
    )
