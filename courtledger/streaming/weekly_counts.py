"""Running counts over the streaming feed, grouped by tour and week of play."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    current_timestamp,
    explode,
    expr,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from courtledger.catalog import job
from courtledger.functions.cells import compact_date
from courtledger.layout import DATE, LONG, MATCH_KEY, TEXT, schema_of
from courtledger.operators.columns import all_not_null
from courtledger.sources.dataset import Dataset
from courtledger.sources.storage import scratch_folder
from courtledger.sources.tables import VersionedTable
from courtledger.streaming.batches import MicroBatch, start_stream
from courtledger.streaming.replay import replay_feed

WEEKLY_SCHEMA = schema_of(
    tour=TEXT,
    week_start=DATE,
    line_count=LONG,
    unidentified=LONG,
    match_count=LONG,
    resent=LONG,
)


def maintain_weekly_counts(
    feed: DataFrame, table: VersionedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain line, distinct match and resend counts per tour and week in ``table``. Undated lines get a null week.

    A single streaming aggregation keeps one state row per week for running totals, and one per match to detect
    the first batch it appears in. Unlike ``dropDuplicates``, it pre-aggregates before the shuffle, so a heavily
    duplicated line does not cause skew. There is no watermark because lines can arrive years late.
    """
    tourney_date = compact_date("tourney_date")
    has_match_key = all_not_null(MATCH_KEY)
    match_key = struct("tourney_id", "match_num")
    week_total_key = lit(None)
    grouping_keys = when(has_match_key, array(week_total_key, match_key)).otherwise(
        array(week_total_key)
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp and stays the same on replay.
    batch_time = current_timestamp()
    updates = (
        feed.select(
            "tour",
            trunc(tourney_date, "week").alias("week_start"),
            (~has_match_key).alias("unidentified"),
            batch_time.alias("batch_time"),
            explode(grouping_keys).alias("match"),
        )
        .groupBy("tour", "week_start", "match")
        .agg(
            count("*").alias("line_count"),
            count_if("unidentified").alias("unidentified"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .selectExpr(
            "tour",
            "week_start",
            "line_count",
            "unidentified",
            "bigint(match IS NOT NULL AND is_new) AS match_count",
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            # The state store only commits this batch once all of its rows have been consumed.
            batch.rows.write.format("noop").mode("append").save()
            return
        # max() selects the week's latest running totals, which are never below its earlier or per-match totals.
        merged = (
            batch.rows.unionByName(table.read().drop("resent"))
            .groupBy("tour", "week_start")
            .agg(
                F.max("line_count").alias("line_count"),
                F.max("unidentified").alias("unidentified"),
                F.sum("match_count").alias("match_count"),
            )
        )
        table.replace(
            merged.withColumn(
                "resent", expr("line_count - unidentified - match_count")
            ),
            **batch.receipt
        )

    return start_stream(updates, checkpoint, process_batch, every, output_mode="update")


@job
def stream_weekly_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream, and return the line, match and resend counts per tour and week of play."""
    counts_table = VersionedTable(
        spark, scratch_folder(spark, "weekly_counts"), WEEKLY_SCHEMA
    )
    lines = (
        Dataset(spark, data_dir)
        .table("match_feed")
        .select("line_id", *MATCH_KEY, "tourney_date")
    )
    replay_feed(
        lines,
        lambda feed, checkpoint: maintain_weekly_counts(feed, counts_table, checkpoint),
    )
    return counts_table.read()
