"""Test the physical plan properties and fault tolerance that jobs need to run on a cluster."""

import re
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from courtledger.analytics.careers import player_country_history
from courtledger.analytics.form import compute_common_opponent_records
from courtledger.analytics.season_reports import season_leaders
from courtledger.expected import load_expected_sql
from courtledger.layout import MATCHES
from courtledger.operators.joins import left_join_stored
from courtledger.plans.feed_jobs import build_players, scan_csv_folders
from courtledger.plans.loader import load
from courtledger.quality.deliveries import validate_csv_files
from courtledger.quality.feed_checks import serve_stat_violations
from courtledger.sources.dataset import Dataset
from courtledger.sources.feed import latest_match_lines
from tests.comparing import assert_equals_sql, physical_plan, collect_sorted
from tests.datasets import make_feed, line
from tests.settings import losing_shuffle_files


def test_scan_prunes_columns_and_pushes_down_tour_filter(spark, odd_data):
    plan = physical_plan(build_players(spark, odd_data))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 9
    assert "In(tour, [atp,wta])" in plan


@pytest.mark.parametrize(
    "job", [scan_csv_folders, validate_csv_files, serve_stat_violations]
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, odd_data, job):
    assert not re.search("Exchange|Python|Arrow", physical_plan(job(spark, odd_data)))


def test_deduplication_uses_partial_aggregation(spark, odd_data):
    assert "partial_max_by" in physical_plan(
        latest_match_lines(Dataset(spark, odd_data).feed(), ["score"])
    )


def test_top_ten_limit_is_applied_before_shuffle(spark, odd_data):
    assert "row_number(), 10, Partial" in physical_plan(season_leaders(spark, odd_data))


def test_small_batch_prefilters_large_table_with_broadcast_semi_join(spark):
    stored_df = spark.range(5_000_000).selectExpr("id div 2 AS key", "true AS stored")
    joined_df = left_join_stored(spark.range(-1, 2).toDF("key"), stored_df, ["key"])
    assert "BroadcastHashJoin LeftSemi" in physical_plan(joined_df)
    assert collect_sorted(joined_df) == [(-1, None), (0, True), (1, True)]


def count_generated_rows(df: DataFrame) -> int:
    """Execute the query and return the total output row count of its Generate nodes."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Generate":
            total += node.longMetric("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return total


def test_common_opponents_scale_linearly_with_match_days(spark):
    def measure_generated_rows(weeks: int) -> int:
        days = [
            f"{date(2020, 1, 6) + timedelta(weeks=week):%Y%m%d}"
            for week in range(weeks)
        ]
        schedule = enumerate(product(days, combinations("abcde", 2)))
        feed = make_feed(
            spark,
            [
                line(line_id, *pair, tourney_date=day)
                for line_id, (day, pair) in schedule
            ],
        )
        return count_generated_rows(compute_common_opponent_records(feed))

    assert 0 < measure_generated_rows(80) <= 2 * measure_generated_rows(40)


def test_load_is_deterministic_under_task_retries(spark, odd_data, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is lost on purpose")

    def run_load(incoming_df: DataFrame) -> tuple:
        table = dataset.table_copy(MATCHES)
        return load(incoming_df, table, MATCHES, "row_id"), collect_sorted(table.read())

    dataset = Dataset(spark, odd_data)
    incoming_df = dataset.offered(MATCHES)
    assert run_load(
        incoming_df.repartition(3).mapInArrow(fail_first_attempt, incoming_df.schema)
    ) == run_load(incoming_df)


@pytest.mark.parametrize("job", [player_country_history])
def test_ids_and_runs_are_correct_after_shuffle_file_loss(
    spark, odd_data, as_if_large, job
):
    with losing_shuffle_files(spark):
        assert_equals_sql(job(spark, odd_data), odd_data, load_expected_sql(job))
