"""Tests for the driver overhead of Elo ratings: task count and query plan size."""

from courtledger.analytics.elo import compute_monthly_ratings
from courtledger.operators.loops import MessagePassingLoop
from tests.datasets import make_feed, line
from tests.settings import configured, recorded_plans


def test_loop_adds_partitions_only_when_tasks_reach_capacity(spark):
    edges_df = spark.range(3).selectExpr("id AS sender", "id + 1 AS receiver")
    cores = spark.sparkContext.defaultParallelism
    with configured(spark, {"spark.sql.shuffle.partitions": str(20 * cores)}):
        loops = [
            MessagePassingLoop(edges_df, cores * rows_per_core)
            for rows_per_core in (500_000, 3_000_000)
        ]
    assert [
        int(loop.session.conf.get("spark.sql.shuffle.partitions")) for loop in loops
    ] == [cores, 3 * cores]


def test_plan_size_does_not_grow_with_season_length(spark):
    def get_max_shuffle_count(num_months: int) -> int:
        lines = [
            line(month, "a", "b", tourney_date=f"2020{month:02}06")
            for month in range(1, num_months + 1)
        ]
        with recorded_plans() as plans:
            assert (
                compute_monthly_ratings(make_feed(spark, lines)).count()
                == 2 * num_months
            )
        return max(plan.count(") Exchange") for plan in plans)

    assert get_max_shuffle_count(12) == get_max_shuffle_count(8)
