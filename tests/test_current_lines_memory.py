"""Selecting the latest line per match from a large, wide feed processes a bounded number of rows per task."""

import pytest

from courtledger.layout import FEED_COLUMNS
from courtledger.operators import skew
from courtledger.sources.feed import latest_match_lines
from tests.comparing import physical_plan, collect_sorted
from tests.datasets import make_feed, line


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50, raising=False)


def test_partition_size_stays_bounded_for_large_feed(spark):
    feed_df = make_feed(
        spark,
        [
            line(line_id, "a", "b", match_num=str(line_id % 1000))
            for line_id in range(1200)
        ],
    )
    latest_df = latest_match_lines(feed_df, FEED_COLUMNS)
    assert "ENSURE_REQUIREMENTS" not in physical_plan(latest_df)
    assert max(latest_df.rdd.glom().map(len).collect()) <= 100
    assert collect_sorted(latest_df, "line_id") == [
        (line_id,) for line_id in range(200, 1200)
    ]


def test_hot_match_key_is_deduplicated_before_shuffle(spark):
    feed_df = make_feed(
        spark,
        [
            line(line_id, "a", "b", match_num=str(min(line_id, 3)))
            for line_id in range(1200)
        ],
    )
    latest_df = latest_match_lines(feed_df, FEED_COLUMNS)
    assert "Union" in physical_plan(latest_df)
    assert collect_sorted(latest_df, "line_id") == [(0,), (1,), (2,), (1199,)]


def test_shared_line_id_does_not_duplicate_matches(spark):
    match_nums = sorted(map(str, range(100)))
    feed_df = make_feed(
        spark, [line(7, "a", "b", match_num=num) for num in (*match_nums, None)]
    )
    assert collect_sorted(
        latest_match_lines(feed_df, FEED_COLUMNS), "line_id", "match_num"
    ) == [(7, num) for num in match_nums]


def test_skips_explicit_repartition_when_feed_fits_one_task(spark):
    latest_df = latest_match_lines(
        make_feed(spark, [line(line_id, "a", "b") for line_id in range(50)]),
        FEED_COLUMNS,
    )
    assert (
        "REPARTITION_BY_NUM" not in physical_plan(latest_df) and latest_df.count() == 50
    )
