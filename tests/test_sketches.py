"""Test sketch-based approximations against exact results."""

from pathlib import Path

import pytest

from courtledger.analytics import sketches
from courtledger.expected import load_partial_sql
from courtledger.layout import MATCHES, MATCH_NAME_KEY
from courtledger.sources.tables import VersionedTable
from tests.comparing import query


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_cardinalities_are_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:3]: row[3:]
        for row in query(data_dir, load_partial_sql(sketches, "exact_cardinalities"))
    }
    rows = sketches.approx_feed_cardinalities(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        assert row.line_count == exact_counts[row[:3]][0]
        assert row[4:] == pytest.approx(exact_counts[row[:3]][1:], rel=0.05, abs=3)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations_by_group = {
        row[:3]: row[3]
        for row in query(data_dir, load_partial_sql(sketches, "all_durations"))
    }
    rows = sketches.approx_duration_quantiles(spark, data_dir).collect()
    assert len(rows) == len(durations_by_group)
    for row in rows:
        minutes = durations_by_group[row[:3]]
        assert row.match_count == len(minutes) and list(row[4:]) == sorted(row[4:])
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            assert estimate in minutes
            assert (
                sum(value < estimate for value in minutes)
                <= (quantile + 0.005) * len(minutes) + 1
            )
            assert (
                sum(value <= estimate for value in minutes)
                >= (quantile - 0.005) * len(minutes) - 1
            )


def test_reports_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    rows = sketches.approx_frequent_keys(spark, data_dir).collect()
    for column in MATCH_NAME_KEY:
        exact_counts = dict(
            query(
                data_dir,
                "WITH {{feed}} " + f"SELECT {column}, count(*) FROM feed GROUP BY 1",
            )
        )
        total = sum(exact_counts.values())
        reported = {row.key_value: row for row in rows if row.column_name == column}
        assert {
            value for value, count in exact_counts.items() if count >= 0.002 * total
        } - set(reported) <= {None}
        for value, row in reported.items():
            assert (
                value is not None
                and exact_counts[value] >= 0.001 * total
                and row.total_rows == total
            )
            assert abs(row.estimated_rows - exact_counts[value]) <= 0.001 * total


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN 'frequent' WHEN id % 1001 = 1 THEN 'rare' ELSE string(id) END AS value"
    (row,) = sketches.find_frequent_values(
        spark.range(500_000).selectExpr(value_expr), ["value"]
    ).collect()
    assert row.key_value == "frequent" and abs(row.estimated_rows - 1000) <= 500


def test_key_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_keys = set(
        query(data_dir, "SELECT tourney_id, winner_id, loser_id FROM stored_matches")
    )
    incoming_rows = query(
        data_dir, "SELECT row_id, tourney_id, winner_id, loser_id FROM offered_matches"
    )
    rows = sketches.approx_stored_key_screen(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        row for row in incoming_rows if None not in row
    )
    incoming_keys = {row[1:4] for row in rows}
    positive_keys = {row[1:4] for row in rows if row.maybe_stored}
    assert incoming_keys & stored_keys and incoming_keys & stored_keys <= positive_keys
    assert len(positive_keys - stored_keys) <= 0.02 * len(incoming_keys - stored_keys)


def test_saved_bloom_filter_is_compact_and_reusable(spark, tmp_path):
    matches = spark.range(200_000).selectExpr(
        "'T' AS tourney_id", "id AS winner_id", "id + 1 AS loser_id"
    )
    sketches.save_key_bloom_filter(matches, VersionedTable(spark, tmp_path))
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*") if path.is_file())
        < 3 * 200_000
    )

    incoming_df = spark.createDataFrame(
        [("T", 1, 2), ("T", 2, 1)], "tourney_id string, winner_id int, loser_id int"
    )
    screened_df = sketches.screen_matches(
        incoming_df, VersionedTable(spark, tmp_path)
    ).orderBy(*MATCHES.key)
    assert [row.maybe_stored for row in screened_df.collect()] == [True, False]
