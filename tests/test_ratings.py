"""Test the iterative rating algorithms against plain Python reference solutions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtledger.analytics.elo import elo_ratings, compute_monthly_ratings
from courtledger.analytics.strengths import paired_strengths, player_prestige
from tests.comparing import query
from tests.datasets import make_feed, line, write_dataset

GRAPHS = {
    "one player beats everybody": [(0, loser) for loser in range(1, 60)],
    "one player loses to everybody": [(winner, 0) for winner in range(1, 60)],
    "a lopsided duel beside a self-match": [(1, 2)] * 500 + [(2, 1), (3, 3)],
    "a chain of lopsided duels": [(player + 1, player) for player in range(4)] * 60,
}


def reference_elo(data_dir: str) -> dict:
    matches_by_month = defaultdict(list)
    statement = "WITH {{results}} SELECT date_trunc('month', day)::DATE, winner_id, loser_id FROM results"
    for month, winner, loser in query(data_dir, statement):
        matches_by_month[month].append((winner, loser))
    ratings, history = defaultdict(lambda: 1500.0), {}
    for month in sorted(matches_by_month):
        deltas_by_player = defaultdict(list)
        for winner, loser in matches_by_month[month]:
            delta = 32 / (1 + 10 ** ((ratings[winner] - ratings[loser]) / 400))
            deltas_by_player[winner].append(delta)
            deltas_by_player[loser].append(-delta)
        for player, deltas in deltas_by_player.items():
            history[player, month] = (
                len(deltas),
                ratings[player],
                ratings[player] + sum(deltas),
            )
            ratings[player] += sum(deltas)
    return history


def check_elo(spark, data_dir: str) -> None:
    rows = elo_ratings(spark, data_dir).collect()
    expected = reference_elo(data_dir)
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=1e-12)


def test_elo_on_sample_data(spark, small_data):
    check_elo(spark, small_data)


def test_elo_on_edge_cases_with_hot_key(spark, odd_data, as_if_large):
    check_elo(spark, odd_data)


def test_elo_uses_start_of_month_ratings(spark):
    feed = make_feed(
        spark, [line(1, "a", "b"), line(2, "a", "b", tourney_date="20200131")]
    )
    history = compute_monthly_ratings(feed, start=1000, k_factor=10)
    assert {row.source_id: row.rating_after for row in history.collect()} == {
        "a": 1010,
        "b": 990,
    }
    assert history.sparkSession is spark
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def check_records_and_get_pairs(data_dir: str, rows) -> list[tuple[int, int]]:
    """Return the stored (winner, loser) pairs, asserting that ``rows`` has the same players and win/loss counts."""
    pairs = query(
        data_dir,
        "SELECT winner_id, loser_id FROM stored_matches WHERE winner_id <> loser_id",
    )
    wins = Counter(pair[0] for pair in pairs)
    losses = Counter(pair[1] for pair in pairs)
    assert sorted(row[:3] for row in rows) == sorted(
        (player, wins[player], losses[player]) for player in wins | losses
    )
    return pairs


def check_prestige(spark, data_dir: str) -> None:
    rows = player_prestige(spark, data_dir).collect()
    player_index = {row.player_id: index for index, row in enumerate(rows)}
    adjacency = np.zeros((len(rows), len(rows)))
    for winner, loser in check_records_and_get_pairs(data_dir, rows):
        adjacency[player_index[winner], player_index[loser]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(len(rows)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(rows), 0.15),
    )
    assert [row.prestige for row in rows] == pytest.approx(expected, rel=1e-3)
    assert np.mean([row.prestige for row in rows]) == pytest.approx(1)


def check_strengths(spark, data_dir: str) -> None:
    rows = paired_strengths(spark, data_dir).collect()
    strength = {row.player_id: row.strength for row in rows}
    expected = {player: 2 * value / (value + 1) for player, value in strength.items()}
    for pair in check_records_and_get_pairs(data_dir, rows):
        for player in pair:
            expected[player] += strength[player] / (
                strength[pair[0]] + strength[pair[1]]
            )
    for row in rows:
        assert 0 < row.strength < math.inf
        assert row.expected_wins == pytest.approx(expected[row.player_id])
        assert row.expected_wins == pytest.approx(row.wins + 1, rel=0.02)


@pytest.mark.parametrize("check", [check_prestige, check_strengths])
class TestStoredMatchRankings:
    def test_on_sample_data(self, spark, medium_data, check):
        check(spark, medium_data)

    def test_on_edge_cases_with_hot_keys(self, spark, odd_data, as_if_large, check):
        check(spark, odd_data)

    @pytest.mark.parametrize("pairs", GRAPHS.values(), ids=GRAPHS)
    def test_on_extreme_graphs(self, spark, tmp_path, check, pairs):
        matches = [
            {
                "id": match_id,
                "tourney_id": str(match_id),
                "winner_id": winner,
                "loser_id": loser,
            }
            for match_id, (winner, loser) in enumerate(pairs)
        ]
        check(spark, write_dataset(tmp_path, stored_matches=matches))
