"""Compare title probabilities with a reference implementation that evaluates each bracket recursively."""

from collections import defaultdict

import pytest

from courtledger.analytics.careers import rebuild_draw_brackets
from courtledger.expected import load_expected_sql
from courtledger.models.titles import compute_title_probabilities, title_chances
from courtledger.sources.dataset import Dataset
from tests.comparing import physical_plan, query, collect_sorted
from tests.settings import configured

SIDES_SQL = """
    WITH {{results}}
    SELECT line_id, won, source_id, nullif(greatest({{integer if(won, winner_rank, loser_rank)}}, 0), 0) FROM sides
"""


def reference_bracket_entrants(data_dir: str) -> list[tuple]:
    bracket_links = query(data_dir, load_expected_sql(rebuild_draw_brackets))
    players_by_match = defaultdict(dict)
    for line_id, won, *player in query(data_dir, SIDES_SQL):
        players_by_match[line_id][won] = player
    feeder_matches = {
        (next_id, players_by_match[line_id][True][0]): line_id
        for line_id, next_id, *_ in bracket_links
    }

    def get_side_entrants(
        line_id: int, won: bool, final_id: int, wins_needed: int
    ) -> list[tuple]:
        player_id, rank = players_by_match[line_id][won]
        if (line_id, player_id) in feeder_matches:
            return evaluate_bracket(
                feeder_matches[line_id, player_id], final_id, wins_needed + 1
            )
        return [
            (
                line_id,
                "winner" if won else "loser",
                player_id,
                final_id,
                rank,
                wins_needed,
                1.0,
                True,
            )
        ]

    def win_probability(entrant: tuple, opponent: tuple) -> float:
        return (
            opponent[4] / (entrant[4] + opponent[4])
            if entrant[4] and opponent[4]
            else 0.5
        )

    def evaluate_bracket(line_id: int, final_id: int, wins_needed: int) -> list[tuple]:
        entrants_by_side = {
            won: get_side_entrants(line_id, won, final_id, wins_needed)
            for won in (True, False)
        }
        return [
            (
                *entrant[:6],
                entrant[6]
                * sum(
                    opponent[6] * win_probability(entrant, opponent)
                    for opponent in entrants_by_side[not won]
                ),
                entrant[7] and won,
            )
            for won in entrants_by_side
            for entrant in entrants_by_side[won]
        ]

    final_ids = [
        line_id
        for line_id, next_id, *_, is_final in bracket_links
        if next_id is None and is_final
    ]
    return sorted(
        entrant
        for final_id in final_ids
        for entrant in evaluate_bracket(final_id, final_id, 1)
    )


def test_standard_draws_match_reference(spark, small_data):
    expected = reference_bracket_entrants(small_data)
    assert len(expected) > 500 and collect_sorted(
        title_chances(spark, small_data)
    ) == list(map(pytest.approx, expected))


def test_draws_stream_across_arrow_batch_boundaries(spark, small_data):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        probabilities_df = title_chances(spark, small_data)
        assert "collect_list" not in physical_plan(probabilities_df)
        assert collect_sorted(probabilities_df) == list(
            map(pytest.approx, reference_bracket_entrants(small_data))
        )


def test_irregular_and_oversized_draws_match_reference(spark, odd_data, as_if_large):
    expected = reference_bracket_entrants(odd_data)
    probabilities_df = compute_title_probabilities(
        Dataset(spark, odd_data).feed(), matches_per_task=2
    )
    assert max(entrant[5] for entrant in expected) > 2 and collect_sorted(
        probabilities_df
    ) == list(map(pytest.approx, expected))
