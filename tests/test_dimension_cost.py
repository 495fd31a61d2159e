"""Players and tournaments repeat across many feed lines, so deduplication should avoid sorting every line."""

import pytest

from courtledger.layout import ORDER
from courtledger.plans.builders import player_rows, tournament_rows
from tests.comparing import physical_plan, collect_sorted
from tests.datasets import make_feed, line

LINES = [
    line(-5, "a", "b", tour="atp"),
    line(1, "b", "a"),
    line(2, "a", "c"),
    line(3, "a", "c"),
]


@pytest.mark.parametrize(
    "build, name, expected",
    [
        (
            player_rows,
            "name",
            [("a", (1, False, 2)), ("b", (1, False, 1)), ("c", (1, True, 2))],
        ),
        (tournament_rows, "tourney_id", [("T1", (1, 1))]),
    ],
)
def test_deduplicates_with_hash_aggregate_and_keeps_first_occurrence_order(
    spark, build, name, expected
):
    dimension_df = build(make_feed(spark, LINES))
    assert ") HashAggregate" in physical_plan(dimension_df).partition(") Sort")[0]
    assert collect_sorted(dimension_df, name, ORDER) == expected
