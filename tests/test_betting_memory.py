"""Closing odds, settlement and bet selection process a bounded number of rows per task."""

import re

import pytest

from courtledger.models.betting import get_closing_odds, find_value_bets
from courtledger.models.winner import build_typed_results
from courtledger.operators import skew
from courtledger.operators.joins import lookup, disable_broadcast
from courtledger.operators.lineage import stage
from tests.comparing import physical_plan, collect_sorted
from tests.datasets import make_feed, line
from tests.settings import recorded_plans


def test_betting_shuffle_partitions_scale_with_row_count(spark, monkeypatch):
    feed_df = make_feed(spark, [line(line_id, "a", "b") for line_id in range(1000)])
    results_df = build_typed_results(feed_df)
    forecasts_df = results_df.selectExpr(
        "line_id",
        "day",
        "'a' AS first_id",
        "'b' AS second_id",
        "true AS first_won",
        "0.75D AS p_first",
    )
    # Synthetic quotes: two per match, with the later one priced at 3.0.
    quotes_df = spark.range(2000).selectExpr(
        *(
            "id AS quote_id",
            "'wta' AS tour",
            "'T1' AS tourney_id",
            "string(id div 2) AS match_num",
        ),
        *(
            "'made up' AS bookmaker",
            "timestamp_seconds(id) AS quoted_at",
            "timestamp_seconds(9000) AS starts_at",
        ),
        *(
            "'a' AS player_a",
            "2.0D + id % 2 AS price_a",
            "'b' AS player_b",
            "1.4D AS price_b",
        ),
    )
    # Stage the quotes so that, as with a stored table, Spark cannot constant-fold columns out of the keys.
    odds_df = stage(quotes_df)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50, raising=False)
    with recorded_plans() as plans:
        bets_df = find_value_bets(
            forecasts_df, get_closing_odds(odds_df, feed_df, results_df)
        )
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", "".join([*plans, physical_plan(bets_df)])
    )
    assert min(map(int, partition_counts)) >= 20
    assert collect_sorted(bets_df, "line_id", "backed_id", "odds") == [
        (line_id, "a", 3.0) for line_id in range(1000)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_distributes_hot_key_across_requested_partitions(spark, how):
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 3000, 0, id) AS key")
    lookup_df = spark.range(3500).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(
        skewed_df, disable_broadcast(lookup_df), "key", how, partitions=20
    )
    partition_sizes = joined_df.rdd.glom().map(len).collect()
    assert len(partition_sizes) == 20 and max(partition_sizes) <= 600
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )
