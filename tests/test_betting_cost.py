"""Test that forecasting and bet settlement share a single scan of the feed."""

from courtledger.models.betting import value_bet_returns
from tests.settings import recorded_plans


def test_value_bet_returns_scans_feed_once(spark, small_data):
    with recorded_plans() as plans:
        assert value_bet_returns(spark, small_data).count() > 0
    assert sum("tourney_date#" in plan for plan in plans) == 1
