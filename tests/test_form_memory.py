"""The window functions for player form process a bounded number of rows per task."""

from courtledger.analytics import form
from tests.datasets import make_feed, line


def test_partition_size_stays_bounded_for_many_appearances(spark, monkeypatch):
    monkeypatch.setattr(form, "APPEARANCES_PER_TASK", 50)
    feed_df = make_feed(spark, [line(i, f"w{i}", f"l{i}") for i in range(1000)])
    partition_sizes = form.compute_player_form(feed_df).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 100
