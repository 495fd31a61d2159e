"""Feature computation for the winner model processes a bounded number of rows per task."""

import re

from courtledger.analytics import form
from courtledger.models.winner import build_match_features
from tests.datasets import make_feed, line
from tests.settings import recorded_plans


def test_both_shuffles_scale_partitions_with_appearance_count(spark, monkeypatch):
    monkeypatch.setattr(form, "APPEARANCES_PER_TASK", 50)
    with recorded_plans() as plans:
        features_df = build_match_features(
            make_feed(spark, [line(i, f"w{i}", f"l{i}") for i in range(500)])
        )
    shuffles = re.findall(
        r"hashpartitioning\((\w+)#\w+, (\d+)\), REPARTITION_BY_NUM", plans[-1]
    )
    assert {key for key, num_partitions in shuffles if int(num_partitions) >= 20} == {
        "source_id",
        "line_id",
    }
    assert features_df.count() == 500
