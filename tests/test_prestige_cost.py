"""Test caching and shuffling in a single message-passing iteration."""

import re

from courtledger.operators.loops import MessagePassingLoop
from tests.comparing import collect_sorted
from tests.settings import recorded_plans


def test_loop_aggregates_before_shuffle_and_caches_edges_until_finish(spark):
    loop = MessagePassingLoop(
        spark.range(1, 4).selectExpr("id AS sender", "0L AS receiver"), 3
    )
    edges = loop.edges()
    state = loop.start(spark.range(4).selectExpr("id AS node", "double(id) AS worth"))
    with recorded_plans() as plans:
        state = loop.step(
            state, edges, "worth", {"received": "heard"}, ["received AS worth"]
        )
    assert (
        not re.search(r"\) Exchange\nInput .*heard#", plans[0])
        and edges.storageLevel.useMemory
    )
    assert collect_sorted(loop.finish(state)) == [
        (0, 6.0),
        (1, 0.0),
        (2, 0.0),
        (3, 0.0),
    ]
    assert not edges.storageLevel.useMemory
