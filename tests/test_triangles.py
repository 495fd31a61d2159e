"""Check that triangles include their edge labels, so callers can avoid a join over all triangle rows."""

import random
from itertools import combinations

from courtledger.operators.graph import find_triangles
from tests.comparing import collect_sorted


def test_each_triangle_includes_its_three_edge_labels(spark, as_if_large):
    edge_labels = {
        edge: label
        for label, edge in enumerate(
            random.Random(1).sample(list(combinations(range(14), 2)), 60)
        )
    }
    rows = [(*edge[:: (-1) ** label], label) for edge, label in edge_labels.items()]
    expected = [
        (*vertices, *map(edge_labels.get, combinations(vertices, 2)))
        for vertices in combinations(range(14), 3)
        if all(edge in edge_labels for edge in combinations(vertices, 2))
    ]
    assert (
        collect_sorted(
            find_triangles(
                spark.createDataFrame(rows, "one int, other int, number int"), "number"
            )
        )
        == expected
    )
