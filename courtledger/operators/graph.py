"""Graph operators on tables of edges, none of which pairs up the neighbours of a node."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
)

from courtledger.operators.joins import lookup, lookup_all, disable_broadcast
from courtledger.operators.lineage import fits_broadcast, restage, stage
from courtledger.session import shuffle_partitions


def find_roots(links: DataFrame) -> DataFrame:
    """For each ``node`` with a ``parent`` in a forest, its ``root`` and the ``hops`` that lead there.

    Every pass replaces a node's pointer by that of its target, which doubles the distance covered.
    """
    pointers = stage(
        links.selectExpr("node", "parent AS root", "1L AS hops", "false AS settled")
    )
    unsettled_before = None
    while unsettled := (travelling := pointers.filter(~col("settled"))).count():
        if unsettled == unsettled_before:
            raise ValueError("The links form a cycle")
        unsettled_before = unsettled
        targets = pointers.selectExpr(
            "node AS root", "struct(root, hops, settled) AS onward"
        )
        jumped = lookup(travelling, disable_broadcast(targets), "root").selectExpr(
            "node",
            "coalesce(onward.root, root) AS root",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.settled, true) AS settled",
        )
        pointers = restage(pointers.filter("settled").union(jumped), pointers)
    return pointers.drop("settled")


def find_triangles(edges: DataFrame, label: str | None = None) -> DataFrame:
    """Each triangle of distinct undirected edges (``one``, ``other``) once, as its corners ``a < b < c``.

    Given a ``label`` column, the labels of the three sides follow as ``ab``, ``ac`` and ``bc``.

    Triangles are where two lists of neighbours overlap. Each edge takes the rest of its list to its other end, and
    comes back with the third corners found there. So only edges are shuffled, never a row per triangle.
    """
    lists = stage(
        _build_oriented_adjacency_lists(
            edges.select(
                "one", "other", (col(label) if label else lit(0)).alias("label")
            )
        )
    )
    # With broadcasts no shuffle would spread the edges, and they are far more work than their size suggests.
    starts = (
        lists.repartition(shuffle_partitions(edges.sparkSession), "one")
        if fits_broadcast(lists)
        else lists
    )
    outward = (
        starts.selectExpr("one", "map_keys(list) AS others")
        .selectExpr(
            "*", "posexplode(slice(others, 1, size(others) - 1)) AS (place, other)"
        )
        .selectExpr("one", "other", "slice(others, place + 2, size(others)) AS later")
    )
    overlap = "transform(array_intersect(later, map_keys(list)), third -> struct(third AS third, list[third] AS far))"
    # Inside a generator the overlap is worked out once, and not again for the filter.
    closed = (
        lookup(outward, lists.toDF("other", "list"), "other", "inner")
        .selectExpr("one", "other", f"explode(array({overlap})) AS thirds")
        .filter("size(thirds) > 0")
    )
    facing = "CASE {} WHEN one THEN far WHEN other THEN list[third] ELSE near END AS {}"
    sides = (
        [facing.format(corner, side) for corner, side in zip("cba", ("ab", "ac", "bc"))]
        if label
        else []
    )
    return (
        closed.join(lists, "one")
        .selectExpr("*", "list[other] AS near")
        .selectExpr("one", "other", "list", "near", "inline(thirds)")
        .selectExpr(
            "*",
            "least(one, other, third) AS a",
            "greatest(least(one, other), least(greatest(one, other), third)) AS b",
            "greatest(one, other, third) AS c",
        )
        .selectExpr("a", "b", "c", *sides)
    )


def _build_oriented_adjacency_lists(edges: DataFrame) -> DataFrame:
    """For each node, as ``one``, a ``list`` that maps its neighbours of higher degree to labels, by rising degree.

    That keeps every list shorter than the square root of twice the number of edges, and leaves a hub almost none.
    """
    ends = ("one", "other")
    degrees = stage(
        edges.select(explode(array(*ends)).alias("node")).groupBy("node").count()
    )
    upward = "(one_degree, one) < (other_degree, other)"
    return (
        lookup_all(edges, *((degrees.toDF(end, f"{end}_degree"), end) for end in ends))
        .selectExpr(
            f"if({upward}, one, other) AS one",
            f"if({upward}, other, one) AS other",
            "greatest(one_degree, other_degree) AS degree",
            "label",
        )
        .repartition("one")
        .groupBy("one")
        .agg(sort_array(collect_list(struct("degree", "other", "label"))).alias("list"))
        .selectExpr("one", "map_from_arrays(list.other, list.label) AS list")
    )
