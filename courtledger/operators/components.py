"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, StructField, StructType

from courtledger.operators.joins import lookup
from courtledger.operators.lineage import restage
from courtledger.shipping import ship_package


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``one``, ``other``) to its ``root``, the smallest node in its component.

    Root nodes are omitted. Each iteration repartitions the links by node, contracts the components within each
    partition, and then points each link at its grandparent. A task emits at most one link per node, so the edges
    of a high-degree node are never all shuffled to one partition.
    """
    ship_package(edges.sparkSession)
    links = edges.filter("one <> other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    schema = StructType(
        [*links.schema, StructField("home", BooleanType())]
    ).toNullable()
    links = links.mapInArrow(_contract_partition_edges, schema)
    while True:
        pointers = restage(
            links.select("node", "parent")
            .repartition("node")
            .mapInArrow(_contract_partition_edges, schema),
            links,
        )
        grandparents = pointers.filter("home").selectExpr(
            "node AS parent", "parent AS onward"
        )
        next_links = lookup(pointers, grandparents, "parent").selectExpr(
            "node",
            "coalesce(onward, parent) AS parent",
            "home AND onward IS NULL AS settled",
        )
        links = restage(next_links, pointers)
        if links.filter("NOT settled").isEmpty():
            return links.select("node", col("parent").alias("root"))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's links to one per non-root node, pointing at the smallest node in its local component.

    ``home`` marks nodes with an outgoing link in this partition. After repartitioning by node, each node has at
    most one such row.
    """
    batches = list(batches)
    if not batches:
        return
    links = pa.Table.from_batches(batches)
    node_ids = pc.unique(
        pa.chunked_array(links["node"].chunks + links["parent"].chunks)
    ).sort()
    node_idx, parent_idx = (
        pc.index_in(links[column], node_ids).to_numpy() for column in ("node", "parent")
    )
    root = find_component_roots(len(node_ids), node_idx, parent_idx)

    is_local = np.zeros(len(node_ids), bool)
    is_local[node_idx] = True
    contracted = pa.record_batch(
        {"node": node_ids, "parent": node_ids.take(root), "home": is_local}
    )
    yield contracted.filter(root != np.arange(len(node_ids)))
