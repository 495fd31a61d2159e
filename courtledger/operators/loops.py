"""Iterative graph processing with one shuffle per superstep.

Edges and node state are co-partitioned by hash, so only messages are shuffled. The loop runs in a session
with adaptive query execution (AQE) disabled, because AQE would lose a checkpoint's partitioning information.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from courtledger.operators.columns import union_all
from courtledger.operators.lineage import materialize, stage
from courtledger.operators.skew import SALTS_PER_PARTITION, is_hot_key, find_hot_keys
from courtledger.session import partitions_for, clone_session

_MIN_EDGES_PER_TASK = 25_000
_MAX_EDGES_PER_TASK = 1_000_000
_MIN_PARTITIONS = 2
# A checkpoint inherits its plan's size estimate, whose digit count doubles each step. Staging to a table resets it.
_STEPS_PER_RESET = 8
_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


class MessagePassingLoop:
    """Pregel-style loop in which each edge's ``sender`` sends one value from its state to the ``receiver``.

    The state is a DataFrame with one row per ``node``. Hot nodes are salted on the ``slice`` column: each salt
    bucket holds a replica of the state and a subset of the edges, and partial sums are merged after each step.
    """

    def __init__(self, edges: DataFrame, edges_per_step: int):
        self._home = edges.sparkSession
        target_partitions = max(_MIN_PARTITIONS, edges_per_step // _MIN_EDGES_PER_TASK)
        # Each task adds driver overhead on every step, so prefer fewer, larger tasks.
        partitions = min(
            target_partitions,
            partitions_for(self._home, edges_per_step, _MAX_EDGES_PER_TASK),
        )
        self.session = clone_session(
            self._home, {**_SETTINGS, "spark.sql.shuffle.partitions": partitions}
        )
        self._slices = SALTS_PER_PARTITION * partitions
        self._hot = find_hot_keys(
            edges.selectExpr("explode(array(sender, receiver)) AS node"),
            ["node"],
            partitions,
        )
        self._key = ["node", "slice"] if self._hot else ["node"]
        self._address = ["receiver AS node", "receiver_slice AS slice"][
            : len(self._key)
        ]
        self._edges = stage(edges, self.session)
        self._edge_columns = self._sliced(self._edges).columns
        self._steps = 0
        self._cached: list[DataFrame] = []

    def edges(self) -> DataFrame:
        """Return the edges co-partitioned with sender state, cached until ``finish`` because every step reads them."""
        self._cached.append(
            materialize(self._sliced(self._edges).repartition(*self._key)).cache()
        )
        return self._cached[-1]

    def agenda(
        self, condition: str, state: DataFrame, message_col: str, default: float
    ) -> DataFrame:
        """Return the edges matching ``condition``, plus a node row (null ``receiver``) for each endpoint.

        Every row carries its node's ``message_col`` value, or ``default`` if the node is missing from ``state``.
        """
        edges = self._sliced(self._edges.filter(condition))
        endpoints = edges.selectExpr(*self._address).union(edges.select(*self._key))
        if self._hot:
            # A node's final state is read from salt bucket 0, so include that bucket even if it has no edges.
            endpoints = endpoints.union(endpoints.withColumn("slice", lit(0)))
        nodes = (
            endpoints.distinct()
            .join(state, "node", "left")
            .fillna(default, message_col)
        )
        return union_all([nodes, edges]).withColumn(
            message_col, expr(self._of_node(message_col))
        )

    def idle(self, condition: str, state: DataFrame) -> DataFrame:
        """Return the state of nodes that have no edge matching ``condition``."""
        endpoints = self._edges.filter(condition).selectExpr(
            "explode(array(sender, receiver)) AS node"
        )
        return state.join(endpoints.distinct(), "node", "left_anti")

    def start(self, state: DataFrame) -> DataFrame:
        """Stage and partition the initial state in the loop's session, replicating hot nodes across salt buckets."""
        state = stage(state, self.session)
        if self._hot:
            max_salt = self._if_hot("node", lit(self._slices - 1))
            state = state.withColumn("slice", explode(sequence(lit(0), max_salt)))
        return state.repartition(*self._key)

    def step(
        self,
        state: DataFrame,
        edges: DataFrame,
        message_expr: str,
        sums: dict[str, str],
        updates: list[str],
    ) -> DataFrame:
        """Run one superstep, defined by SQL expressions, and return the checkpointed next state.

        ``message_expr`` is evaluated on the sender's state and the edge, and is delivered as ``heard``.
        ``sums`` maps output columns to expressions to sum, which may use ``heard``, the edge and the receiver's state.
        ``updates`` computes the next state from the current state and those sums.
        """
        edge_attrs = [
            name
            for name in edges.columns
            if name not in (*self._key, "receiver", "receiver_slice")
        ]
        hinted_state = state.hint("shuffle_hash")
        messages = edges.join(hinted_state, self._key).selectExpr(
            *self._address, *edge_attrs, f"{message_expr} AS heard"
        )
        sum_aggs = [
            f"coalesce(sum({term}), 0) AS {name}" for name, term in sums.items()
        ]
        if set(sums.values()) <= {"heard", *edge_attrs}:
            # These sums don't use receiver state, so they can be combined map-side and joined as one row per key.
            totals = messages.groupBy(*self._key).agg(*map(expr, sum_aggs))
            agg_df = state.join(totals.hint("shuffle_hash"), self._key, "left")
            agg_df = agg_df.withColumns({name: coalesce(name, lit(0)) for name in sums})
        else:
            state_aggs = [
                f"first({name}) AS {name}"
                for name in state.columns
                if name not in self._key
            ]
            agg_df = (
                hinted_state.join(messages, self._key, "left")
                .groupBy(*self._key)
                .agg(*map(expr, state_aggs + sum_aggs))
            )

        self._steps += 1
        next_state = self._over_slices(agg_df, sums).selectExpr(*self._key, *updates)
        return (
            materialize(next_state)
            if self._steps % _STEPS_PER_RESET
            else stage(next_state).repartition(*self._key)
        )

    def relay(
        self,
        agenda: DataFrame,
        condition: str,
        message_col: str,
        sums: dict[str, str],
        updates: list[str],
    ) -> DataFrame:
        """Lazy variant of ``step``: send messages along the ``agenda`` edges matching ``condition``, then drop them.

        The remaining rows go through the same shuffle and are scanned only once, so chained calls build one plan
        of linear size that runs as a single job. A hot node's rows stay distributed across its salt buckets.
        """
        condition = f"coalesce({condition}, false)"
        routing_exprs = [
            f"if({condition}, {dst}, {src}) AS {src}"
            for src, dst in zip(self._key, ("receiver", "receiver_slice"))
        ]
        other_cols = f"* EXCEPT ({', '.join(self._key)}, {message_col})"
        over_clause = f"OVER (PARTITION BY {', '.join(self._key)})"
        agg_df = (
            agenda.selectExpr(*routing_exprs, other_cols, f"{message_col} AS heard")
            .selectExpr("*", f"{self._of_node('heard')} AS {message_col}")
            .selectExpr(
                "*",
                *(
                    f"sum(if({condition}, {term}, 0)) {over_clause} AS {name}"
                    for name, term in sums.items()
                ),
            )
            .filter(f"NOT {condition}")
        )
        if self._hot:
            merge_window = Window.partitionBy(
                "node", when(isnotnull("receiver"), col("slice"))
            )
            agg_df = agg_df.withColumns(
                {name: F.sum(name).over(merge_window) for name in sums}
            )
            agg_df = agg_df.withColumns(
                {name: expr(self._of_node(name)) for name in sums}
            )
        return agg_df.selectExpr(*self._edge_columns, *updates)

    def finish(self, state: DataFrame) -> DataFrame:
        """Stage the final state in the caller's session, unpersist the cached edges and return the state."""
        final_state = stage(self.without_copies(state), self._home)
        while self._cached:
            self._cached.pop().unpersist()
        return final_state

    def without_copies(self, state: DataFrame) -> DataFrame:
        """Drop the salted replicas of hot nodes, leaving one row per node."""
        return state.filter("slice = 0").drop("slice") if self._hot else state

    def _sliced(self, edges: DataFrame) -> DataFrame:
        if self._hot:
            salt = pmod(xxhash64(*edges.columns), self._slices).cast("int")
            endpoints = {"slice": "sender", "receiver_slice": "receiver"}
            edges = edges.withColumns(
                {
                    name: self._if_hot(node_col, salt)
                    for name, node_col in endpoints.items()
                }
            )
        return edges.withColumnRenamed("sender", "node")

    def _of_node(self, column: str) -> str:
        """Build a SQL window expression that reads ``column`` from the node row (null ``receiver``)."""
        return f"max(if(receiver IS NULL, {column}, NULL)) OVER (PARTITION BY {', '.join(self._key)})"

    def _over_slices(self, agg_df: DataFrame, sums: dict[str, str]) -> DataFrame:
        if not self._hot:
            return agg_df
        node_window = Window.partitionBy("node")
        return agg_df.withColumns(
            {name: F.sum(name).over(node_window) for name in sums}
        ).repartition(*self._key)

    def _if_hot(self, node_col: str, value: Column) -> Column:
        return when(is_hot_key(node_col, self._hot), value).otherwise(0)
