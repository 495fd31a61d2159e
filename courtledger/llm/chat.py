"""Render conversations for training after a minimum-cost repair of their role sequence.

Long conversations are split into parts, so no task holds more than one part of a conversation at a time. Each part
is reduced to a small cost matrix, and a tree reduction of these matrices yields every part's optimal boundary states.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from courtledger.llm.batches import map_slices, prepare_workers, text_of
from courtledger.llm.corpus import read_table
from courtledger.llm.role_repair import TurnRules, combine_cost_matrices
from courtledger.operators.joins import lookup, disable_broadcast
from courtledger.operators.lineage import stage
from courtledger.operators.ordering import with_row_number_per_key

MAX_TURNS_PER_PART = 512
# Maps role names used by common chat datasets to their canonical names.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_RENDERED_SCHEMA = (
    "text string, roles string, n_turns int, n_merged int, n_relabelled int, n_inserted int, cost double, "
    "answer_spans array<struct<start: long, end: long>>"
)


class ChatTemplate(NamedTuple):
    """Message format, ChatML by default. ``reserved`` markers in message text are escaped by inserting a space."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        for marker in self.reserved:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def render(
    turns_df: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversations from ``conv_id``, ``turn``, ``role`` and ``text`` rows. No text is dropped.

    Returns one row per ``conv_id`` and ``part``, with at most ``part_turns`` turns each. Concatenating the parts in
    order gives the full conversation. ``roles`` lists the roles of the messages that start in a part, and
    ``answer_spans`` holds the code point ranges of the text from ``rules.final`` roles, for use as a loss mask.

    Turns are ordered by ``turn`` with nulls last; ties are broken by the role order in ``rules``, then by text hash.
    Duplicate rows count as separate turns. Null text is treated as empty and a null role as unknown, and all rows
    with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if part_turns < 2:
        raise ValueError("A part must hold at least two turns")
    prepared_df = _prepare_turns(turns_df, rules)
    long_counts_df = stage(
        prepared_df.groupBy("conv").count().where(col("count") > part_turns)
    )
    max_turns = long_counts_df.agg(F.max("count")).first()[0]
    short_df = (
        lookup(prepared_df, long_counts_df, "conv", "left_anti")
        if max_turns
        else prepared_df
    )
    parts_df = _collect_turns(
        short_df.withColumn("part", lit(0).cast("long"))
    ).withColumn("ends", _conversation_boundary_states())
    if max_turns:
        ranked_df = with_row_number_per_key(
            stage(lookup(prepared_df, long_counts_df, "conv", "left_semi")),
            ["conv"],
            ["order"],
            "place",
        )
        long_parts_df = stage(
            _collect_turns(
                ranked_df.withColumn("part", expr(f"(place - 1) div {part_turns}"))
            )
        )
        matrices_df = long_parts_df.select(
            "conv",
            "part",
            _compute_part_cost_matrix(col("turns.order.role"), rules).alias("matrix"),
        )
        boundaries_df = _compute_part_boundary_states(
            stage(matrices_df), -(-max_turns // part_turns), part_turns, rules
        )
        parts_df = parts_df.unionByName(
            long_parts_df.join(disable_broadcast(boundaries_df), ["conv", "part"])
        )

    rendered_type = to_arrow_type(StructType.fromDDL(_RENDERED_SCHEMA))

    @arrow_udf(_RENDERED_SCHEMA)
    def render_batch(turns_batch: pa.Array, boundaries_batch: pa.Array) -> pa.Array:
        rendered_parts = (
            _render_part(part.as_py(), rules, template, **boundaries.as_py())
            for part, boundaries in zip(turns_batch, boundaries_batch)
        )
        return pa.array(rendered_parts, rendered_type)

    prepare_workers(turns_df.sparkSession)
    rendered_df = parts_df.select(
        "conv.conv_id", "part", render_batch("turns", "ends").alias("rendered")
    )
    return rendered_df.select("conv_id", "part", "rendered.*")


def _prepare_turns(turns_df: DataFrame, rules: TurnRules) -> DataFrame:
    """Select each turn's join key ``conv``, sort key ``order`` (which includes the role id) and text.

    ``conv`` wraps the conversation id in a struct to make joins null-safe.
    """
    role_ids = {alias: rules.number(role) for alias, role in ROLE_ALIASES.items()}
    role_ids |= {role: role_id for role_id, role in enumerate(rules.states)}
    role_id_map = map_from_arrays(lit(list(role_ids)), lit(list(role_ids.values())))
    role = coalesce(role_id_map[lower(trim("role"))], lit(0)).alias("role")
    sort_key = struct(
        isnull("turn").alias("unplaced"),
        "turn",
        role,
        xxhash64(text_of("text")).alias("hash"),
    )
    return turns_df.select(
        struct("conv_id").alias("conv"),
        sort_key.alias("order"),
        text_of("text").alias("text"),
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    return df.groupBy("conv", "part").agg(
        sort_array(collect_list(struct("order", "text"))).alias("turns")
    )


def _conversation_boundary_states() -> Column:
    """Return a full conversation's boundary states: the start state, and null to select the cheapest end state."""
    return expr("struct(0 AS first, int(NULL) AS last)")


def _compute_part_cost_matrix(roles: Column, rules: TurnRules) -> Column:
    def compute_matrices(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                combine_cost_matrices(rules.turn_costs[role_ids]).ravel()
                for role_ids in batch.to_pylist()
            ]
        )

    return map_slices(compute_matrices, roles, "array<double>")


def _compute_part_boundary_states(
    matrices_df: DataFrame, max_parts: int, fan_in: int, rules: TurnRules
) -> DataFrame:
    """Compute each part's boundary states (``ends``) by recursively solving groups of ``fan_in`` parts."""

    def reshape_matrices(batch: pa.Array) -> list[np.ndarray]:
        return [
            np.reshape(group, (-1, len(rules.states), len(rules.states)))
            for group in batch.to_pylist()
        ]

    def combine_group_matrices(batch: pa.Array) -> pa.Array:
        return pa.array(
            [combine_cost_matrices(group).ravel() for group in reshape_matrices(batch)]
        )

    @arrow_udf("array<struct<first: int, last: int>>")
    def compute_member_boundaries(
        batch: pa.Array, group_boundaries: pa.Array
    ) -> pa.Array:
        member_boundaries = []
        for group, boundaries in zip(
            reshape_matrices(batch), group_boundaries.to_pylist()
        ):
            entry_states = rules.best_states(group, **boundaries)[:-1]
            member_boundaries.append(
                list(zip(entry_states, [*entry_states[1:], boundaries["last"]]))
            )
        return pa.array(member_boundaries, pa.list_(group_boundaries.type))

    members = sort_array(collect_list(struct("part", "matrix")))["matrix"].alias(
        "members"
    )
    groups_df = (
        matrices_df.groupBy("conv", expr(f"part div {fan_in}"))
        .agg(members)
        .toDF("conv", "part", "members")
    )
    if max_parts <= fan_in:
        groups_df = groups_df.withColumn("ends", _conversation_boundary_states())
    else:
        parent_df = groups_df.select(
            "conv",
            "part",
            map_slices(combine_group_matrices, col("members"), "array<double>"),
        )
        parent_boundaries_df = _compute_part_boundary_states(
            stage(parent_df.toDF(*matrices_df.columns)),
            -(-max_parts // fan_in),
            fan_in,
            rules,
        )
        groups_df = groups_df.join(
            disable_broadcast(parent_boundaries_df), ["conv", "part"]
        )
    exploded_df = groups_df.select(
        "conv",
        "part",
        posexplode(compute_member_boundaries("members", "ends")).alias(
            "member", "ends"
        ),
    )
    return exploded_df.selectExpr("conv", f"part * {fan_in} + member AS part", "ends")


def _render_part(
    turns: list[dict],
    rules: TurnRules,
    template: ChatTemplate,
    first: int,
    last: int | None,
) -> tuple:
    """Render the turns between two boundary states. Only a conversation's final part closes its last message."""
    role_ids = [turn["order"]["role"] for turn in turns]
    states = rules.best_states(rules.turn_costs[role_ids], first, last)
    repairs = [
        rules.moves[role_id][from_state][to_state]
        for role_id, from_state, to_state in zip(role_ids, states, states[1:])
    ]
    fragments, roles, spans, length = [], [], [], 0

    def open_messages(*new_roles: str) -> str:
        text = "".join(
            template.closing + template.opening.format(role=role) for role in new_roles
        )
        has_open_message = bool(first or roles)
        roles.extend(new_roles)
        return text if has_open_message else text.removeprefix(template.closing)

    for turn, repair, state in zip(turns, repairs, states[1:]):
        prefix = (
            template.joint
            if repair.action == "merge"
            else open_messages(*repair.inserted, rules.states[state])
        )
        content = template.defused(turn["text"])
        fragments += [prefix, content]
        length += len(prefix) + len(content)
        if content and rules.states[state] in rules.final:
            spans.append((length - len(content), length))
    if last is None:
        repairs.append(rules.endings[states[-1]])
        fragments += [open_messages(*repairs[-1].inserted), template.closing]

    actions = [repair.action for repair in repairs]
    repair_counts = (
        actions.count("merge"),
        actions.count("relabel"),
        sum(len(repair.inserted) for repair in repairs),
    )
    return (
        "".join(fragments),
        ",".join(roles),
        len(turns),
        *repair_counts,
        sum(repair.cost for repair in repairs),
        spans,
    )


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as ChatML with a valid role sequence, and report the repairs applied."""
    rendered_df = render(read_table(spark, data_dir, "conversations"))
    answer_chars = expr(
        "aggregate(answer_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return rendered_df.withColumn("answer_chars", answer_chars).drop("answer_spans")
