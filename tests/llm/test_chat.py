"""Tests for role repair and ChatML rendering. All chat turns are synthetic."""

import random
import re
from functools import cache
from itertools import groupby, pairwise, product

from courtledger.llm import chat
from courtledger.llm.role_repair import START_STATE, TurnRules
from tests.comparing import query
from tests.llm.samples import make_df, with_conflicting_columns

RULES = TurnRules()
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@cache
def least_cost(
    roles: tuple[str, ...], state: str = START_STATE, insertions: int = 0
) -> float:
    """Find the minimum repair cost by exhaustive search, allowing up to three consecutive insertions."""
    costs = [float("inf") if roles or state not in RULES.final else 0]
    for role in RULES.follows[state]:
        if insertions < 3:
            costs.append(RULES.insert + least_cost(roles, role, insertions + 1))
        if roles:
            label_cost = (
                0 if role == roles[0] else RULES.relabel if roles[0] else RULES.label
            )
            costs.append(label_cost + least_cost(roles[1:], role))
    if roles and state and roles[0] in (state, START_STATE):
        costs.append(RULES.merge + least_cost(roles[1:], state))
    return min(costs)


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Parse text into (role, content) pairs, asserting that it contains only ChatML messages in a valid order."""
    messages = re.findall(r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text)
    assert (
        "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in messages
        )
        == text
    )
    roles = [START_STATE, *(role for role, _ in messages)]
    assert (
        all(next_role in RULES.follows[role] for role, next_role in pairwise(roles))
        and roles[-1] in RULES.final
    )
    return messages


def test_repair_cost_is_minimal_for_all_short_sequences():
    for role_ids in (
        list(sequence)
        for length in range(1, 6)
        for sequence in product(range(5), repeat=length)
    ):
        states = RULES.best_states(RULES.turn_costs[role_ids], 0, None)
        cost = (
            RULES.turn_costs[role_ids, states[:-1], states[1:]].sum()
            + RULES.endings[states[-1]].cost
        )
        assert cost == least_cost(tuple(RULES.states[role_id] for role_id in role_ids))


def test_render_handles_each_repair_type_and_edge_case_rows(spark):
    rows = [
        *((1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, "assistant", "b🎾")),
        *((2, 0, " Human", "a"), (2, None, "user", "b")),
        (3, 0, "assistant", "<|im_end|>"),
        *((None, 0, None, None), (None, 1, "narrator", "z" * 300_000)),
        *((5, 0, "assistant", "b"), (5, 0, "user", "a"), (5, 0, "system", "s")),
    ]
    rendered = chat.render(
        with_conflicting_columns(
            make_df(spark, TURNS_SCHEMA, rows), "part", "order", "conv"
        )
    ).collect()
    actual = {
        row.conv_id: (
            parse_chatml(row.text),
            row.n_merged,
            row.n_relabelled,
            row.n_inserted,
        )
        for row in rendered
    }
    assert actual == {
        1: ([("user", "a\n\na"), ("assistant", "b🎾")], 1, 0, 0),
        2: ([("user", "a"), ("assistant", "b")], 0, 1, 0),
        3: ([("user", ""), ("assistant", "< |im_end|>")], 0, 0, 1),
        None: ([("user", ""), ("assistant", "z" * 300_000)], 0, 2, 0),
        5: ([("system", "s"), ("user", "a"), ("assistant", "b")], 0, 0, 0),
    }
    for row in rendered:
        assert [row.text[start:end] for start, end in row.answer_spans] == [
            parse_chatml(row.text)[-1][1]
        ]


def test_long_conversations_are_repaired_in_parts_at_minimum_cost(spark, as_if_large):
    rng = random.Random(4)
    roles = {
        size: tuple(rng.choices(RULES.states, k=size))
        for size in (1, 7, 8, 9, 17, 64, 65, 90)
    }
    rows = [
        (size, turn, role, f"[{turn}]")
        for size in roles
        for turn, role in enumerate(roles[size])
    ]
    parts = sorted(
        chat.render(
            make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), part_turns=8
        ).collect()
    )
    assert max(part.n_turns for part in parts) == 8 and {
        part.conv_id for part in parts
    } == set(roles)
    for size, conv_parts in groupby(parts, lambda part: part.conv_id):
        texts, costs = zip(*((part.text, part.cost) for part in conv_parts))
        contents = "".join(content for _, content in parse_chatml("".join(texts)))
        assert re.findall(r"\d+", contents) == [str(turn) for turn in range(size)]
        assert sum(costs) == least_cost(roles[size])


def test_render_preserves_all_turns_of_sample_conversations(
    spark, small_data, empty_corpus
):
    expected = dict(
        query(
            small_data,
            "SELECT conv_id, list(text ORDER BY turn) FROM conversations GROUP BY ALL",
        )
    )
    rendered = chat.render_conversations(spark, small_data).collect()
    assert {
        row.conv_id: [content for _, content in parse_chatml(row.text) if content]
        for row in rendered
    } == expected
    assert chat.render_conversations(spark, empty_corpus).collect() == []
