"""Find the minimum-cost repair of a role sequence using dynamic programming over a state machine.

A state is the role of the most recent turn. Each turn is represented by a matrix of minimum state transition costs.
The matrix for a sequence of turns is the min-plus product of their individual matrices.
"""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

START_STATE = ""


class RepairAction(NamedTuple):
    """The action for one turn (``keep``, ``relabel`` or ``merge``), preceded by empty turns for ``inserted`` roles."""

    cost: float
    action: str
    inserted: tuple[str, ...] = ()


@dataclass(frozen=True)
class TurnRules:
    """The allowed role transitions, the roles that may end a conversation, and the cost of each repair.

    Relabelling a turn with an unknown role discards no information, so it costs ``label`` instead of ``relabel``.
    """

    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START_STATE: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    final: tuple[str, ...] = ("assistant",)
    label: float = 1
    merge: float = 3
    insert: float = 4
    relabel: float = 5

    @cached_property
    def states(self) -> list[str]:
        """The start state at index 0, followed by the roles."""
        return [START_STATE, *(role for role in self.follows if role != START_STATE)]

    def number(self, role: str | None) -> int:
        """Return the state index of a role, or 0 if the role is unknown."""
        return self.states.index(role) if role in self.follows else 0

    @cached_property
    def moves(self) -> list[list[list[RepairAction]]]:
        """The minimum-cost repair actions, indexed by ``[role_id][from_state][to_state]``."""
        return [
            [
                [
                    min(self._options(role, from_state, to_state))
                    for to_state in self.states
                ]
                for from_state in self.states
            ]
            for role in self.states
        ]

    @cached_property
    def turn_costs(self) -> np.ndarray:
        return np.array(
            [
                [[repair.cost for repair in row] for row in matrix]
                for matrix in self.moves
            ],
            float,
        )

    @cached_property
    def endings(self) -> list[RepairAction]:
        """For each state, the repair that appends the empty turns needed to reach a final role."""

        def find_ending_repair(state: str) -> RepairAction:
            paths = [
                () if state == role else self._shortest_way(state, role)
                for role in self.final
            ]
            repairs = [
                RepairAction(self.insert * len(path), "keep", path)
                for path in paths
                if path is not None
            ]
            return min(repairs, default=RepairAction(np.inf, "keep"))

        return list(map(find_ending_repair, self.states))

    def best_states(
        self, matrices: Sequence[np.ndarray], first: int, last: int | None
    ) -> list[int]:
        """Return the states before and after each matrix on the minimum-cost (Viterbi) path from ``first`` to ``last``.

        If ``last`` is None, the end state is chosen to minimise the total cost, including the ending repair. Ties
        go to the lowest state index, backtracking from the end.
        """
        costs = np.where(np.arange(len(self.states)) == first, 0, np.inf)
        backpointers = []
        for matrix in matrices:
            candidate_costs = costs[:, None] + matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            costs = candidate_costs.min(axis=0)
        if last is None:
            costs = costs + [ending.cost for ending in self.endings]
            last = int(costs.argmin())
        if np.isinf(costs[last]):
            raise ValueError("The turn rules allow no conversation of this length")
        states = [last]
        for predecessors in reversed(backpointers):
            states.append(int(predecessors[states[-1]]))
        return states[::-1]

    def _options(
        self, role: str, from_state: str, to_state: str
    ) -> Iterator[RepairAction]:
        yield RepairAction(np.inf, "keep")
        if from_state == to_state != START_STATE and role in (to_state, START_STATE):
            yield RepairAction(self.merge, "merge")
        if path := self._shortest_way(from_state, to_state):
            label_cost = (
                0
                if role == to_state
                else self.label if role == START_STATE else self.relabel
            )
            yield RepairAction(
                label_cost + self.insert * (len(path) - 1),
                "keep" if role == to_state else "relabel",
                path[:-1],
            )

    def _shortest_way(self, source: str, target: str) -> tuple[str, ...] | None:
        """Find the shortest valid role path after ``source`` that ends at ``target``, using breadth-first search."""
        queue = deque((role,) for role in self.follows[source])
        visited = set()
        while queue:
            path = queue.popleft()
            if path[-1] == target:
                return path
            if path[-1] not in visited:
                visited.add(path[-1])
                queue.extend((*path, role) for role in self.follows[path[-1]])
        return None


def combine_cost_matrices(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Combine the cost matrices of consecutive turns using the min-plus product."""
    return reduce(lambda left, right: (left[:, :, None] + right).min(axis=1), matrices)
