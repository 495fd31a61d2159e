"""Generalised suffix automaton for matching text against token sequences, with chaining of nearby matches."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A text span ``[start, end)`` matching ``covered`` template tokens that end before template offset ``reach``."""

    template: int
    start: int
    end: int
    reach: int
    covered: int


class SuffixAutomaton:
    """Recognises every substring of every template. Each state represents substrings with the same end positions."""

    def __init__(self, templates: Sequence[Sequence[int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for template_index, tokens in enumerate(templates):
            state = 0
            for template_end, token in enumerate(tokens, 1):
                state = self._extend(state, token)
                prefixes.append((state, (template_index, template_end)))
        self._places: list[list[tuple[int, int]]] = [[] for _ in self._next]
        for state, occurrence in prefixes:
            while state:
                self._places[state].append(occurrence)
                state = self._link[state]

    def matching_statistics(
        self, tokens: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the end offset, state and length of the longest template substring ending at each (position, token).

        A gap in the positions resets the match.
        """
        state = length = end = 0
        for position, token in tokens:
            if position != end:
                state = length = 0
            while state and token not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._next[state].get(token, 0)
            length = length + 1 if state else 0
            end = position + 1
            yield end, state, length

    def maximal_matches(
        self, tokens: Iterable[tuple[int, int]], min_length: int
    ) -> list[Match]:
        """Return all maximal exact matches of at least ``min_length`` tokens, sorted by template and start."""
        matches = {}
        for end, state, length in self.matching_statistics(tokens):
            if length < min_length:
                continue
            lengths = {}
            while length >= min_length:
                for occurrence in self._places[state]:
                    lengths.setdefault(occurrence, length)
                state = self._link[state]
                length = self._longest[state]
            for (template, template_end), length in lengths.items():
                matches[template, end - length, template_end - length] = Match(
                    template, end - length, end, template_end, length
                )
        return sorted(matches.values())

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._next[last_state]:
            return self._solid_target(last_state, token)
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return the transition's target state, cloning it first if it also represents longer substrings."""
        target = self._next[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1


def chain_matches(matches: Iterable[Match], max_gap: int) -> list[Match]:
    """Chain one template's sorted matches that advance in both the text and the template.

    Chained matches are at most ``max_gap`` tokens apart in the text. Each match extends the chain that maximizes its
    token coverage. Returns the best chain for each start position.
    """
    best_by_start, active_chains = {}, []
    for match in matches:
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= max_gap
        ]
        candidates = [match]
        for chain in active_chains:
            coverage_gain = min(
                match.covered, match.end - chain.end, match.reach - chain.reach
            )
            if coverage_gain > 0:
                candidates.append(
                    match._replace(
                        start=chain.start, covered=chain.covered + coverage_gain
                    )
                )
        best_chain = max(candidates, key=lambda chain: (chain.covered, chain.start))
        active_chains.append(best_chain)
        if (
            best_chain.start not in best_by_start
            or best_by_start[best_chain.start].covered < best_chain.covered
        ):
            best_by_start[best_chain.start] = best_chain
    return list(best_by_start.values())
