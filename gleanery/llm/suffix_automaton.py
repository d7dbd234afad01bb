"""A generalised suffix automaton over token sequences (Blumer et al., 1985 and 1987)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

ROOT = 0


class Match(NamedTuple):
    """A `length`-token match with exclusive ends: `end` in the text, `pattern_end` in `pattern`."""

    end: int
    length: int
    pattern: int
    pattern_end: int


class SuffixAutomaton:
    """Accepts every substring of any pattern, with at most two states per token.

    `min_lengths` gives the minimum match length to report for each pattern.
    """

    def __init__(self, patterns: Sequence[Sequence[int]], min_lengths: Sequence[int]):
        self.patterns = patterns
        self.shortest = min_lengths
        self.edges: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        prefixes = []
        for pattern_id, pattern in enumerate(patterns):
            state = ROOT
            for end, token in enumerate(pattern, 1):
                state = self._extend(state, token)
                prefixes.append((state, pattern_id, end))
        # Each state's end positions (endpos) in the patterns whose minimum length it meets.
        self.endings: list[list[tuple[int, int]]] = [[] for _ in self.edges]
        for state, pattern_id, end in prefixes:
            while self.lengths[state] >= max(min_lengths[pattern_id], 1):
                self.endings[state].append((pattern_id, end))
                state = self.links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield, per token, the state and length of the longest suffix found in any pattern."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.edges[state]:
                state = self.links[state]
                length = self.lengths[state]
            if token in self.edges[state]:
                state = self.edges[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(self, tokens: Sequence[int]) -> Iterator[Match]:
        """Yield all maximal matches that meet the minimum length, ordered by end position.

        A maximal match cannot be extended on either side. Suffix links are followed to find
        shorter matches that end at the same position as the longest one.
        """
        for end, (state, length) in enumerate(self.matching_statistics(tokens), 1):
            match_lengths = {}
            while state != ROOT:
                for end_position in self.endings[state]:
                    match_lengths.setdefault(end_position, length)
                state = self.links[state]
                length = self.lengths[state]
            for (pattern_id, pattern_end), length in match_lengths.items():
                pattern = self.patterns[pattern_id]
                can_extend = (
                    end < len(tokens)
                    and pattern_end < len(pattern)
                    and tokens[end] == pattern[pattern_end]
                )
                if length >= self.shortest[pattern_id] and not can_extend:
                    yield Match(end, length, pattern_id, pattern_end)

    def _extend(self, last: int, token: int) -> int:
        if token in self.edges[last]:
            return self._split(last, token)
        new_state = self._add_state(self.lengths[last] + 1, ROOT, {})
        while last >= ROOT and token not in self.edges[last]:
            self.edges[last][token] = new_state
            last = self.links[last]
        if last >= ROOT:
            self.links[new_state] = self._split(last, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Find or clone the state whose longest substring is that of `state` plus `token`."""
        target = self.edges[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, self.links[target], dict(self.edges[target]))
        self.links[target] = clone
        while state >= ROOT and self.edges[state].get(token) == target:
            self.edges[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.edges.append(edges)
        return len(self.edges) - 1
