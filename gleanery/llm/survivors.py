"""Online Viterbi decoding that emits each transition of the best path as soon as it is final.

The survivor paths, one per state, end at the leaves of a backpointer tree. Nodes are reference
counted and freed when the count reaches zero. While the root has a single reference, all survivors
descend from one child, so that child is emitted and becomes the root. Memory use scales with the
undecided suffix rather than the input length (Šrámek, Brejová and Vinař, 2007).
"""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A weighted state transition. Labels must be comparable and unique per source state."""

    source: int
    target: int
    cost: int
    label: Any


@dataclass(eq=False)
class _Node:
    parent: "_Node | None"
    move: Transition | None
    cost: int
    references: int = 0


class SurvivorPaths:
    """Tracks the minimum-cost path to each state, breaking ties lexicographically by label.

    `margin` bounds the future cost advantage of any state over another. A path that exceeds the
    best cost by more cannot be optimal or tie, and is pruned so that it does not delay output.
    """

    def __init__(self, state: int, margin: int):
        self.margin = margin
        self._root = _Node(None, None, 0)
        self._leaves = {state: self._root}
        self._undecided: deque[list[_Node]] = deque()

    @property
    def costs(self) -> dict[int, int]:
        """The cumulative cost of each state's survivor path."""
        return {state: leaf.cost for state, leaf in self._leaves.items()}

    def advance(self, transitions: Iterable[Transition]) -> list[Transition]:
        """Advance one step using the candidate `transitions` and return any newly final ones."""
        best: dict[int, _Node] = {}
        for transition in transitions:
            if parent := self._leaves.get(transition.source):
                node = _Node(parent, transition, parent.cost + transition.cost)
                if transition.target not in best or _is_better_path(
                    node, best[transition.target]
                ):
                    best[transition.target] = node
        max_cost = min(node.cost for node in best.values()) + self.margin
        leaves = {state: node for state, node in best.items() if node.cost <= max_cost}
        for leaf in leaves.values():
            leaf.parent.references += 1
        for node in self._leaves.values():
            while not node.references:
                node = node.parent
                node.references -= 1
        self._leaves = leaves
        self._undecided.append(list(leaves.values()))
        return self._settle()

    def undecided(self, state: int) -> list[Transition]:
        """Return the transitions on a state's survivor path that `advance` has not emitted yet."""
        transitions, node = [], self._leaves[state]
        while node is not self._root:
            transitions.append(node.move)
            node = node.parent
        return transitions[::-1]

    def _settle(self) -> list[Transition]:
        finalised = []
        while self._root.references == 1:
            self._root = max(
                self._undecided.popleft(), key=lambda node: node.references
            )
            self._root.parent = None
            finalised.append(self._root.move)
        return finalised


def _is_better_path(node: _Node, other: _Node) -> bool:
    """Compare paths by cost, then by label at the point where they diverge, however far back."""
    if node.cost != other.cost:
        return node.cost < other.cost
    while node.parent is not other.parent:
        node, other = node.parent, other.parent
    return node.move.label < other.move.label
