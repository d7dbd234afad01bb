"""The role grammar of a well-formed conversation, and minimum-cost edits to satisfy it.

A well-formed conversation is either empty, or an optional system row followed by user/assistant
pairs. The decoder sees only a *shape*, a string with one symbol per row: `s`, `u` or `a` for a role
with that initial and `o` for any other (uppercase if the text is truncated), or `MUST_GO` for a row
that must be deleted.
"""

from collections.abc import Iterator
from typing import NamedTuple

from gleanery.llm.survivors import Transition, SurvivorPaths

MUST_GO, LAST = "x", "$"
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

START, INSTRUCTED, ASKED, ANSWERED, END = range(5)
# Pruning margin: any state reaches ANSWERED within two insertions, and ANSWERED can continue like
# any other state after deleting a system row or inserting a user turn.
MARGIN = 2 * EDIT_COSTS["I"] + max(EDIT_COSTS["D"], EDIT_COSTS["I"])


class Edit(NamedTuple):
    """An edit: keep (K), reassign role (R), delete (D) or insert (I). `role` is the assigned role."""

    edit: str
    role: str | None
    cost: int


def find_min_cost_edits(
    shape: str, source: int = START, target: int = END
) -> list[Edit]:
    """Return the minimum-cost edit sequence for `shape` from state `source` to state `target`."""
    survivors, committed = _decode(shape + LAST * (target == END), source)
    return [
        edit for step in committed + survivors.undecided(target) for edit in step.label
    ]


def crossings(shape: str, is_last: bool) -> list[Transition]:
    """Return transitions spanning all of `shape`, labelled by their edits' rank per source state."""
    steps = []
    for source in range(END):
        survivors, _ = _decode(shape + LAST * is_last, source)
        costs = survivors.costs
        ranked = sorted(
            costs, key=lambda state: [step.label for step in survivors.undecided(state)]
        )
        steps += [
            Transition(source, target, costs[target], rank)
            for rank, target in enumerate(ranked)
        ]
    return steps


def _decode(symbols: str, source: int) -> tuple[SurvivorPaths, list[Transition]]:
    survivors = SurvivorPaths(source, MARGIN)
    return survivors, [
        step for symbol in symbols for step in survivors.advance(_TRANSITIONS[symbol])
    ]


def _due(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def _iter_row_edits(symbol: str, state: int) -> Iterator[tuple[tuple[Edit, ...], int]]:
    """Yield each valid `(edits, next_state)` pair for one row in the given state."""
    if symbol == LAST:
        if state in (START, ANSWERED):
            yield (), END
        return
    yield (Edit("D", None, EDIT_COSTS["D"]),), state
    if symbol != MUST_GO:
        role, next_state = _due(state)
        penalty = TRUNCATION_COST * symbol.isupper()
        keep_edit = Edit("K", None, EDIT_COSTS["K"] + penalty)
        yield (Edit("R", role, EDIT_COSTS["R"] + penalty),), next_state
        if symbol.lower() == role[0]:
            yield (keep_edit,), next_state
        elif symbol.lower() == "s" and state == START:
            yield (keep_edit,), INSTRUCTED


def _build_transitions(symbol: str) -> list[Transition]:
    """Build one row's minimum-cost transition per state pair, including preceding insertions."""
    best: dict[tuple[int, int], Transition] = {}
    for source in range(END):
        insertions, state = (), source
        while len(insertions) <= 2:
            for row_edits, target in _iter_row_edits(symbol, state):
                edits = insertions + row_edits
                candidate = Transition(
                    source, target, sum(edit.cost for edit in edits), edits
                )
                best[source, target] = min(
                    candidate, best.get((source, target), candidate)
                )
            role, state = _due(state)
            insertions += (Edit("I", role, EDIT_COSTS["I"]),)
    return list(best.values())


_TRANSITIONS = {
    symbol: _build_transitions(symbol) for symbol in "suaoSUAO" + MUST_GO + LAST
}
