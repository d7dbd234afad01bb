"""Tests for conversation repair against an exhaustive edit search. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

from gleanery.llm import queries, turn_grammar
from gleanery.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from gleanery.llm.survivors import SurvivorPaths
from gleanery.sources.tables import SCHEMAS, create_local_table
from tests.building import read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "admin", "", None]
TEXTS = ["Yes.", "No!", "Why? \n", "cut off", "é ", " \t", "", None]


def reference_repair(rows):
    """Return the cost, audit string and lines of the minimum-cost repair of (role, text, fault) rows.

    Tracks the best candidate's full audit string for each possible last role, without pruning states.
    """

    def select_best_per_state(candidates):
        best_by_state = {}
        for candidate in sorted(candidates):
            if re.fullmatch("s?(ua)*u?", candidate[2]):
                best_by_state.setdefault(candidate[2][-1:], candidate)
        return list(best_by_state.values())

    def apply_edit(candidates, edit, edit_cost, role, text):
        return [
            (
                cost + edit_cost,
                audit + edit,
                initials + (role[:1] or "?"),
                (*lines, f"{role}:{text}"),
            )
            for cost, audit, initials, lines in candidates
        ]

    def with_insertions(candidates):
        for role in ("user", "assistant") * 2:
            candidates = select_best_per_state(
                candidates + apply_edit(candidates, "I", 2, role, "")
            )
        return candidates

    candidates = with_insertions([(0, "", "", ())])
    for role, text, fault in rows:
        next_candidates = [
            (cost + 3, audit + "D", *rest) for cost, audit, *rest in candidates
        ]
        if fault in (None, "truncated"):
            next_candidates += apply_edit(candidates, "K", bool(fault), role, text)
            for new_role in ("user", "assistant"):
                next_candidates += apply_edit(
                    candidates, "R", 2 + bool(fault), new_role, text
                )
        candidates = with_insertions(select_best_per_state(next_candidates))
    cost, audit, _, lines = min(
        candidate
        for candidate in candidates
        if re.fullmatch("(s?(ua)+)?", candidate[2])
    )
    return cost, audit, lines


def reference_reports(rows, expected_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        messages, faults = [], []
        for _, _, role, text in sorted(conv_rows):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            fault = (
                "duplicate"
                if (role, text) in messages
                else None if last_char in ".!?" else "truncated"
            )
            faults.append(fault if last_char else "blank")
            messages.append((role, text))
        turn_numbers = {
            turn for has_turn_number, turn, *_ in conv_rows if has_turn_number
        }
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        cost, audit, lines = reference_repair(
            [(*row, fault) for row, fault in zip(messages, faults)]
        )
        fault_counts = [
            faults.count(fault) for fault in ("blank", "duplicate", "truncated")
        ]
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        yield conv_id, n_gaps, *fault_counts, n_illegal_transitions, cost, audit, digest


def make_random_turns(turn_counts, seed=0):
    rng = random.Random(seed)
    for conv_id, n_turns in turn_counts.items():
        for _ in range(n_turns):
            text = rng.choice(
                [rng.choice(TEXTS), f"{rng.random()}.", f"{rng.random()}"]
            )
            yield conv_id, rng.choice([None, *range(-2, n_turns + 2)]), rng.choice(
                ROLES
            ), text


def table(spark, rows):
    return create_local_table(spark, rows, SCHEMAS["conversations"])


def test_decoder_matches_brute_force_search():
    def get_edit_options(symbol):
        penalty = symbol.isupper()
        keep_or_relabel = [
            ("K", symbol.lower(), penalty),
            ("R", "u", 2 + penalty),
            ("R", "a", 2 + penalty),
        ]
        return [("D", "", 3), *keep_or_relabel * (symbol != "x")]

    insertions = [
        ("I" * len(roles), roles, 2 * len(roles)) for roles in ("", "u", "a", "ua")
    ]
    sequences = [
        *product("suaoSUAOx", repeat=2),
        *product("sUax", repeat=3),
        (),
        *"suaoSUAOx",
    ]
    for symbols in map("".join, sequences):
        slots = [
            insertions,
            *(
                slot
                for symbol in symbols
                for slot in (get_edit_options(symbol), insertions)
            ),
        ]
        expected = min(
            (sum(costs), "".join(audit))
            for audit, roles, costs in (
                zip(*candidate) for candidate in product(*slots)
            )
            if re.fullmatch("(s?(ua)+)?", "".join(roles))
        )
        edits = turn_grammar.find_min_cost_edits(symbols)
        assert (
            sum(edit.cost for edit in edits),
            "".join(edit.edit for edit in edits),
        ) == expected


def test_edits_are_emitted_with_bounded_lag():
    survivors = SurvivorPaths(turn_grammar.START, turn_grammar.MARGIN)
    n_emitted = 0
    transitions = {symbol: turn_grammar.crossings(symbol, False) for symbol in "uax"}
    for n_read, symbol in enumerate("uauauuaxuaa" * 500, 1):
        n_emitted += len(survivors.advance(transitions[symbol]))
        assert n_read - n_emitted < 12


def test_tie_breaking_uses_full_edit_history():
    for n_turns in (200, 201):
        audit = "".join(
            edit.edit for edit in turn_grammar.find_min_cost_edits("u" * n_turns)
        )
        assert audit == reference_repair([("user", "", None)] * n_turns)[1]


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", " "),
        ("user", "Why?"),
    ]
    messages += [("user", "Why?"), ("user", "Because")]
    repairs_df = repair_conversations(
        table(spark, [(7, 2 * i, *row) for i, row in enumerate(messages)])
    )
    assert build_repair_report(repairs_df).first()[:-1] == (
        7,
        5,
        1,
        1,
        1,
        4,
        11,
        "KIKDKDR",
    )
    expected = [
        messages[0],
        ("user", ""),
        messages[1],
        messages[3],
        ("assistant", "Because"),
    ]
    assert (
        extract_repaired_turns(repairs_df).orderBy("position")["role", "text"].collect()
        == expected
    )


def test_reports_match_reference_on_sample_data_and_edge_cases(spark, data):
    rows = [tuple(row.values()) for row in read_rows(data, "conversations")]
    rows += make_random_turns({-i: i % 12 for i in range(1, 600)} | {None: 9})
    rows += [(-1000, 0, "user", "long " * 400_000), (-1001, None, None, None)] * 2
    expected_ids_df = create_local_table(
        spark, [(1,), (1,), (-5000,)], "conv_id bigint"
    )
    reports_df = queries.audit_repairs(
        with_conflicting_columns(table(spark, rows)), expected_ids_df
    )
    assert_same_rows(reports_df, reference_reports(rows, [-5000]))


def test_long_conversations_are_repaired_in_bounded_parts(spark, as_if_large):
    rows = list(make_random_turns({1: 900, None: 70, 3: 8, 4: 7, 5: 2}))
    rows += [(6, turn, "user", f"{turn}?") for turn in range(101)]
    rows += [(7, 0, "user", "Again.")] * 50
    repairs_df = repair_conversations(table(spark, rows), rows_per_part=7)
    assert (
        repairs_df.selectExpr("max(size(filter(edits, e -> e.edit != 'I')))").first()[0]
        == 7
    )
    assert_same_rows(build_repair_report(repairs_df), reference_reports(rows))


def test_empty_input_returns_no_repairs(spark):
    assert queries.audit_repairs(table(spark, [])).collect() == []
