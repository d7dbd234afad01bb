"""Tests for chat histories. All turns are synthetic."""

import pytest

from gleanery.plans import chat
from gleanery.plans.chat import sql
from tests.building import make_chat_event, make_random_chat
from tests.comparing import assert_matches_sql, job_names

SQL_CASES = [
    (chat.turn_context, sql.TURN_CONTEXTS),
    (chat.session_epochs, sql.SESSION_EPOCHS),
    (chat.chat_usage_by_model, sql.USAGE_BY_MODEL),
]


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_results_match_reference_sql(spark, data, tables, job, statement):
    # One conversation spans many slices, with gaps, negative turns and histories crossing slice boundaries.
    turns = [turn for turn in range(-300, 5000, 3) if not 1000 < turn < 2000]
    events = make_random_chat(1, turns, clear_rate=0.01) + make_random_chat(
        2, range(20), clear_rate=0.5
    )
    for source in (data, tables(chat_events=events + events[::7])):
        assert_matches_sql(job(spark, source), statement, source)


def test_clear_flag_resets_context_before_its_own_message(spark, tables):
    events = [
        make_chat_event(1, 0, "user", "first"),
        make_chat_event(1, 1, "assistant", "reply"),
    ]
    events += [make_chat_event(1, 2, "user", "again", cleared=True)]
    contexts = sorted(chat.turn_context(spark, tables(chat_events=events)).collect())
    greeting = ("system", "何かお役に立てることはありますか？")
    assert [row.messages for row in contexts] == [
        [greeting, ("user", "first")],
        [greeting, ("user", "again")],
    ]


def test_transcripts_match_reference_sql(spark, data, tables):
    messages = [
        (None, "user", "b"),
        (None, None, None),
        (-1, "User", ""),
        (2**40, "assistant", "x\n"),
    ]
    messages += [
        (3, "user", "🙂"),
        (3, "user", "\uffff"),
        (3, "user", "🙂"),
        (300, "tool", "z"),
    ]
    rows = [
        {"conv_id": 1, "turn": turn, "role": role, "text": text}
        for turn, role, text in messages
    ]
    for source in (data, tables(conversations=rows)):
        assert_matches_sql(
            chat.conversation_history(spark, source), sql.TRANSCRIPTS, source
        )


def test_long_epoch_yields_complete_contexts_across_partitions(spark, tables):
    roles = ["user" if turn % 300 == 299 else "assistant" for turn in range(3000)]
    events = [
        make_chat_event(1, turn, role, str(turn)) for turn, role in enumerate(roles)
    ]
    contexts_df = chat.turn_context(spark, tables(chat_events=events))
    rows = contexts_df.selectExpr(
        "turn", "messages.content", "spark_partition_id() AS task"
    ).collect()
    assert len(rows) == 10 and len({row.task for row in rows}) > 2
    assert all(
        row.content[1:] == [str(turn) for turn in range(row.turn + 1)] for row in rows
    )
