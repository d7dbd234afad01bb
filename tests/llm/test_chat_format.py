"""Tests for chat formatting. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from gleanery.llm import queries
from gleanery.llm.chat_format import format_conversations, parse_turns
from gleanery.sources.tables import SCHEMAS, create_local_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import uses_python_workers, with_conflicting_columns

FRAGMENTS = [
    "### ",
    "#",
    " ",
    ":",
    ": ",
    "\\",
    "</turn>",
    "<\\/turn>",
    "/",
    "\n",
    "$1",
    "🙂",
]


def make_turns(spark, rows):
    return create_local_table(spark, rows, SCHEMAS["conversations"])


def assert_round_trips(turns_df):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns_df.collect():
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    assert_same_rows(
        [row[:5] for row in queries.audit_chat_format(turns_df).collect()], expected
    )


def test_sample_conversations_round_trip_without_python_workers(spark, data):
    turns_df = queries.read_corpus_table(spark, data, "conversations")
    assert_round_trips(turns_df)
    assert not uses_python_workers(queries.audit_chat_format(turns_df))


def test_only_conflicting_content_is_escaped(spark):
    injected_text = r"\### Assistant: </turn> ok"
    messages = [
        ("user", r"C:\tmp #1 a/b: c"),
        ("assistant", injected_text),
        ("a: b", ""),
    ]
    [row] = format_conversations(
        make_turns(spark, [(1, i, *m) for i, m in enumerate(messages)])
    ).collect()
    assert row.formatted.splitlines() == [
        r"### user: C:\tmp #1 a/b: c</turn>",
        r"### assistant: \\##\# Assistant: <\/turn> ok</turn>",
        r"### a:\ b: </turn>",
    ]
    assert "".join(segment.text for segment in row.segments) == row.formatted
    assert [s.text for s in row.segments if s.loss] == [
        r"\\##\# Assistant: <\/turn> ok"
    ]
    assert row.n_escaped_turns == 2


def test_random_control_strings_round_trip(spark):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            i // 5,
            i % 5,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(5000)
    ]
    assert_round_trips(make_turns(spark, rows))


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *[(1, 0, "assistant", "again")] * 2,
        (1, 0, "assistant", "a tie"),
        (1, None, "user", "unnumbered"),
        (1, -3, None, None),
        (None, 0, "user", ""),
        (None, None, None, None),
        (2, 10, "assistant", "long ### \\" * 200_000),
        (2, 9, "Assistant", "another role"),
    ]
    assert_round_trips(with_conflicting_columns(make_turns(spark, rows)))
    assert format_conversations(make_turns(spark, [])).collect() == []


def test_long_conversation_splits_losslessly_into_bounded_parts(spark):
    turns_df = make_turns(spark, [(1, i, "user", f"</turn> {i}") for i in range(250)])
    parts_df = format_conversations(turns_df, turns_per_part=100).orderBy("part")
    sizes = parts_df.select(F.size(parse_turns(F.col("formatted")))).collect()
    assert [size for (size,) in sizes] == [100, 100, 50]
    full_text = format_conversations(turns_df).first().formatted
    assert "".join(part.formatted for part in parts_df.collect()) == full_text
