r"""Format chat transcripts as training text that parses back losslessly into the original turns.

    transcript = { "### " role ": " text "</turn>" newline }

Within a role or text, a backslash escapes `\`, `#`, `/` or a space. Each turn is rendered
unescaped, parsed and compared with its source. Escape rules are added one at a time until the round
trip succeeds. Ordinary content, including most code, therefore reaches the model unchanged, and no
content can inject a turn. All logic uses Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SEPARATOR, CLOSE = "### ", ": ", "</turn>"
TRAINED_ROLE = "assistant"
# Escape rules in the order they are applied: (fields, literal, replacement).
ESCAPES = (
    (("role", "text"), "\\", "\\\\"),
    (("role", "text"), CLOSE, "<\\/turn>"),
    (("role", "text"), OPEN, "##\\# "),
    (("role",), SEPARATOR, ":\\ "),
)
ESCAPED_CHARACTER = r"\\([\\#/ ])"


def format_conversations(
    turns: DataFrame, turns_per_part: int | None = None
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one transcript per conversation.

    Returns `conv_id`, `part`, `formatted`, `segments` and `n_escaped_turns`. The segments form the
    loss mask: their `text` values concatenate to `formatted`, and `loss` is true for assistant
    text. Turns are rendered and validated before the only shuffle. Each full transcript is then
    parsed again, and the job fails if it does not round-trip.

    Each transcript is a single value. Set `turns_per_part` to limit its size for very long
    conversations: each range of that many turn numbers then gets its own row and task.
    Concatenating a conversation's rows in `part` order (nulls last) gives the full transcript.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are separate turns. Rows with a null `conv_id` form one
    conversation. Long texts are not truncated, other columns are ignored, and empty input produces
    empty output.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("bigint")
    )
    fields = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    source_df = turns.select("conv_id", part.alias("part"), "turn", *fields)
    escaped = _escape_if_needed(F.col("role"), F.col("text")).alias("escaped")
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", "role", "text", escaped
    )
    grouped_df = (
        source_df.select("conv_id", "part", entry.alias("entry"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    )
    rendered_df = grouped_df.withColumn(
        "segments", F.flatten(F.transform("turns", _build_loss_segments))
    )
    rendered_df = rendered_df.withColumn("formatted", F.array_join("segments.text", ""))
    expected = F.transform(
        "turns", lambda turn: _build_turn_struct(turn["role"], turn["text"])
    )
    error_message = F.format_string(
        "conversation %s does not read back as it was written", "conv_id"
    )
    validated = F.when(parse_turns(F.col("formatted")) == expected, F.col("formatted"))
    return rendered_df.select(
        "conv_id",
        "part",
        validated.otherwise(F.raise_error(error_message)).alias("formatted"),
        "segments",
        F.size(F.array_compact("turns.escaped")).alias("n_escaped_turns"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a transcript into an array of (`role`, `text`) structs in linear time."""

    def parse_turn(block: Column) -> Column:
        role = F.substring_index(block, SEPARATOR, 1)
        rest = F.substr(block, F.length(role) + len(SEPARATOR) + 1)
        return _build_turn_struct(
            unescape(role), unescape(F.substring_index(rest, CLOSE, 1))
        )

    return F.transform(
        F.filter(F.split(formatted, OPEN), lambda _, index: index > 0), parse_turn
    )


def unescape(content: Column) -> Column:
    """Decode backslash escapes in a role or text."""
    unescaped = F.regexp_replace(content, ESCAPED_CHARACTER, "$1")
    return F.when(content.contains("\\"), unescaped).otherwise(content)


def compute_transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Parse formatted transcripts and compute counts and SHA-256 digests to audit an export.

    `turns_sha256` covers the role and text of each parsed turn, each followed by a newline.
    `loss_chars` and `loss_sha256` cover the unescaped text selected by the loss mask.
    """
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    loss_text = F.array_join(
        F.transform(loss_segments, lambda segment: unescape(segment["text"])), ""
    )
    parsed_df = transcripts.withColumns(
        {"turns": parse_turns(F.col("formatted")), "loss": loss_text}
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "n_escaped_turns",
    )


def _build_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _render_turn_parts(role: Column, text: Column) -> list[Column]:
    return [F.concat(F.lit(OPEN), role, F.lit(SEPARATOR)), text, F.lit(f"{CLOSE}\n")]


def _escape_if_needed(role: Column, text: Column) -> Column:
    """Return the minimally escaped turn that round-trips, or null if no escaping is needed."""

    def can_round_trip(fields: dict[str, Column]) -> Column:
        return parse_turns(F.concat(*_render_turn_parts(**fields))) == F.array(
            _build_turn_struct(role, text)
        )

    fields = {"role": role, "text": text}
    escaped_turn = F.when(can_round_trip(fields), F.lit(None))
    for names, literal, replacement in ESCAPES:
        fields |= {
            name: F.replace(fields[name], F.lit(literal), F.lit(replacement))
            for name in names
        }
        escaped_turn = escaped_turn.when(
            can_round_trip(fields), _build_turn_struct(**fields)
        )
    return escaped_turn


def _build_loss_segments(turn: Column) -> Column:
    output_fields = [
        F.coalesce(turn["escaped"][name], turn[name]) for name in ("role", "text")
    ]
    loss_mask = F.lit(False), turn["role"] == TRAINED_ROLE, F.lit(False)
    segments = zip(_render_turn_parts(*output_fields), loss_mask)
    return F.array(
        *[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments]
    )
