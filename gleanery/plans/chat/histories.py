"""Reconstruct the displayed chat histories and the model requests from the chat log.

An *epoch* is the segment of a conversation between two clear-history events.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.chat import (
    GREETING,
    chosen_model,
    chosen_temperature,
    normalize_role,
    build_message,
)
from gleanery.operators.lookup import Lookup
from gleanery.operators.ordering import SLICE_COLUMN, with_running_totals
from gleanery.operators.partitioning import get_task_count
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import stage

# Turn numbers are unique per conversation, so a slice of 2 ** 8 turns holds at most 256 events.
SLICE_BITS = 8


def slice_conversations(events: DataFrame) -> DataFrame:
    """Bucket turns into bounded slices to avoid skew from long conversations."""
    return events.withColumn(SLICE_COLUMN, F.shiftright("turn", SLICE_BITS))


def history_clear_flag() -> Column:
    """Return 1 for a clear-history event, otherwise 0. The flag's running total is the epoch."""
    return F.col("cleared").eqNullSafe(True).cast("int")


def read_epochs(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read deduplicated chat events with their slice, `epoch` and any extra `columns`."""
    raw_events = read_table(spark, source, "chat_events")
    events = raw_events.select(
        "conv_id", "turn", "role", "text", "cleared", *columns
    ).distinct()
    epoch_events = with_running_totals(
        slice_conversations(events),
        ["conv_id"],
        ["turn"],
        {"epoch": history_clear_flag()},
    )
    return epoch_events.withColumn("epoch", F.col("epoch").cast("int"))


def with_context(events: DataFrame, is_target: Column, *columns: str) -> DataFrame:
    """Return each `is_target` message with its epoch's `messages`, from the greeting through it.

    Output size is quadratic in epoch length, so long epochs are spread across tasks. Each slice is
    aggregated separately and replicated to the later slices that contain a target message. Each
    target slice builds its history once, in its own task, and takes the contexts as prefixes of it.
    """
    epoch_keys = ["conv_id", "epoch"]
    message = build_message(normalize_role(F.col("role")), F.col("text")).alias(
        "message"
    )
    event = F.struct("turn", is_target.alias("wanted"), message, *columns)
    slices = stage(
        events.filter(F.col("text").isNotNull())
        .groupBy(*epoch_keys, SLICE_COLUMN)
        .agg(F.sort_array(F.collect_list(event)).alias("events"))
        .withColumn(
            "target",
            F.when(F.array_contains("events.wanted", True), F.col(SLICE_COLUMN)),
        )
    )
    epoch_targets = slices.groupBy(*epoch_keys).agg(
        F.collect_list("target").alias("targets"), F.count("*").alias("n_slices")
    )
    targets = F.filter(
        F.coalesce("targets", F.array("target")), lambda x: x >= F.col(SLICE_COLUMN)
    )
    sorted_slices = F.sort_array(F.collect_list(F.struct(SLICE_COLUMN, "events")))[
        "events"
    ]
    history = F.concat(
        F.array(build_message("system", GREETING)), F.flatten("passages")["message"]
    )
    return (
        Lookup(epoch_targets.filter("n_slices > 1"), epoch_keys)
        .join(slices, [SLICE_COLUMN])
        .select(*epoch_keys, SLICE_COLUMN, "events", F.explode(targets).alias("target"))
        .repartition(get_task_count(events.sparkSession), *epoch_keys, "target")
        .groupBy(*epoch_keys, "target")
        .agg(sorted_slices.alias("passages"))
        .withColumns({"history": history, "events": F.element_at("passages", -1)})
        .withColumn("before", F.array_size("history") - F.array_size("events"))
        .select(
            *epoch_keys,
            "history",
            "before",
            F.posexplode("events").alias("pos", "event"),
        )
        .filter("event.wanted")
        .withColumn("n_messages", F.col("before") + F.col("pos") + 1)
        .select(
            "conv_id",
            "event.turn",
            "epoch",
            *[f"event.{name}" for name in columns],
            "n_messages",
            F.slice("history", 1, F.col("n_messages")).alias("messages"),
        )
    )


def turn_context(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct the request for each user message: model, temperature and untruncated history."""
    events = read_epochs(spark, source, "model_choice", "temperature").withColumns(
        {
            "model": chosen_model(F.col("model_choice")),
            "temperature": chosen_temperature(F.col("temperature")),
        }
    )
    return with_context(events, F.col("role") == "user", "model", "temperature")


def chat_usage_by_model(spark: SparkSession, source: str) -> DataFrame:
    """Count the requests, messages and characters sent per model and day, for cost estimation.

    Every request resends its full history. Running totals give its size without materialising it.
    """
    events = read_epochs(spark, source, "sent_at", "model_choice").dropna(subset="text")
    message_lengths = stage(events.withColumn("length", F.length("text")).drop("text"))
    increments = {"n_messages": F.lit(1), "n_chars": F.col("length")}
    requests = with_running_totals(
        message_lengths, ["conv_id", "epoch"], ["turn"], increments
    )
    day = F.col("sent_at").cast("date")
    model = chosen_model(F.col("model_choice"))
    request_chars = F.col("n_chars") + len(GREETING)
    return (
        requests.filter(F.col("role") == "user")
        .groupBy(day.alias("day"), model.alias("model"))
        .agg(
            F.count("*").alias("n_requests"),
            F.sum(F.col("n_messages") + 1).alias("messages_sent"),
            F.sum(request_chars).alias("chars_sent"),
            F.max(request_chars).alias("longest_request_chars"),
        )
    )


def session_epochs(spark: SparkSession, source: str) -> DataFrame:
    """Split conversations into epochs at clear-history events, starting each with the greeting."""
    has_message = F.col("text").isNotNull()
    increments = {"event_no": F.lit(1), "seq": has_message.cast("int")}
    events = stage(read_epochs(spark, source))
    numbered_events = with_running_totals(
        events, ["conv_id", "epoch"], ["turn"], increments
    )

    def build_entry(seq: Column, turn: Column, role: Column, content: Column) -> Column:
        return F.struct(seq, turn, role, content).cast(
            "struct<seq: int, turn: int, role: string, content: string>"
        )

    greeting = build_entry(F.lit(0), F.lit(None), F.lit("system"), F.lit(GREETING))
    message = build_entry(
        F.col("seq"), F.col("turn"), normalize_role(F.col("role")), F.col("text")
    )
    entries = F.array(
        F.when(F.col("event_no") == 1, greeting), F.when(has_message, message)
    )
    return numbered_events.select("conv_id", "epoch", F.inline(entries)).dropna(
        subset="seq"
    )


def conversation_history(spark: SparkSession, source: str) -> DataFrame:
    """Build one transcript per stored conversation, rendering unknown roles as system messages.

    Lines are sorted and concatenated per slice first, so the final aggregation for a conversation
    only has to concatenate the partial transcripts.
    """
    role = normalize_role(F.col("role"))
    speaker = F.when(role == "system", "System message").otherwise(role)
    line = F.concat(speaker, F.lit(": "), F.coalesce("text", F.lit("")))
    messages = slice_conversations(read_table(spark, source, "conversations"))
    partial_transcripts = messages.groupBy("conv_id", SLICE_COLUMN).agg(
        F.count("*").alias("n_messages"),
        _concat_lines_ordered("turn", line).alias("passage"),
    )
    return partial_transcripts.groupBy("conv_id").agg(
        F.sum("n_messages").alias("n_messages"),
        _concat_lines_ordered(SLICE_COLUMN, F.col("passage")).alias("transcript"),
    )


def _concat_lines_ordered(order_by: str, text: Column) -> Column:
    """Concatenate a group's `text` with newlines, sorted by `order_by` (nulls last), then text."""
    entries = F.collect_list(F.struct(F.isnull(order_by), order_by, text.alias("text")))
    return F.array_join(F.sort_array(entries)["text"], "\n")
