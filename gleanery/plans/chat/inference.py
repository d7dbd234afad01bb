"""Batch language model inference for chat contexts and summary requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.chat import SUMMARY_MODEL, build_message, build_summary_messages
from gleanery.functions.json import to_compact_json, parse_document
from gleanery.operators.calls import CHUNK_SIZE
from gleanery.plans.chat.histories import turn_context
from gleanery.plans.inbox.summaries import read_notes, reply_text
from gleanery.sources.services import Service, replay, with_responses
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path, stage


def chat_model_inference(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    service: Service | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Send each user message's context and each text file's summary request to a model.

    Responses are checkpointed to `answers` every `chunk_size` calls, so an interrupted run can
    resume, and duplicate requests share one call. If no `service` is given, the replies recorded in
    the chat log and the inbox are replayed. Writes `replies`, where `source_id` identifies the
    conversation or file and `error` is set for requests that received no reply.
    """
    output = output or new_scratch_path(spark, "chat_model_inference")
    chat_requests = turn_context(spark, source).select(
        F.lit("chat").alias("kind"),
        F.col("conv_id").alias("source_id"),
        "turn",
        to_compact_json(F.struct("model", "temperature", "messages")).alias("payload"),
    )
    notes = (
        read_notes(spark, source)
        .dropna(subset="text")
        .withColumns(
            {
                "model": F.lit(SUMMARY_MODEL),
                "messages": build_summary_messages(F.col("text")),
            }
        )
    )
    summary_requests = notes.select(
        F.lit("summary").alias("kind"),
        F.col("file_id").alias("source_id"),
        F.lit(0).alias("turn"),
        to_compact_json(F.struct("model", "messages")).alias("payload"),
    )
    requests = stage(chat_requests.unionByName(summary_requests))
    logged_calls = requests.join(
        _read_logged_replies(spark, source), ["kind", "source_id", "turn"]
    )
    service = service or replay(logged_calls)
    responses = with_responses(requests, service, f"{output}/answers", chunk_size)
    reply = reply_text(parse_document(F.col("response"))).alias("reply")
    replies = responses.select("kind", "source_id", "turn", reply, "error")
    return write_table(replies, f"{output}/replies")


def _read_logged_replies(spark: SparkSession, source: str) -> DataFrame:
    """Read logged replies as API responses. Chat replies are keyed by the preceding user turn."""
    events = read_table(spark, source, "chat_events").filter(
        F.col("role") == "assistant"
    )
    chats = events.selectExpr(
        "'chat' AS kind", "conv_id AS source_id", "turn - 1L AS turn", "text"
    )
    summaries = read_notes(spark, source).selectExpr(
        "'summary'", "file_id", "0", "summary"
    )
    choice = F.struct(build_message("assistant", F.col("text")).alias("message"))
    response = to_compact_json(F.struct(F.array(choice).alias("choices")))
    return chats.distinct().union(summaries).dropna().withColumn("response", response)
