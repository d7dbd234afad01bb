"""Export transcripts and build summarisation requests for notes, scans and recordings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.chat import (
    SUMMARY_MODEL,
    SUMMARY_TEMPLATE,
    build_summary_messages,
)
from gleanery.functions.json import STRING, parse_document, value_at
from gleanery.functions.paths import has_suffix
from gleanery.functions.text import decode_text
from gleanery.plans.inbox.scans import (
    SCAN_EXTENSIONS,
    export_texts,
    concat_page_texts,
    extract_page_texts,
)
from gleanery.session import run_concurrently
from gleanery.sources.files import read_inbox
from gleanery.sources.sinks import write_json_lines, write_table
from gleanery.sources.workspace import new_scratch_path, stage


def transcript_text(document: Column) -> Column:
    """Extract the transcript from a speech model's parsed response."""
    return value_at(document, "$.text", STRING)


def reply_text(document: Column) -> Column:
    """Extract the first choice's message content from a chat model's parsed response."""
    return value_at(document, "$.choices[0].message.content", STRING)


def read_notes(spark: SparkSession, source: str) -> DataFrame:
    """Read each text file's full text (null if not valid UTF-8) and its stored summary, if any."""
    notes = read_inbox(spark, source, ending=".txt")
    return notes.select(
        "file_id",
        "file_path",
        decode_text(F.col("content")).alias("text"),
        reply_text(parse_document(F.col("response"))).alias("summary"),
    )


def model_response_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract the text of each inbox file's model response into a single searchable table.

    `kind` indicates whether it is a scan's OCR text, a recording's transcript or a note's
    summary. `text` is null if the stored response contains no text.
    """
    path = F.col("file_path")
    document = F.col("document")
    kinds = {
        "recognition": (SCAN_EXTENSIONS, concat_page_texts(F.col("pages"))),
        "transcript": ((".wav",), transcript_text(document)),
        "summary": ((".txt",), reply_text(document)),
    }
    kind_cases = [
        F.when(has_suffix(path, *suffixes), kind)
        for kind, (suffixes, _) in kinds.items()
    ]
    text_cases = [
        F.when(F.col("kind") == kind, text_expr)
        for kind, (_, text_expr) in kinds.items()
    ]
    return (
        read_inbox(spark, source)
        .withColumn("kind", F.coalesce(*kind_cases))
        .dropna(subset="kind")
        .withColumn("document", parse_document(F.col("response")))
        .withColumn("pages", extract_page_texts(path, document))
        .select("file_id", "file_path", "kind", F.coalesce(*text_cases).alias("text"))
    )


def transcript_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each recording's transcript to `transcripts` and list missing ones in `pending`."""
    output = output or new_scratch_path(spark, "transcript_export")
    recordings = read_inbox(spark, source, ending=".wav")
    transcript = transcript_text(parse_document(F.col("response"))).alias("transcript")
    transcripts = recordings.select("file_id", "file_path", transcript)
    saved = write_table(
        transcripts.withColumn("n_chars", F.length("transcript")),
        f"{output}/transcripts",
    )
    pending = saved.filter(F.col("transcript").isNull()).select("file_id", "file_path")
    write_table(pending, f"{output}/pending")
    return saved


def document_summary_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str = SUMMARY_MODEL,
    template: str = SUMMARY_TEMPLATE,
) -> DataFrame:
    """Build each text file's summary request, and save the summary from its stored response.

    Writes `requests` as JSON Lines and each summary to `summaries/<path>`, with a `manifest`. Files
    with no summary yet are listed in `pending`, and files with invalid UTF-8 in `quarantine`.
    """
    output = output or new_scratch_path(spark, "document_summary_job")
    messages = build_summary_messages(F.col("text"), template)
    notes = stage(read_notes(spark, source))
    invalid_notes = notes.filter(F.col("text").isNull()).withColumn(
        "reason", F.lit("not_utf8")
    )
    valid_notes = notes.dropna(subset="text")
    documents = valid_notes.withColumns({"model": F.lit(model), "messages": messages})
    requests = documents.select("file_id", "model", "messages")
    summaries = documents.select(
        "file_id",
        F.concat(F.lit("summaries/"), "file_path").alias("output_path"),
        F.col("summary").alias("text"),
    )
    pending = documents.filter(F.col("summary").isNull()).select("file_id", "file_path")
    rejected = invalid_notes.select("file_id", "file_path", "reason")
    run_concurrently(
        spark,
        lambda: write_json_lines(requests, f"{output}/requests"),
        lambda: write_table(export_texts(summaries, output), f"{output}/manifest"),
        lambda: write_table(pending, f"{output}/pending"),
        lambda: write_table(rejected, f"{output}/quarantine"),
    )
    return documents.select(
        "file_id",
        "model",
        F.col("messages")[0]["content"].alias("system_message"),
        F.col("messages")[1]["content"].alias("user_message"),
        "summary",
    )


def summary_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str = SUMMARY_MODEL,
    template: str = SUMMARY_TEMPLATE,
) -> DataFrame:
    """Build a summary request for the full text of each scanned PDF and each recording.

    Writes `requests` as JSON Lines. Files without text are skipped.
    """
    output = output or new_scratch_path(spark, "summary_requests")
    is_pdf_or_wav = has_suffix(F.col("file_path"), ".pdf", ".wav")
    texts = stage(model_response_text(spark, source).filter(is_pdf_or_wav)).filter(
        F.col("text") != ""
    )
    messages = build_summary_messages(F.col("text"), template)
    requests = texts.select(
        "file_id", F.lit(model).alias("model"), messages.alias("messages")
    )
    write_json_lines(requests, f"{output}/requests")
    return requests
