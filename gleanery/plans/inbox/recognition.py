"""Run OCR on scans and transcribe recordings using a remote model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.json import to_compact_json, parse_document
from gleanery.operators.calls import CHUNK_SIZE
from gleanery.plans.inbox.scans import document_texts, with_pages
from gleanery.plans.inbox.summaries import transcript_text
from gleanery.sources.files import read_inbox
from gleanery.sources.services import Service, encode_base64, replay, with_responses
from gleanery.sources.sinks import write_table
from gleanery.sources.workspace import new_scratch_path

MEDIA_TYPES = {".pdf": "application/pdf", ".png": "image/png", ".jpg": "image/jpeg"}


def scan_text_recognition(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    service: Service | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Send each scanned PDF and image to an OCR `service` and return the extracted text.

    Each payload contains `mime_type` and base64-encoded `content`. Responses are appended to
    `answers` every `chunk_size` calls, so duplicate scans are sent once and a rerun sends only the
    missing requests. If no service is given, the responses stored in the inbox are replayed.
    Writes `documents`, with `error` set for failed calls.
    """
    output = output or new_scratch_path(spark, "scan_text_recognition")
    path = F.col("file_path")
    media_type_cases = [
        F.when(path.endswith(suffix), mime_type)
        for suffix, mime_type in MEDIA_TYPES.items()
    ]
    media_type = F.coalesce(*media_type_cases)
    content = encode_base64(F.col("content")).alias("content")
    payload = to_compact_json(F.struct(media_type.alias("mime_type"), content))
    scans = with_pages(read_inbox(spark, source)).withColumn("payload", payload)
    scans_with_text = scans.filter(F.array_size(F.array_compact("pages")) > 0)
    service = service or replay(scans_with_text)
    requests = scans.select("file_id", "file_path", "payload")
    responses = with_responses(requests, service, f"{output}/answers", chunk_size)
    return write_table(document_texts(responses, "error"), f"{output}/documents")


def recording_transcription(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    service: Service,
    chunk_size: int = CHUNK_SIZE,
    model: str = "small",
) -> DataFrame:
    """Transcribe each WAV file with a speech recognition `service`.

    Each payload contains `model` and base64-encoded `audio`. Responses are appended to `answers`
    every `chunk_size` calls. Writes `transcripts`, with `error` set for failed calls.
    """
    output = output or new_scratch_path(spark, "recording_transcription")
    audio = encode_base64(F.col("content")).alias("audio")
    payload = to_compact_json(F.struct(F.lit(model).alias("model"), audio)).alias(
        "payload"
    )
    requests = read_inbox(spark, source, ending=".wav").select(
        "file_id", "file_path", payload
    )
    responses = with_responses(requests, service, f"{output}/answers", chunk_size)
    transcript = transcript_text(parse_document(F.col("response"))).alias("transcript")
    transcripts = responses.select("file_id", "file_path", transcript, "error")
    return write_table(transcripts, f"{output}/transcripts")
