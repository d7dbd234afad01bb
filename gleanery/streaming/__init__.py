"""Streaming jobs that update their outputs as files arrive in a table's folder.

Rerunning a job with the same `output` resumes from its checkpoint. No job sets a watermark,
because late-arriving rows must never be dropped.
"""

from gleanery.streaming.chat import chat_session_stream
from gleanery.streaming.models import nb_incremental_fit_stream, nb_scoring_stream
from gleanery.streaming.records import (
    form_answers_stream,
    listing_history_stream,
    ocr_inbox_stream,
)
from gleanery.streaming.responses import fetch_health_stream, product_stats_stream
from gleanery.streaming.timelines import home_timeline_stream

__all__ = [
    "chat_session_stream",
    "fetch_health_stream",
    "form_answers_stream",
    "home_timeline_stream",
    "listing_history_stream",
    "nb_incremental_fit_stream",
    "nb_scoring_stream",
    "ocr_inbox_stream",
    "product_stats_stream",
]
