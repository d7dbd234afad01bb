"""Chat log jobs: transcripts, sessionisation and per-request context."""

from gleanery.plans.chat.histories import (
    chat_usage_by_model,
    conversation_history,
    session_epochs,
    turn_context,
)
from gleanery.plans.chat.inference import chat_model_inference

__all__ = [
    "chat_model_inference",
    "chat_usage_by_model",
    "conversation_history",
    "session_epochs",
    "turn_context",
]
