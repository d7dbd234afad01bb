"""Build messages and settings for chat model requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chat UI settings: the greeting that starts each conversation and the models for its two options.
GREETING = "何かお役に立てることはありますか？"
DEFAULT_CHOICE = "GPT-3.5"
DEFAULT_CHAT_MODEL = "gpt-3.5-turbo-0613"
OTHER_CHAT_MODEL = "gpt-4"

# Model, system message and prompt template for summary requests.
SUMMARY_MODEL = "gpt-3.5-turbo"
SUMMARY_SYSTEM_MESSAGE = "You are a helpful assistant."
SUMMARY_TEMPLATE = "この文章を要約してください。「{text}」"


def normalize_role(role: Column) -> Column:
    """Map any role other than `user` or `assistant`, including null, to `system`."""
    return F.when(role.isin("user", "assistant"), role).otherwise("system")


def build_message(role: Column | str, content: Column | str) -> Column:
    """Build a message struct. Strings are treated as literals, not column names."""
    return F.struct(F.lit(role).alias("role"), F.lit(content).alias("content"))


def chosen_model(choice: Column) -> Column:
    """Map the user's selection to a model name. Null (no selection) maps to the default model."""
    return F.when(choice != DEFAULT_CHOICE, OTHER_CHAT_MODEL).otherwise(
        DEFAULT_CHAT_MODEL
    )


def chosen_temperature(temperature: Column) -> Column:
    """Return the user's temperature if it is in [0, 2], otherwise 0."""
    return F.when(temperature.between(0, 2), temperature).otherwise(0.0)


def build_summary_messages(text: Column, template: str = SUMMARY_TEMPLATE) -> Column:
    """Build the system and user messages, substituting the full text for `{text}` in `template`."""
    prefix, placeholder, suffix = template.partition("{text}")
    if not placeholder:
        raise ValueError("the prompt template must contain {text}")
    prompt = F.concat(F.lit(prefix), text, F.lit(suffix))
    return F.array(
        build_message("system", SUMMARY_SYSTEM_MESSAGE), build_message("user", prompt)
    )
