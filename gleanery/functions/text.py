"""Parse and format user-facing text: padded cells, full-width digits and spreadsheet formats."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy/MM/dd"
SPACES = " \N{IDEOGRAPHIC SPACE}"
FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def normalize_digits(text: Column) -> Column:
    """Trim ASCII and ideographic spaces, and convert full-width digits to ASCII."""
    return F.translate(F.btrim(text, F.lit(SPACES)), FULL_WIDTH_DIGITS, "0123456789")


def extract_full_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a non-empty capture group if `pattern` matches the entire text, otherwise null."""
    return F.get(F.regexp_extract_all(text, F.lit(rf"\A(?:{pattern})\z"), group), 0)


def typed_integer(text: Column) -> Column:
    """Parse a user-entered integer with an optional sign and up to 15 digits; null if invalid."""
    return extract_full_match(normalize_digits(text), "([+-]?[0-9]{1,15})").cast(
        "bigint"
    )


def typed_boolean(text: Column) -> Column:
    """Parse exactly `true` or `false`, ignoring ASCII case; null for anything else."""
    return extract_full_match(text, "(?i)(true|false)").cast("boolean")


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate without a separator, treating nulls as empty strings."""
    return F.concat_ws("", *parts)


def any_contains(texts: Iterable[Column], keyword: Column | str) -> Column:
    """Check whether any of the texts contains the keyword as an exact substring."""
    return reduce(or_, (text.contains(keyword) for text in texts))


def decode_text(content: Column) -> Column:
    """Decode UTF-8 bytes and normalize line endings to LF; null for invalid UTF-8."""
    return F.regexp_replace(F.try_validate_utf8(content.cast("string")), r"\r\n?", "\n")


def format_date(date: Column) -> Column:
    """Format a date as `yyyy/MM/dd`."""
    return F.date_format(date, DATE_FORMAT)


def stamped_date(text: Column) -> Column:
    """Parse a date in the format produced by `format_date`; null for any other text."""
    date_text = extract_full_match(text, "(?!0000)([0-9]{4}/[0-9]{2}/[0-9]{2})")
    return F.translate(date_text, "/", "-").try_cast("date")


def image_formula(url: Column) -> Column:
    """Build a spreadsheet `IMAGE` formula for `url`; null if the URL is null."""
    return F.concat(F.lit('=IMAGE("'), url, F.lit('")'))
