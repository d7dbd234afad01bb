"""Parse numbers from the display text of Japanese rental listings.

A pattern must match the entire cell, ignoring leading and trailing spaces, or the result is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.text import normalize_digits, extract_full_match

INTEGER_PATTERN = "[0-9]{1,9}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]{1,4})?"
WALK_TIME_PATTERN = f"[^/ ]+/([^/ ]+) 歩({INTEGER_PATTERN})分"


def _normalize_cell(cell: Column) -> Column:
    return F.replace(normalize_digits(cell), F.lit("－"), F.lit("-"))


def yen(cell: Column) -> Column:
    """Parse a yen amount: `7.5万円` is 75000, `3000円` is 3000 and `-` is 0."""
    text = _normalize_cell(cell)
    ten_thousands = extract_full_match(text, f"({DECIMAL_PATTERN})万円").cast(
        "decimal(13, 4)"
    )
    return F.coalesce(
        (ten_thousands * 10000).cast("bigint"),
        extract_full_match(text, f"({INTEGER_PATTERN})円").cast("bigint"),
        F.when(text == "-", 0),
    )


def square_metres(cell: Column) -> Column:
    """Parse an area in square metres: `45.2m2` is 45.2."""
    return extract_full_match(_normalize_cell(cell), f"({DECIMAL_PATTERN})m2").cast(
        "double"
    )


def age_years(cell: Column) -> Column:
    """Parse a building's age in years: `築12年` is 12 and `新築` (newly built) is 0."""
    text = _normalize_cell(cell)
    return F.coalesce(
        extract_full_match(text, f"築({INTEGER_PATTERN})年").cast("int"),
        F.when(text == "新築", 0),
    )


def station(cell: Column) -> Column:
    """Extract the station from `LINE/STATION 歩5分`. Bus and car access entries do not match."""
    return extract_full_match(_normalize_cell(cell), WALK_TIME_PATTERN, 1)


def walk_minutes(cell: Column) -> Column:
    """Extract the walking time in minutes from `LINE/STATION 歩5分`."""
    return extract_full_match(_normalize_cell(cell), WALK_TIME_PATTERN, 2).cast("int")
