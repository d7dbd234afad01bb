"""Parse CSV files stored in a string column, where Spark's file reader cannot be used.

`from_csv` parses a single record but cannot find record boundaries when quoted fields span lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.text import extract_full_match

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on large files.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def quotes_are_closed(text: Column) -> Column:
    """Check that every quoted field in the CSV text has a closing quote."""
    return text.rlike(rf"\A(?:{_BYTE_ORDER_MARK})?+{_RECORD}(?:\r?\n{_RECORD})*+\z")


def split_csv_records(text: Column) -> Column:
    """Split CSV text into raw records, dropping the BOM, line terminators and empty lines."""
    pattern = rf"\G(?:{_BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_RECORD})"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def split_csv_fields(record: Column) -> Column:
    """Split a record into raw fields. Use `unquote` to get each field's value."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def decimal_number(value: Column) -> Column:
    """Parse ASCII digits with optional sign, fraction and exponent as a double; null if invalid."""
    return extract_full_match(value, f"({DECIMAL_NUMBER})").cast("double")
