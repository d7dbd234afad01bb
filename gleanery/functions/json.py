"""Strict JSON parsing against declared field types.

Spark's built-in JSON parsers are permissive: they ignore content after the first value and coerce
`"12"` to 12 and 12 to `"12"`. Here the entire document must be valid, and a value whose JSON type
does not match the declared type becomes null.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class JsonType(NamedTuple):
    """The Spark type used to read a raw value, and the function that validates and converts it."""

    raw_type: str
    convert: Callable[[Column], Column]


Fields = Mapping[str, tuple[str, JsonType]]


def _parse_integer(value: Column) -> Column:
    return F.when(type_code(value) == INTEGER_CODE, value.try_cast("bigint"))


def _parse_number(value: Column) -> Column:
    return F.when(type_code(value).isin(*_NUMBER_CODES), value.try_cast("double"))


def _parse_optional_string(value: Column) -> Column:
    text = value.try_cast("binary").cast("string")
    return F.when(value.isNotNull(), F.struct(text.alias("value")))


# Only JSON strings can be cast to binary, so the cast also serves as the type check.
STRING = JsonType("binary", lambda value: value.cast("string"))
INTEGER = JsonType("variant", _parse_integer)
NUMBER = JsonType("variant", _parse_number)
# Null if the key is missing; otherwise a struct whose `value` is the string or null.
OPTIONAL_STRING = JsonType("variant", _parse_optional_string)

# Spark rejects JSON documents that contain a longer string.
MAX_STRING_CHARS = 20_000_000
# A parsed document is limited to 128 MiB and can be 4x its text size, so larger inputs may not fit.
MAX_SAFE_BYTES = 32 * 2**20

# Regex fragments for the contents of a JSON string.
UNESCAPED_CHARACTER = r'[^"\\\x00-\x1f]'
ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'

INTEGER_CODE = "BIG"
_NUMBER_CODES = (INTEGER_CODE, "DEC", "DOU")
_TYPE_NAMES = dict.fromkeys(_NUMBER_CODES, "number") | {
    "ARR": "array",
    "BOO": "boolean",
    "OBJ": "object",
    "STR": "string",
    "VOI": "null",
}


def parse_document(text: Column) -> Column:
    """Parse `text` for this module's accessors; return null unless it is exactly one JSON value.

    The text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the
    second element only if the text is complete and has no trailing content.
    Store the result in its own column to avoid reparsing it for each extracted value.
    """
    sentinel = F.xxhash64(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    validated = F.filter(
        F.array(parsed),
        lambda pair: F.try_variant_get(pair, "$[1]", "long") == sentinel,
    )
    return F.get(validated, 0)


def nullify_long_strings(text: Column) -> Column:
    """Replace JSON strings over Spark's length limit with null. Invalid JSON remains invalid."""
    char_pattern = f"(?:{UNESCAPED_CHARACTER}|{ESCAPE})"
    long_string_pattern = (
        rf'\G((?:[^"]++|"{char_pattern}{{0,{MAX_STRING_CHARS}}}+")*+)"{char_pattern}*+"'
    )
    may_exceed_limit = F.octet_length(text) > MAX_STRING_CHARS
    return F.when(
        may_exceed_limit, F.regexp_replace(text, long_string_pattern, "$1null")
    ).otherwise(text)


def raw_at(document: Column, path: str, spark_type: str) -> Column:
    """Extract the value at `path` (e.g. `$.choices[0]`) using Spark's cast; null on failure."""
    return F.try_variant_get(document, "$[0]" + path.removeprefix("$"), spark_type)


def value_at(document: Column, path: str, json_type: JsonType) -> Column:
    """Return the value at `path`, or null if it is missing or has the wrong JSON type."""
    return json_type.convert(raw_at(document, path, json_type.raw_type))


def length_at(document: Column, path: str) -> Column:
    """Return the length of the array at `path`, or null if there is no array."""
    return F.array_size(raw_at(document, path, "array<boolean>"))


def records_at(document: Column, path: str, fields: Fields) -> Column:
    """Parse the array at `path` into structs of `pos` and `fields`; null if there is no array.

    `fields` maps each column name to a dotted path within the element and its type. Non-object
    elements keep their position and have null fields.
    """
    schema: dict = {}
    for field_path, json_type in fields.values():
        *parents, key = field_path.split(".")
        node = schema
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = json_type.raw_type

    def build_record(element: Column, pos: Column) -> Column:
        values = [
            json_type.convert(_get_nested_field(element, field_path)).alias(name)
            for name, (field_path, json_type) in fields.items()
        ]
        return F.struct(pos.alias("pos"), *values)

    return F.transform(
        raw_at(document, path, f"array<{_build_struct_ddl(schema)}>"), build_record
    )


def type_code(value: Column) -> Column:
    """Return a variant's three-letter type prefix, which separates integers from other numbers."""
    return F.substring(F.schema_of_variant(value), 1, 3)


def type_name(code: Column) -> Column:
    """Map a `type_code` to its JSON type name: array, boolean, null, number, object or string."""
    return F.create_map(
        *[F.lit(text) for pair in _TYPE_NAMES.items() for text in pair]
    )[code]


def to_compact_json(value: Column) -> Column:
    """Serialize a struct, map or array to compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _get_nested_field(element: Column, path: str) -> Column:
    for key in path.split("."):
        element = element[key]
    return element


def _build_struct_ddl(schema: dict | str) -> str:
    if isinstance(schema, str):
        return schema
    fields_ddl = ", ".join(
        f"`{key}`: {_build_struct_ddl(child)}" for key, child in schema.items()
    )
    return f"struct<{fields_ddl}>"
