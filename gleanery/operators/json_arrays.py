"""Split an array in a JSON document into raw element strings, even if the document is truncated.

Spark's parsers require a complete document and limit its size and depth. This module only locates
element boundaries, so elements are isolated from each other.
"""

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gleanery.functions.json import ESCAPE, UNESCAPED_CHARACTER

WHOLE = "whole"
CUT_OFF = "cut_off"
INVALID = "invalid"

_SPACE = r"[ \t\n\r]*+"
_OPEN_STRING = f'"(?:{UNESCAPED_CHARACTER}++|{ESCAPE})*+'
_INTEGER = "-?(?:0|[1-9][0-9]*+)"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![.eE])"
_TOKEN = re.compile(rf'{_SPACE}([][{{}}:,]|{_OPEN_STRING}"|{_NUMBER}|true|false|null)')
_BLANK = re.compile(_SPACE)
_TRUNCATED_STRING = re.compile(
    rf"{_SPACE}{_OPEN_STRING}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?"
)
_TRUNCATED_NUMBER = rf"-|{_INTEGER}(?:\.|(?:\.[0-9]++)?[eE][+-]?)"
_TRUNCATED_SCALAR = re.compile(
    f"{_SPACE}(?:{_TRUNCATED_NUMBER}|t|tr|tru|f|fa|fal|fals|n|nu|nul)"
)

# A token's type is its first character, except `0` for numbers and literals and `k` for keys.
_PUNCTUATION, _VALUE = '[]{}:,"', '[{"0'
# Python's much faster parser is tried first to skip over values. Limit the depth to avoid retrying
# it at every nesting level of a value it failed to parse.
_MAX_SKIPPING_DEPTH = 8
_SPLIT_RESULT_TYPE = pa.struct(
    {"state": pa.string(), "elements": pa.list_(pa.string())}
)


def split_array(text: Column, path: Column) -> Column:
    """Apply `find_elements`, returning a (`state`, `elements`) struct. Null input is `invalid`."""

    @F.arrow_udf(from_arrow_type(_SPLIT_RESULT_TYPE))
    def split(texts: pa.Array, paths: pa.Array) -> pa.Array:
        def iter_results() -> Iterator[pa.Array]:
            for text, keys in zip(texts, paths.to_pylist()):
                result = (
                    find_elements(text.as_py(), keys)
                    if text.is_valid
                    else (INVALID, [])
                )
                yield pa.array([result], _SPLIT_RESULT_TYPE)

        return pa.concat_arrays(list(iter_results()))

    return split(F.make_valid_utf8(text), path)


def find_elements(text: str, path: Sequence[str]) -> tuple[str, list[str]]:
    """Return the parse state and the complete elements of the JSON array at the key path `path`.

    A document is `cut_off` if it is an incomplete prefix of valid JSON. An element is complete only
    when followed by a comma or closing bracket. For duplicate keys, the last occurrence is used.
    An `invalid` document yields no elements.
    """
    # The outermost `matched_depth` open containers are the objects along `path`.
    bracket_stack, matched_depth, expected = [], 0, _VALUE
    elements, element_start, pos = [], None, 0
    while token := _TOKEN.match(text, pos):
        token_start = token.start(1)
        depth = len(bracket_stack)
        kind = text[token_start] if text[token_start] in _PUNCTUATION else "0"
        kind = "k" if kind == '"' and "k" in expected else kind
        if kind not in expected:
            return INVALID, []

        if matched_depth == len(path) == depth - 1 and bracket_stack[-1] == "]":
            if element_start is not None:
                elements.append(text[element_start:pos])
            element_start = None if kind in ",]" else token_start
        elif kind == "k" and depth <= min(matched_depth + 1, len(path)):
            matched_depth = depth - 1
            if json.loads(token[1]) == path[matched_depth]:
                matched_depth, elements = depth, []

        pos = token.end()
        if (
            kind in "[{"
            and matched_depth < depth <= _MAX_SKIPPING_DEPTH
            and (end := _find_value_end(text, token_start))
        ):
            kind, pos = "0", end
        expected = _expected_next_tokens(kind, bracket_stack)
        matched_depth = min(matched_depth, len(bracket_stack))

    if _BLANK.fullmatch(text, pos):
        return CUT_OFF if expected else WHOLE, elements
    prefix_patterns = {
        "0": _TRUNCATED_SCALAR,
        '"': _TRUNCATED_STRING,
        "k": _TRUNCATED_STRING,
    }
    if any(
        kind in expected and pattern.fullmatch(text, pos)
        for kind, pattern in prefix_patterns.items()
    ):
        return CUT_OFF, elements
    return INVALID, []


def _expected_next_tokens(kind: str, bracket_stack: list[str]) -> str:
    """Update `bracket_stack` in place and return the token types allowed after `kind`."""
    if kind in "[{":
        bracket_stack.append("]" if kind == "[" else "}")
        return _expected_next_tokens(",", bracket_stack) + bracket_stack[-1]
    if kind in "]}":
        bracket_stack.pop()
    if kind in ",:":
        return "k" if kind + bracket_stack[-1] == ",}" else _VALUE
    if kind == "k":
        return ":"
    return f",{bracket_stack[-1]}" if bracket_stack else ""


def _find_value_end(text: str, start: int) -> int | None:
    """Return the end offset of the JSON value at `start`, or None if Python's parser fails."""
    # `int` rejects NaN and Infinity (invalid in JSON), and `len` avoids retaining parsed objects.
    parser = json.JSONDecoder(parse_constant=int, object_pairs_hook=len)
    try:
        return parser.raw_decode(text, start)[1]
    except (ValueError, RecursionError):
        return None
