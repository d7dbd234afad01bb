"""Decode fetched pages using the charset declared in their content or headers."""

import codecs
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Only this many leading bytes of a page are scanned for a charset declaration.
PRESCAN_BYTES = 1024

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
# Maps charset labels that Python does not recognize to its codec names.
_ALIASES = {
    "windows-31j": "cp932",
    "x-sjis": "shift_jis",
    "x-euc-jp": "euc_jp",
    "x-gbk": "gbk",
}
# Allowlist of web encodings by Python codec name. Excludes non-charset codecs such as zlib.
_WEB_CODECS = re.compile(
    r"utf-(8|16.*)|ascii|iso8859-\d+|cp(12\d\d|866|874|932|949|950)|koi8-[ru]|mac-roman|tis-620"
    r"|shift_jis|euc_(jp|kr)|iso2022_jp|gb(2312|k|18030)|big5.*"
)
# Pages often declare a standard encoding but actually use its vendor superset.
_SUPERSET_CODECS = {
    "shift_jis": "cp932",
    "euc-jp": "euc_jis_2004",
    "euc-kr": "cp949",
    "gb2312": "gbk",
}

_CHARSET = re.compile(r"""(?ai)\bcharset\s*=\s*["']?\s*([^\s"';/>]+)""")
# Also match HTML comments so that tags inside them are skipped.
_META_TAG = re.compile(
    r"""(?ais)<!--.*?(?:-->|\Z)|<meta[\s/]((?:"[^"]*"|'[^']*'|[^>])*+)>"""
)
_ATTRIBUTE = re.compile(r"""(?a)([^\s/>=]+)\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""")


class DecodedPage(NamedTuple):
    """A decoded page. `problem` flags unreliable text: `unknown_charset` or `undecodable_bytes`."""

    text: str
    charset: str
    problem: str | None


def decoded_page(content: Column, content_type: Column) -> Column:
    """Apply `decode_page` as an Arrow UDF, returning a struct column (null for null content)."""
    return_type = pa.struct(dict.fromkeys(DecodedPage._fields, pa.string()))

    @F.arrow_udf(from_arrow_type(return_type))
    def decode(contents: pa.Array, content_types: pa.Array) -> pa.Array:
        responses = zip(contents.to_pylist(), content_types.to_pylist())
        pages = [
            None if body is None else decode_page(body, header)
            for body, header in responses
        ]
        return pa.array(pages, return_type)

    return decode(content, content_type)


def decode_page(content: bytes, content_type: str | None) -> DecodedPage:
    """Decode a page using its BOM, header or first `meta` tag, in that order, defaulting to UTF-8.

    Unknown charset labels are skipped, and undecodable bytes become replacement characters.
    Never raises.
    """
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if content.startswith(bom):
            return _decode(content.removeprefix(bom), charset, None)
    problem = None
    for label in _iter_declared_charsets(content, content_type or ""):
        if charset := _resolve_charset(label):
            return _decode(content, charset, problem)
        problem = "unknown_charset"
    return _decode(content, "utf-8", problem)


def _iter_declared_charsets(content: bytes, content_type: str) -> Iterator[str]:
    yield from _CHARSET.findall(content_type)[:1]
    if "json" in content_type.lower():
        return
    for tag in _META_TAG.findall(content[:PRESCAN_BYTES].decode("latin-1").lower()):
        attributes = dict(reversed(_ATTRIBUTE.findall(tag)))
        is_content_type = (
            attributes.get("http-equiv", "").strip("\"' ") == "content-type"
        )
        declaration = attributes.get("content", "") if is_content_type else ""
        if "charset" in attributes:
            declaration = f"charset={attributes['charset']}"
        for label in _CHARSET.findall(declaration)[:1]:
            # The tag was readable as single-byte text, so a UTF-16 declaration must be wrong.
            yield "utf-8" if label.startswith("utf-16") else label


def _resolve_charset(label: str) -> str | None:
    try:
        name = codecs.lookup(_ALIASES.get(label.lower(), label)).name
    except (LookupError, ValueError):
        return None
    return name.replace("euc_", "euc-") if _WEB_CODECS.fullmatch(name) else None


def _decode(content: bytes, charset: str, problem: str | None) -> DecodedPage:
    superset = _SUPERSET_CODECS.get(charset, charset)
    for codec in dict.fromkeys((charset, superset)):
        try:
            return DecodedPage(content.decode(codec), charset, problem)
        except UnicodeError:
            continue
    return DecodedPage(
        content.decode(superset, "replace"), charset, problem or "undecodable_bytes"
    )
