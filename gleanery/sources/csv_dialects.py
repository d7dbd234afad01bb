"""CSV dialects: the field delimiter and character encoding of a file.

Quoting follows Python's `csv` module: a quote opens a quoted field only at the start of the field,
embedded quotes are doubled, records end at CR or LF, and empty lines are skipped.
"""

import codecs
import csv
import re
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

DELIMITERS = (",", ";", "\t")
# In these encodings, multibyte characters never contain a quote, delimiter or line break byte. A
# task can therefore find record boundaries mid-file without decoding the preceding bytes.
_SPLITTABLE_ENCODINGS = re.compile(
    r"utf-8|ascii|iso8859-\d+|cp(125\d|932|949|950)|shift_jis|euc_(jp|kr)|gb(2312|k|18030)|big5"
)
_MAX_CELL_CHARS = 2**31 - 1


@dataclass(frozen=True)
class Dialect:
    """A delimiter from `DELIMITERS` and the encoding used for files without a UTF-8 BOM."""

    delimiter: str = ","
    encoding: str = "utf-8"

    def __post_init__(self):
        if self.delimiter not in DELIMITERS:
            raise ValueError(f"the delimiter must be one of {DELIMITERS}")
        if not _SPLITTABLE_ENCODINGS.fullmatch(codecs.lookup(self.encoding).name):
            raise ValueError(
                f"files in {self.encoding} can't be cut into records by their bytes"
            )

    @property
    def record(self) -> re.Pattern[bytes]:
        """Regex matching one record without its line terminator, even if a quote is unclosed."""
        return re.compile(rb'(?:[^"\r\n]++|%s"?|")++' % self._opened_cell)

    @property
    def undecodable(self) -> str:
        """The rejection reason for a record that is not valid in this encoding."""
        return (
            "not_utf8" if self._is_utf8 else f"not_{codecs.lookup(self.encoding).name}"
        )

    def leaves_quote_open(self, lines: bytes) -> bool:
        """Return whether `lines` ends inside a quoted field, assuming it starts outside one."""
        pattern_args = (self._opened_cell, self.delimiter.encode())
        return not re.fullmatch(
            rb'(?:[^"]++|%s"|(?<=[^%s\r\n])")*+' % pattern_args, lines
        )

    def decoded(self, records: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the decoded records and a mask of those that needed replacement characters."""
        if self._is_utf8:
            with suppress(pa.ArrowInvalid):
                return records.cast(pa.string()), np.zeros(len(records), bool)
        texts = []
        has_decode_error = np.zeros(len(records), bool)
        for i, record in enumerate(records.to_pylist()):
            try:
                texts.append(record.decode(self.encoding))
            except UnicodeDecodeError:
                texts.append(record.decode(self.encoding, "replace"))
                has_decode_error[i] = True
        return pa.array(texts, pa.string()), has_decode_error

    def cells(self, record: str) -> list[str]:
        """Parse one record into its unquoted field values."""
        csv.field_size_limit(_MAX_CELL_CHARS)
        return next(csv.reader([record], delimiter=self.delimiter))

    @property
    def _is_utf8(self) -> bool:
        return codecs.lookup(self.encoding).name == "utf-8"

    @property
    def _opened_cell(self) -> bytes:
        return rb'(?<![^%s\r\n])"(?:[^"]++|"")*+' % self.delimiter.encode()
