"""Vectorised work on the words of texts inside tasks.

A word is a run of characters other than ASCII white space. Whatever depends only on a word's
spelling is computed once for each distinct word of a chunk of texts.
"""

import string
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20


class Words:
    """The words of some texts in reading order: `codes` index `distinct`, and `rows` the texts."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(split.flatten(), "")
        encoded = split.flatten().filter(is_word).dictionary_encode()
        self.texts = texts
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.rows = pc.list_parent_indices(split).filter(is_word).to_numpy()
        self.counts = self.per_text(self.rows)

    def per_text(
        self, rows: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """How often each text is named in `rows`, or the sum of the `values` beside them."""
        return np.bincount(rows, values, len(self.texts))

    def total(self, per_distinct: pa.Array | np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a whole number given per distinct word."""
        values = np.asarray(per_distinct).astype(np.float64)
        return self.per_text(self.rows, values[self.codes]).astype(np.int64)

    def keys(self) -> np.ndarray:
        """A number per word that is equal only for the same word in the same text."""
        return self.rows * len(self.distinct) + self.codes

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row, code and count of each distinct word of each text."""
        keys, counts = np.unique(self.keys(), return_counts=True)
        return *np.divmod(keys, max(len(self.distinct), 1)), counts


def normalize_texts(texts: pa.Array, digits: bool = True) -> pa.Array:
    """Texts with A to Z lower-cased, and a space for all other ASCII but letters and `digits`."""
    kept = string.ascii_letters + string.digits * digits
    plain = "".join(
        chr(code).lower() if chr(code) in kept else " " for code in range(128)
    )
    # A slice shares the bytes of its whole batch, and the copy has only its own.
    own = pa.concat_arrays([texts])
    validity, offsets, content = own.buffers()
    content = content.to_pybytes().translate(plain.encode() + bytes(range(128, 256)))
    return pa.Array.from_buffers(
        own.type, len(own), [validity, offsets, pa.py_buffer(content)]
    )


def dense_codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, and return each value's number."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def as_struct(columns: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Equally long arrays as the fields of one struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut a batch between texts, so that working memory follows `chunk_bytes` or one long text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)])


def sanitize_text(text: Column | str) -> Column:
    """A text with null read as empty, and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    function: Callable[[pa.Array], pa.Array], kind: str, text: Column | str
) -> Column:
    """A column of type `kind`, which `function` computes for chunks of whole, non-null texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            bounds = chunk_bounds(texts, CHUNK_BYTES)
            yield pa.concat_arrays(
                [function(texts[start:end]) for start, end in bounds]
            )

    # The flag only keeps the optimizer from evaluating the function again for a later filter.
    return F.arrow_udf(apply, kind).asNondeterministic()(sanitize_text(text))
