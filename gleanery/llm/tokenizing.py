"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gleanery.llm.words import Words, chunk_bounds, sanitize_text

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
ID_TYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.large_list(pa.uint32())
CHUNK_BYTES = 4 * 2**20
# Latin and Cyrillic letters that no Unicode normalisation form combines with their neighbours.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿА-я"
PLAIN_WORD = f"^(?P<stem>[{LETTERS}]+)(?P<ending>[!#$%&)*,.:;?]*)$"
# Detects tokenizers that break per-word encoding by keeping whitespace or merging across words.
PROBE_TEXT = " It's  one of the\ttests:\r\n\n12 3, etc. (yes!?) é \u0301 ΟΔΟΣ 東京\x0b-\x0c- The end.**"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each full `text`, append `eos_id` and split into pieces of up to `max_length` ids.

    Returns one row per piece: `doc_id`; `start`, its token offset in the document; `length`;
    `doc_tokens`; and `ids`, as little-endian unsigned 32-bit integers. The tokenizer file, in the
    `tokenizers` library format, is read on the driver and broadcast to the executors.

    A null or empty text produces only `eos_id`. Every row is a document, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Worker processes cache broadcasts across tasks, so each loads the tokenizer only once.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_tokenizer.value)
        for batch in batches:
            for start, end in chunk_bounds(batch["text"], CHUNK_BYTES):
                ids, token_counts = encoder.encode(batch["text"][start:end])
                ids = np.insert(ids, np.cumsum(token_counts), eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][start:end], ids, token_counts + 1, max_length
                )

    texts_df = docs.select(
        docs["doc_id"].cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(encode_batches, PIECES_SCHEMA)


class Encoder:
    """Encodes chunks of texts, several times faster if the tokenizer works word by word.

    The fast path encodes each distinct word in a chunk once. Normalisation and pre-tokenization
    dominate tokenizer run time, so plain letters, which only need a fixed character mapping, go
    directly to the model. It is enabled only if it matches the tokenizer's output on `PROBE_TEXT`.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        letters = re.findall(
            f"[{LETTERS}]", "".join(map(chr, range(ord(LETTERS[-1]) + 1)))
        )
        self.respelling = {
            ord(letter): self._as_model_sees(letter) for letter in letters
        }
        probe = f"{PROBE_TEXT} {''.join(letters)}"
        self.by_word = np.array_equal(
            self._by_word(pa.array([probe]))[0], self._ids(probe)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.by_word:
            return self._by_word(texts)
        ids = pa.array(map(self._ids, texts.to_pylist()), ID_LIST_TYPE)
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        stem, suffix = pc.extract_regex(words.distinct, PLAIN_WORD).flatten()
        stems = stem.fill_null("").dictionary_encode()
        remainders = pc.coalesce(suffix, words.distinct).dictionary_encode()
        tokenize = self.tokenizer.model.tokenize
        char_map = self.respelling
        stem_ids = [
            [token.id for token in tokenize(stem_text.translate(char_map))]
            for stem_text in stems.dictionary.to_numpy(zero_copy_only=False)
        ]
        parts = pa.array(
            [*stem_ids, *map(self._ids, remainders.dictionary.to_pylist())],
            ID_LIST_TYPE,
        )
        part_indices = np.column_stack(
            [stems.indices, remainders.indices.to_numpy() + len(stem_ids)]
        )
        lengths = parts.value_lengths().to_numpy()[part_indices].sum(axis=1)
        ids_by_word = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(lengths)),
            parts.take(part_indices.reshape(-1)).flatten(),
        )
        return ids_by_word.take(words.codes).flatten().to_numpy(), words.total(lengths)

    def _as_model_sees(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
    starts = (
        np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
    ) * max_length
    lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
    pieces = np.split(ids.astype(ID_TYPE, copy=False), np.cumsum(lengths)[:-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
        }
    )
