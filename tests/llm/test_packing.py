"""Tests for tokenization and sequence packing against a reference tokenizer and greedy packer."""

import heapq
import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleanery.llm import queries
from gleanery.llm.packing import assemble_sequences, pack_pieces, plan_runs
from gleanery.llm.tokenizing import Encoder, tokenize_into_pieces
from gleanery.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZéÿßİΣЖя .,!'%\n\t\u00a0\u0301\x1c1",
    "'s",
    "'LL",
    "<|endoftext|>",
    "the",
    "</w>",
]


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def expected_pieces(tokenizer, rows, max_length=4096):
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), max_length):
            piece = ids[start : start + max_length]
            yield doc_id, start, len(piece), crc32(piece.tobytes()), len(ids)


def sequence_fills(pieces):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer(name, by_word):
    reference = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(reference)
    assert encoder.by_word == by_word
    text_strategy = st.lists(
        st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
    ).map("".join)

    @settings(database=None, deadline=None, max_examples=400)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def assert_same_token_ids(texts):
        ids, lengths = encoder.encode(pa.array(texts))
        ids_per_text = [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert ids_per_text == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_same_token_ids()


@settings(database=None, deadline=None, max_examples=400)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60), max_size=15))
def test_plan_matches_worst_fit_decreasing_packing(histogram):
    expected_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        shortest = (
            heapq.heappop(expected_lengths)
            if expected_lengths and expected_lengths[0] + length <= 40
            else 0
        )
        heapq.heappush(expected_lengths, shortest + length)
    sequence_lengths = Counter()
    packed_counts = Counter()
    for run in plan_runs(histogram, 40):
        assert run.first_rank == packed_counts.total()
        packed_counts[run.length] += run.n_sequences * run.copies
        for sequence_id in range(
            run.first_sequence, run.first_sequence + run.n_sequences
        ):
            assert sequence_lengths[sequence_id] == run.first_offset
            sequence_lengths[sequence_id] += run.copies * run.length
    assert packed_counts == histogram and sorted(sequence_lengths.values()) == sorted(
        expected_lengths
    )


def test_plan_does_not_grow_with_corpus_size():
    assert len(plan_runs(dict.fromkeys(range(1, 513), 10**11), 512)) < 2000
    with pytest.raises(ValueError, match="from 1 to 512"):
        plan_runs({513: 1}, 512)


def test_job_packs_every_token_once_with_low_padding(spark, data, tokenizer):
    pieces = queries.packing_manifest(spark, data).collect()
    rows = queries.read_documents(spark, data).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected_pieces(tokenizer, rows))
    sequence_lengths = sequence_fills(pieces)
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) >= 0.99 * 4096 * len(
        sequence_lengths
    )


def test_documents_round_trip_through_padded_sequences(spark, tokenizer):
    rows = [(i, TextGenerator(i, size=50).text(i)) for i in range(40)]
    packed = pack_pieces(
        tokenize_into_pieces(make_documents(spark, rows), tokenizer_path(), 2, 48), 48
    )
    actual = []
    for sequence in assemble_sequences(packed, 48, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        n_tokens = sequence.n_tokens
        assert list(ids[n_tokens:]) == (
            [] if n_tokens.bit_count() == 1 else [7] * (48 - n_tokens)
        )
        for offset, doc_id, start, length in sequence.pieces:
            actual.append(
                (doc_id, start, length, crc32(ids[offset : offset + length].tobytes()))
            )
    assert_same_rows(
        actual, [piece[:4] for piece in expected_pieces(tokenizer, rows, 48)]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer, as_if_large):
    rows = [
        *make_edge_case_rows(),
        *((i, "") for i in range(5000)),
        (1, "a " * 4095),
        (2, "a " * 4096),
    ]
    pieces = queries.build_packing_manifest(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected_pieces(tokenizer, rows))
    assert max(sequence_fills(pieces)) == 4096
    assert queries.build_packing_manifest(make_documents(spark, [])).collect() == []


def test_assembly_handles_duplicate_pieces_null_ids_and_empty_input(spark):
    schema = "sequence_id long, offset long, doc_id long, start long, length long, ids binary"
    pieces = [(0, 0, None, 0, 1, b"\7\0\0\0")] * 2 + [(1, 0, 5, 0, 3, None)]
    sequences = assemble_sequences(create_local_table(spark, pieces, schema), 8)
    assert_same_rows(sequences["n_tokens", "ids"], [(2, b"\7\0\0\0" * 2), (3, None)])
    assert assemble_sequences(create_local_table(spark, [], schema), 8).collect() == []
