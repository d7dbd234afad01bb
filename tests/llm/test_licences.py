"""Tests for the licence scan against naive search. Copyright holders and modified notices are synthetic."""

import random
import re
from itertools import product

import pytest

from gleanery.llm import queries
from gleanery.llm.licence_texts import LICENCE_TEMPLATES
from gleanery.llm.licences import Catalogue, scan_licences
from gleanery.llm.suffix_automaton import SuffixAutomaton
from tests.building import read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_findings(doc_id, text):
    words = split_words(text)
    matches = [
        (start, label)
        for phrase, label in zip(map(str.split, PHRASES), PHRASES.values())
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted(dict(map(reversed, matches))))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def run_licence_scan(spark, texts, catalogue=Catalogue()):
    return (
        scan_licences(make_documents(spark, enumerate(texts)), catalogue)
        .orderBy("doc_id")
        .collect()
    )


def test_automaton_finds_exactly_the_maximal_matches():
    rng = random.Random(0)
    for _ in range(300):
        text, *patterns = (
            rng.choices(range(3), k=rng.randint(1, 14)) for _ in range(4)
        )
        min_lengths = rng.choices(range(1, 4), k=3)
        expected = []
        for pattern_id, pattern in enumerate(patterns):
            for i, j in product(range(len(text)), range(len(pattern))):
                length = [
                    *(a == b for a, b in zip(text[i:], pattern[j:])),
                    False,
                ].index(False)
                if length >= min_lengths[pattern_id] and not (
                    i and j and text[i - 1] == pattern[j - 1]
                ):
                    expected.append((i + length, length, pattern_id, j + length))
        automaton = SuffixAutomaton(patterns, min_lengths)
        assert sorted(automaton.maximal_matches(text)) == sorted(expected)
        assert len(automaton.edges) <= 2 * sum(map(len, patterns))


def test_phrase_findings_match_reference_without_false_positives(spark, data, tables):
    texts = [
        "CC-BY cc_by, cc\nBy cc",
        "by all rights",
        "reserved",
        "ÄCC by cc byé",
        "cc2 by",
    ]
    texts += [
        "GNU Lesser General Public License; all all rights reserved",
        "cc by " * 3000,
    ]
    docs = read_rows(data, "documents") + [
        {"doc_id": -1, "text": text} for text in texts
    ]
    docs += [
        {"doc_id": doc_id, "text": text} for doc_id, text, *_ in make_edge_case_rows()
    ]
    rows = queries.licence_findings(spark, tables(documents=docs)).collect()
    expected = [reference_findings(doc["doc_id"], doc["text"]) for doc in docs]
    assert_same_rows([row[:6] for row in rows], expected)

    findings_by_id = {row.doc_id: row for row in rows}
    labels_by_name = {
        "MIT License": "mit",
        "Apache License, Version 2.0": "apache-2.0",
        "BY-NC": "cc-by-nc",
    }
    for doc in read_rows(data, "documents"):
        row = findings_by_id[doc["doc_id"]]
        labels = {
            label for name, label in labels_by_name.items() if name in doc["text"]
        }
        assert row.labels == ",".join(
            sorted({*labels, *row.base_labels.split(",")} - {""})
        )
        assert row.score == bool(row.labels)


def test_distinguishes_similar_templates_despite_word_substitutions(spark):
    text_gen, texts = TextGenerator(5), []
    for template in LICENCE_TEMPLATES.values():
        words = split_words(template)
        words[10:11] = ["Example", "Holdings", "Ltd"]
        texts.append(
            f"{text_gen.text(500)} /* {' * '.join(words).upper()} */ {text_gen.text(30)}"
        )
    for row, (label, template) in zip(
        run_licence_scan(spark, texts), LICENCE_TEMPLATES.items()
    ):
        n_words = len(split_words(template))
        assert row.spans == [
            (label, 500, 502 + n_words, n_words - 1, (n_words - 1) / n_words)
        ]


def test_matches_chain_only_in_order_and_within_max_gap(spark):
    words = [f"w{i}" for i in range(30)]
    first, second, third = (
        " ".join(words[start : start + 10]) for start in (0, 10, 20)
    )
    catalogue = Catalogue({"w0": "zero"}, {}, {"own": " ".join(words)}, max_gap=3)
    texts = [
        f"{first} x x x {third}",
        f"{first} x x x x {third}",
        f"{third} {second} {first}",
    ]
    texts += [
        f"{first} {second} {first} {second} {third}",
        "w0 w1 w2 x w4 w5 w6",
        "w5 w6 w7",
    ]
    rows = run_licence_scan(spark, texts, catalogue)
    expected = [[(0, 23, 20)], [], [], [(0, 20, 20), (20, 50, 30)], [], []]
    assert [[span[1:4] for span in row.spans] for row in rows] == expected
    assert [len(row.mentions) for row in rows] == [1, 1, 1, 2, 1, 0]
    assert run_licence_scan(spark, [second], catalogue)[0].score == 1 / 3


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = scan_licences(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all((row.labels, row.score, row["a.b"]) == ([], 0, "theirs") for row in rows)


def test_handles_empty_input_and_rejects_phrases_without_words(spark):
    assert (
        run_licence_scan(spark, []) == []
        and run_licence_scan(spark, [None])[0].n_words == 0
    )
    with pytest.raises(ValueError, match="needs words"):
        run_licence_scan(spark, [], Catalogue(phrases={"...": "dots"}))
