"""Detect licence text in documents, tolerating filled-in names and modified clauses.

All patterns share one suffix automaton. Each text is scanned in a single pass, and long matches
that appear in the same order in both the text and a template are chained into spans.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gleanery.llm.licence_texts import KEY_PHRASES, LICENCE_NAMES, LICENCE_TEMPLATES
from gleanery.llm.rows import PASSTHROUGH_COLUMN, pack_passthrough, unpack_passthrough
from gleanery.llm.suffix_automaton import Match, SuffixAutomaton
from gleanery.llm.words import Words, as_struct, normalize_texts, map_texts

# Every task holds the automaton in memory, at about 1 KB per catalogue word.
MAX_CATALOGUE_WORDS = 200_000

_LOCATION_FIELDS = {"label": pa.string(), "start": pa.int64(), "end": pa.int64()}
_MENTIONS_TYPE = pa.list_(pa.struct(_LOCATION_FIELDS))
_SPANS_TYPE = pa.list_(
    pa.struct(_LOCATION_FIELDS | {"covered": pa.int64(), "coverage": pa.float64()})
)
_SCAN_RESULT_FIELDS = {
    "n_words": pa.int64(),
    "mentions": _MENTIONS_TYPE,
    "spans": _SPANS_TYPE,
    "score": pa.float64(),
}


@dataclass(frozen=True)
class Catalogue:
    """Licence patterns and their matching thresholds.

    `phrases` and `names` map text to labels and must match word for word. `templates` map labels to
    longer texts. At least `min_coverage` of a template must be covered by matches of `min_match` or
    more words, with at most `max_gap` document words between consecutive matches.
    """

    phrases: Mapping[str, str] = field(default_factory=KEY_PHRASES.copy)
    names: Mapping[str, str] = field(default_factory=LICENCE_NAMES.copy)
    templates: Mapping[str, str] = field(default_factory=LICENCE_TEMPLATES.copy)
    min_match: int = 4
    max_gap: int = 20
    min_coverage: float = 0.5


class Span(NamedTuple):
    """Word range [`start`, `end`) in which `covered` words match a `coverage` fraction of a pattern."""

    label: str
    start: int
    end: int
    covered: int
    coverage: float


def scan_licences(
    docs_df: DataFrame,
    catalogue: Catalogue = Catalogue(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the licence matches found in each row's full `text`. Positions are 0-based word offsets.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    `mentions` lists every occurrence of a phrase, and `spans` lists name and template matches. When
    spans overlap, the best match is kept, with ties broken by ascending label. `labels` is the
    sorted union of the labels in both. `score` is the highest coverage of any pattern at a single
    location, even if it is below the threshold for a label.

    Returns one row per input row, with `n_words` and the `keep` columns (all by default), without
    a shuffle. A null or empty text has no matches and scores 0. Result columns replace input
    columns of the same name. Empty input produces empty output.
    """
    scan_result = map_texts(
        LicenceScanner(catalogue),
        from_arrow_type(pa.struct(_SCAN_RESULT_FIELDS)),
        "text",
    )
    scanned_df = docs_df.select(
        pack_passthrough(docs_df, keep), scan_result.alias("found")
    ).select(PASSTHROUGH_COLUMN, "found.*")
    labels = F.sort_array(F.array_union("mentions.label", "spans.label"))
    return unpack_passthrough(scanned_df.withColumn("labels", labels))


class LicenceScanner:
    """Scan batches of texts inside a task, using a suffix automaton built from a catalogue."""

    def __init__(self, catalogue: Catalogue):
        self.catalogue = catalogue
        exact_entries = [*catalogue.phrases.items(), *catalogue.names.items()]
        entries = exact_entries + [
            (text, label) for label, text in catalogue.templates.items()
        ]
        words = Words(
            normalize_texts(pa.array([text for text, _ in entries], pa.string()))
        )
        if (
            not entries
            or not words.counts.all()
            or len(words.codes) > MAX_CATALOGUE_WORDS
        ):
            raise ValueError(
                f"each wording needs words, and all at most {MAX_CATALOGUE_WORDS}"
            )
        patterns = [
            codes.tolist()
            for codes in np.split(words.codes, np.cumsum(words.counts)[:-1])
        ]
        min_lengths = [len(pattern) for pattern in patterns]
        min_lengths[len(exact_entries) :] = [
            min(n, catalogue.min_match) for n in min_lengths[len(exact_entries) :]
        ]
        self.labels = [label for _, label in entries]
        self.alphabet = words.distinct
        self.automaton = SuffixAutomaton(patterns, min_lengths)
        self.pairs = np.array(
            [
                self._pair(*bigram)
                for pattern in patterns
                for bigram in pairwise(pattern)
            ]
        )
        self.singles = [
            token
            for pattern, n in zip(patterns, min_lengths)
            if n == 1
            for token in pattern
        ]

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = Words(normalize_texts(texts))
        mentions = [()] * len(texts)
        spans = [()] * len(texts)
        scores = np.zeros(len(texts))
        for row, matches_by_pattern in self._matches(words).items():
            phrase_spans, candidate_spans = [], []
            for pattern_id, matches in matches_by_pattern.items():
                target_spans = (
                    phrase_spans
                    if pattern_id < len(self.catalogue.phrases)
                    else candidate_spans
                )
                target_spans += self._chains(pattern_id, matches)
            mentions[row] = sorted(
                (span[:3] for span in phrase_spans), key=lambda mention: mention[::-1]
            )
            spans[row] = _select_best_spans(
                s for s in candidate_spans if s.coverage >= self.catalogue.min_coverage
            )
            scores[row] = max(span.coverage for span in phrase_spans + candidate_spans)
        columns = (words.counts, mentions, spans, scores)
        arrays = (
            pa.array(column, dtype)
            for column, dtype in zip(columns, _SCAN_RESULT_FIELDS.values())
        )
        return as_struct(dict(zip(_SCAN_RESULT_FIELDS, arrays)))

    def _pair(
        self, first: np.ndarray | int, second: np.ndarray | int
    ) -> np.ndarray | int:
        return first * len(self.alphabet) + second

    def _matches(self, words: Words) -> dict[int, dict[int, list[Match]]]:
        """Return the maximal matches keyed by row and pattern, omitting rows with no matches."""
        codes = pc.index_in(
            words.distinct.cast(self.alphabet.type), self.alphabet
        ).fill_null(-1)
        tokens = codes.to_numpy().astype(np.int64)[words.codes]
        text_starts = np.cumsum(words.counts) - words.counts
        matches_by_row = defaultdict(lambda: defaultdict(list))
        for start, end in self._stretches(tokens, words.rows):
            for match in self.automaton.maximal_matches(tokens[start:end].tolist()):
                row = words.rows[start]
                text_match = match._replace(
                    end=match.end + start - int(text_starts[row])
                )
                matches_by_row[row][match.pattern].append(text_match)
        return matches_by_row

    def _stretches(
        self, tokens: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate token ranges in which the automaton could find a match.

        A match cannot span a bigram that appears in no pattern, so the token stream is split at
        those bigrams in a vectorized pass. Single-token ranges are skipped unless the token can
        match on its own.
        """
        valid_bigrams = (tokens[:-1] >= 0) & (tokens[1:] >= 0) & (rows[:-1] == rows[1:])
        valid_bigrams[valid_bigrams] = np.isin(
            self._pair(tokens[:-1][valid_bigrams], tokens[1:][valid_bigrams]),
            self.pairs,
        )
        is_start = np.append(True, ~valid_bigrams)[: len(tokens)]
        is_end = np.append(~valid_bigrams, True)[: len(tokens)]
        is_candidate = ~(is_start & is_end) | np.isin(tokens, self.singles)
        starts = np.flatnonzero(is_start & is_candidate)
        inclusive_ends = np.flatnonzero(is_end & is_candidate)
        return zip(starts.tolist(), (inclusive_ends + 1).tolist())

    def _chains(self, pattern_id: int, matches: Iterable[Match]) -> list[Span]:
        """Chain each match to the predecessor that maximizes coverage. Spans end at peak coverage."""
        pattern_length = len(self.automaton.patterns[pattern_id])
        max_gap = self.catalogue.max_gap
        predecessors: list[tuple[Match, int, int]] = []
        best_by_start: dict[int, tuple[int, int]] = {}
        for match in matches:
            predecessors = [
                link
                for link in predecessors
                if link[0].end >= match.end - pattern_length - max_gap
            ]
            covered, start = match.length, match.end - match.length
            for prev_match, prev_covered, prev_start in predecessors:
                advance = min(
                    match.end - prev_match.end,
                    match.pattern_end - prev_match.pattern_end,
                )
                total = prev_covered + min(advance, match.length)
                if (
                    advance > 0
                    and match.end - match.length - prev_match.end <= max_gap
                    and total > covered
                ):
                    covered, start = total, prev_start
            predecessors.append((match, covered, start))
            best_by_start[start] = max(
                best_by_start.get(start, (0, 0)), (covered, match.end)
            )
        label = self.labels[pattern_id]
        return [
            Span(label, start, end, n, n / pattern_length)
            for start, (n, end) in best_by_start.items()
        ]


def _select_best_spans(spans: Iterable[Span]) -> list[Span]:
    """Greedily select non-overlapping spans by highest `covered * coverage`, and sort them by start."""
    used_positions, selected = set(), []
    for span in sorted(spans, key=lambda span: (-span.covered * span.coverage, span)):
        if used_positions.isdisjoint(range(span.start, span.end)):
            used_positions.update(range(span.start, span.end))
            selected.append(span)
    return sorted(selected, key=lambda span: span.start)
