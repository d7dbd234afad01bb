"""Detect toxic phrases by compressing sliding windows of text.

Windows are split at byte offsets, so a phrase may consist of ordinary words or contain no spaces.
One compression dictionary is trained on non-toxic windows and another on passages shared only by
toxic texts. A window that compresses better with the toxic dictionary is recompressed in short,
overlapping *probes*. Its *gain* is the length of the longest run of probes that only the toxic
dictionary encodes as a single match.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.compression import (
    DICTIONARY_BYTES,
    compressed_lengths,
    train_dictionary,
)
from gleanery.llm.words import normalize_texts

# A phrase no longer than the overlap is fully contained in at least one window.
WINDOW_BYTES, OVERLAP = 192, 64
# Shorter passages recur by chance and are handled by the single-word windows instead.
PROBE_BYTES, PROBE_STEP = 20, 4
FOLDS, MIN_MATCH = 4, 6
# This level stores literals uncompressed, so character frequencies do not distort the savings.
PLAIN_LEVEL = -1
# Dictionaries are padded because a match cannot start in their last bytes.
PADDING = b"\n" * 12


@dataclass(frozen=True)
class PhraseModel:
    """Flags a text as toxic, with the estimated `precision`, if a window's gain exceeds `threshold`."""

    toxic: bytes = b""
    ordinary: bytes = b""
    threshold: float = np.inf
    precision: float = 0.0

    @classmethod
    def trained(
        cls, toxic_folds: Sequence[list[bytes]], non_toxic_windows: list[bytes]
    ) -> "PhraseModel":
        """Train the dictionaries on several folds of toxic windows and on non-toxic windows.

        Labels do not locate a phrase within a text. A passage counts as a phrase if it encodes as a
        single match with each other fold as the dictionary, but not with the non-toxic windows.
        """
        fold_contents = [b"\n".join(fold) for fold in toxic_folds]
        passages = []
        for fold_idx, windows in enumerate(toxic_folds):
            other_folds = fold_contents[:fold_idx] + fold_contents[fold_idx + 1 :]
            runs = _find_matching_runs(
                windows, other_folds, b"\n".join(non_toxic_windows)
            )
            passages += [
                windows[window_idx][start:end] + b"\n"
                for window_idx, start, end in runs
            ]
        return (
            cls(
                _build_passage_dictionary(passages), train_dictionary(non_toxic_windows)
            )
            if passages
            else cls()
        )

    def calibrated(
        self,
        gains: np.ndarray,
        is_toxic: np.ndarray,
        weights: np.ndarray,
        false_positive_rate: float,
    ) -> "PhraseModel":
        """Return a model with its threshold midway between non-toxic noise and toxic phrase gains.

        `gains` holds the maximum gain of each held-out text. The precision is smoothed with two
        extra false positives, so a few true positives do not yield a high estimate.
        """
        noise_floor = np.quantile(
            [0, *gains[~is_toxic]], 1 - false_positive_rate, method="higher"
        )
        if len(phrase_gains := gains[is_toxic & (gains > noise_floor)]) < FOLDS:
            return self
        threshold = float(noise_floor + np.quantile(phrase_gains, 0.1)) / 2
        flagged = weights * (gains > threshold)
        return replace(
            self,
            threshold=threshold,
            precision=flagged @ is_toxic / (flagged.sum() + 2),
        )

    def highest_gains(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window gain per text, or all zeros if the toxic dictionary is empty."""
        max_gains = np.zeros(len(texts), np.int64)
        if self.toxic:
            windows_by_text = split_into_windows(texts)
            rows = np.repeat(
                np.arange(len(windows_by_text)), list(map(len, windows_by_text))
            )
            windows = [
                window for text_windows in windows_by_text for window in text_windows
            ]
            baseline_lengths, toxic_lengths = (
                compressed_lengths(windows, dictionary, MIN_MATCH, PLAIN_LEVEL)
                for dictionary in (PADDING, self.toxic + PADDING)
            )
            candidates = np.flatnonzero(
                baseline_lengths - toxic_lengths >= PROBE_BYTES // 2
            )
            runs = _find_matching_runs(
                [windows[i] for i in candidates], [self.toxic], self.ordinary
            )
            candidate_idx, starts, ends = np.array(runs, np.int64).reshape(-1, 3).T
            np.maximum.at(max_gains, rows[candidates[candidate_idx]], ends - starts)
        return max_gains

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Return each text's phrase-based toxicity probability, or 0 if no gain exceeds the threshold."""
        if not self.precision:
            return np.zeros(len(texts))
        return self.precision * (self.highest_gains(texts) > self.threshold)


def split_into_windows(texts: pa.Array) -> list[list[bytes]]:
    """Split each text into overlapping byte windows.

    Texts are lowercased first, and runs of non-alphanumeric ASCII are collapsed to a single space.
    """
    normalized = (
        normalize_texts(pc.utf8_lower(texts))
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )

    def split_text(text: bytes) -> list[bytes]:
        starts = range(0, max(len(text) - OVERLAP, bool(text)), WINDOW_BYTES - OVERLAP)
        return [text[start : start + WINDOW_BYTES] for start in starts]

    return [split_text(b" ".join(text.split())) for text in normalized]


def _find_matching_runs(
    windows: list[bytes], sources: list[bytes], excluded: bytes
) -> list[list[int]]:
    """Return [window index, start, end] for each run of probes in all `sources` but not `excluded`."""
    probes = [
        (window_idx, start)
        for window_idx, window in enumerate(windows)
        for start in range(0, len(window) - PROBE_BYTES + 1, PROBE_STEP)
    ]
    for content, should_match in [
        *((source, True) for source in sources),
        (excluded, False),
    ]:
        substrings = [
            windows[window_idx][start : start + PROBE_BYTES]
            for window_idx, start in probes
        ]
        probes = list(
            compress(probes, _match_in_content(substrings, content) == should_match)
        )
    runs: list[list[int]] = []
    for window_idx, start in probes:
        if runs and runs[-1][0] == window_idx and start < runs[-1][2]:
            runs[-1][2] = start + PROBE_BYTES
        else:
            runs.append([window_idx, start, start + PROBE_BYTES])
    return runs


def _match_in_content(probes: list[bytes], content: bytes) -> np.ndarray:
    """Return a mask of the probes that compress to at most the size of one match in `content`."""
    reference = bytes(range(255 - PROBE_BYTES, 255))
    lengths = compressed_lengths(
        [reference, *probes], content + reference + PADDING, MIN_MATCH
    )
    extra_offset_bytes = ceil((len(content) // 32).bit_length() / 8)
    return lengths[1:] <= lengths[0] + extra_offset_bytes


def _build_passage_dictionary(passages: list[bytes]) -> bytes:
    """Build a dictionary from passages deduplicated by their middle bytes, keeping the longest.

    If the result exceeds `DICTIONARY_BYTES`, a smaller dictionary is trained on it.
    """
    content = bytearray()
    for passage in sorted(set(passages), key=lambda passage: (-len(passage), passage)):
        if passage[(len(passage) - PROBE_BYTES) // 2 :][:PROBE_BYTES] not in content:
            content += passage
    raw_dict = bytes(content)
    return (
        raw_dict
        if len(raw_dict) <= DICTIONARY_BYTES
        else train_dictionary(raw_dict.splitlines(True))
    )
