"""Zstandard dictionaries as text models: a smaller compressed window means a closer match."""

from collections.abc import Sequence

import numpy as np
import zstandard

COMPRESSION_LEVEL = 6
MIN_MATCH = 5
DICTIONARY_BYTES = 64 * 2**10
# Zstandard stores poorly compressible windows uncompressed, which hides small savings.
# This padding always compresses, and by the same amount with every dictionary.
TAIL = bytes(24)
HARD_EXAMPLES_PER_PASS = 600


def compressed_lengths(
    windows: Sequence[bytes],
    dictionary: bytes,
    min_match: int = MIN_MATCH,
    level: int = COMPRESSION_LEVEL,
) -> np.ndarray:
    """Return the size of each window when compressed independently with `dictionary`."""
    # Use raw content only, since the entropy tables would bias scores towards letter frequencies.
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=256,
        dict_size=len(dictionary),
        min_match=min_match,
        write_dict_id=0,
    )
    compress = zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=parameters
    ).compress
    return np.array([len(compress(window + TAIL)) for window in windows], np.int64)


def compute_compression_gains(
    windows: Sequence[bytes], dictionary: bytes, baseline: bytes
) -> np.ndarray:
    """Return each window's relative size reduction with `dictionary` versus `baseline`, in [0, 1].

    Sizes exclude all but one byte of the overhead that even an exact dictionary match incurs.
    """
    sizes = compressed_lengths(windows, dictionary)
    baseline_sizes = compressed_lengths(windows, baseline)
    overhead = compressed_lengths([dictionary[-16:]], dictionary) - 1
    return ((baseline_sizes - sizes) / np.maximum(baseline_sizes - overhead, 1)).clip(
        0, 1
    )


def train_dictionary(windows: Sequence[bytes]) -> bytes:
    """Train a dictionary on `windows`, falling back to concatenating them if there are too few."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(windows), k=200, d=6, level=3, split_point=1.0
        )
    except zstandard.ZstdError:
        return b"".join(windows).rjust(8, b"\n")
    return dictionary.as_bytes()


def train_contrastive_dictionary(windows: Sequence[bytes], baseline: bytes) -> bytes:
    """Train a dictionary by mining hard examples: windows that `baseline` still compresses better.

    `windows` should be sorted by descending frequency. Independently trained dictionaries differ
    by chance on nearly every window. Focusing on misclassified windows removes that noise.
    """
    baseline_sizes = compressed_lengths(windows, baseline)
    dictionary, mined_indices = train_dictionary([]), np.empty(0, np.int64)
    while True:
        misclassified = np.flatnonzero(
            compressed_lengths(windows, dictionary) > baseline_sizes
        )
        # Grow the batch with the mined set to limit iterations even if every window is needed.
        new_indices = np.setdiff1d(misclassified, mined_indices)[
            : max(HARD_EXAMPLES_PER_PASS, len(mined_indices) // 5)
        ]
        if not len(new_indices):
            return dictionary
        mined_indices = np.concatenate([mined_indices, new_indices])
        dictionary = train_dictionary([windows[index] for index in mined_indices])
