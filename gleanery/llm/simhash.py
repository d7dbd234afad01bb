"""SimHash near-duplicate detection: texts that share most shingles have a low Hamming distance."""

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gleanery.llm.components import union_find, with_root
from gleanery.llm.popcount_grid import PopcountGrid
from gleanery.llm.rows import (
    PASSTHROUGH_COLUMN,
    deduplicate_documents,
    document_key,
    unpack_passthrough,
)
from gleanery.llm.words import map_texts
from gleanery.operators.lookup import Lookup
from gleanery.sources.workspace import stage

HASH_SEED = 42
SHINGLES_PER_BATCH = 50_000


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Find connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint` as 16 hexadecimal digits, and
    `component_id`, the smallest id in the component. No edge is missed. Only distinct fingerprints
    are joined, so exact duplicates are never expanded into pairs.

    A null text or one without words has fingerprint zero, which is matched like any other. Texts
    are never truncated. Rows are linked by text only, even if they share an id. Null ids are
    skipped when choosing `component_id`, so it is null if every id in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `simhash_components`.

    The row with the smallest id is kept. Null ids sort last, and the text hash breaks ties.
    """
    duplicates_df = _assign_components(docs, shingle_words, max_distance).filter(
        "document != first"
    )
    deduped_df = deduplicate_documents(docs).join(
        duplicates_df.select("document").distinct(), "document", "anti"
    )
    return unpack_passthrough(deduped_df.select(PASSTHROUGH_COLUMN))


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    ASCII letters are lowercased, and each shingle of `shingle_words` space-joined words is hashed
    with XXH64; a shorter text is one shingle. A bit is set if it is set in over half the hashes.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([_simhash(text, shingle_words) for text in encoded], pa.int64())

    return map_texts(compute_fingerprints, "bigint", text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    bit_votes = np.zeros(64, np.int64)
    for batch in batched(map(b" ".join, shingles), SHINGLES_PER_BATCH):
        hashes = np.array(
            [xxh64_intdigest(shingle, HASH_SEED) for shingle in batch], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and its component's minimum key, `first`."""
    hashed_df = docs.select(
        document_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    hashed_df = stage(hashed_df.withColumn("row_no", F.monotonically_increasing_id()))
    distinct_df = stage(
        hashed_df.groupBy("fingerprint").agg(
            F.min("document").alias("own"), F.count("*").alias("n")
        )
    )
    forest = union_find(
        PopcountGrid(max_distance).links(distinct_df.select("fingerprint"))
    )
    roots_df = stage(with_root(distinct_df, forest, "fingerprint", "root"))
    components_df = roots_df.groupBy("root").agg(
        F.min("own").alias("first"), F.sum("n").alias("size")
    )
    lookup_df = roots_df.join(stage(components_df.filter("size > 1")), "root").select(
        "fingerprint", "first"
    )
    joined_df = Lookup(lookup_df, ["fingerprint"]).join(hashed_df, ["row_no"])
    return joined_df.select(
        "document", "fingerprint", F.coalesce("first", "document").alias("first")
    )
