"""Exact and near-duplicate line removal across a corpus, using only DataFrame operations.

1. Deduplicate identical lines map-side and assign each distinct line to its MinHash LSH buckets.
2. Verify every line in a multi-line bucket against the bucket's pivot, its most central line.
3. Compare only the lines that remain unconnected with the rest of their bucket, in bounded tiles,
   using a similarity bound that needs no text. Verify the pairs that pass this filter too.
4. Build connected components of verified pairs with union-find and keep the first line of each.

The components are the same as if every pair in every bucket had been verified. Skewed buckets are
salted according to their known size, so no task receives all the lines of a large bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.components import union_find, with_root
from gleanery.llm.minhash import MinHash
from gleanery.llm.rows import (
    PASSTHROUGH_COLUMN,
    deduplicate_documents,
    document_key,
    stage_and_count,
    unpack_passthrough,
)
from gleanery.operators.lookup import Lookup
from gleanery.operators.ranking import top_per_key
from gleanery.sources.workspace import short_lived_shuffles, stage

# The fields of `document_key`. With the line number, they define the sort order of lines.
DOCUMENT_KEY_COLUMNS = ["unnamed", "doc_id", "text_hash"]
POSITION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "line_no"]
# Two hashes with different seeds, since a single hash would collide across billions of lines.
DIGEST_COLUMNS = ["digest_0", "digest_1"]


def dedup_lines(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_lines: int = 2048
) -> DataFrame:
    """Deduplicate similar lines, keeping the first by `doc_id` and then by position in `text`.

    Returns the documents with all their columns, the deduplicated `text`, and `n_removed_lines`,
    which overwrites any column of that name. Lines are split on line feeds and compared in full
    without normalisation, both within and across documents. Exact duplicates are identified by a
    128-bit hash. Blank lines are always kept, as are documents that lose every line. `tile_lines`
    bounds how many lines of a bucket one task processes.

    Null and empty texts are unchanged. Rows with the same id and text are treated as one document
    and returned once. Null ids sort last, and ties on id are broken by a hash of the text. Empty
    input produces empty output.
    """
    with short_lived_shuffles(docs.sparkSession):
        lines = _assign_line_ids(
            minhash.with_buckets(
                _get_distinct_lines(docs), POSITION_COLUMNS, DIGEST_COLUMNS
            )
        )
        members = stage(_get_bucket_members(lines, tile_lines))
        member_ids = Lookup(members.select("line_id").distinct(), ["line_id"])
        candidates = stage(
            lines.drop("buckets").join(member_ids.side, "line_id", "semi")
        )
        texts = stage(_fetch_line_texts(docs, candidates))

        pivot_pairs = members.filter("line_id != pivot").selectExpr(
            "line_id AS a", "pivot AS b", "size"
        )
        forest = union_find(_verify_pairs(pivot_pairs, texts, minhash, tile_lines))
        unresolved, n_unresolved = stage_and_count(
            _get_unresolved_members(members, forest, tile_lines)
        )
        if n_unresolved:
            pairs = _generate_candidate_pairs(unresolved, texts, minhash, tile_lines)
            forest = union_find(
                _verify_pairs(pairs, texts, minhash, tile_lines), forest
            )

        components = with_root(candidates, forest, "line_id", "root")
        first_lines = top_per_key(components, ["root"], POSITION_COLUMNS, 1)
        duplicate_ids = Lookup(
            candidates.join(first_lines, "line_id", "anti").select("line_id"),
            ["line_id"],
        )
    return _rebuild_documents(docs, lines.join(duplicate_ids.side, "line_id", "anti"))


def _has_word(line: Column) -> Column:
    # Checking the first character short-circuits the regex for nearly every line.
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with its digest and the position where it first occurs."""
    keyed_docs = docs.select(document_key(), "text")
    lines = keyed_docs.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(_has_word(F.col("line")))
    digest = [
        F.xxhash64(F.lit(seed), "line").alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]
    return top_per_key(
        lines.select(*digest, "document.*", "line_no", "line"),
        DIGEST_COLUMNS,
        POSITION_COLUMNS,
        1,
    )


def _assign_line_ids(lines: DataFrame) -> DataFrame:
    """Replace `DIGEST_COLUMNS` with a unique `line_id` half as wide, and stage the lines."""
    # XXH64 is a bijection on single 64-bit values, so it spreads the ids without collisions.
    line_id = F.xxhash64(F.monotonically_increasing_id())
    return stage(
        lines.withColumn("line_id", line_id).drop(*DIGEST_COLUMNS), dictionaries=False
    )


def _n_salts(tile_lines: int) -> Column:
    return F.ceil(F.col("size") / tile_lines)


def _join_buckets(members: DataFrame, buckets: DataFrame, tile_lines: int) -> DataFrame:
    """Join each line to its single `bucket` row on a salted key. Both sides need the bucket `size`."""
    n_salts = _n_salts(tile_lines)
    salted = members.withColumn("share", F.pmod("line_id", n_salts))
    replicated = stage(buckets).withColumn(
        "share", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.drop("size"), ["bucket", "share"]).drop("share")


def _get_bucket_members(lines: DataFrame, tile_lines: int) -> DataFrame:
    """Return the lines of every multi-line bucket, with the bucket's `size` and `pivot`.

    The pivot is the line with the most bucket collisions across all its bands, which is typically
    the original among its variants.
    """
    entries = lines.select("line_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = stage(
        Lookup(shared_buckets, ["bucket"]).join(entries, ["line_id"], "inner")
    )
    n_collisions = F.sum("size").over(Window.partitionBy("line_id"))
    scored = members.withColumn("merit", n_collisions + F.col("line_id") / float(2**64))
    pivots = scored.groupBy("bucket", "size").agg(
        F.max_by("line_id", "merit").alias("pivot")
    )
    return _join_buckets(members, pivots, tile_lines)


def _collect_by_document(
    positions: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Collect a per-line value into a list for each `document`.

    A document's lines are spread across partitions, so map-side aggregation would not help.
    """
    # The groups get sorted, which is faster with a high-cardinality first field such as the hash.
    group_cols = DOCUMENT_KEY_COLUMNS[::-1]
    grouped = (
        positions.select(*group_cols, value.alias(output_col))
        .repartition(*group_cols)
        .groupBy(*group_cols)
    )
    aggregated = grouped.agg(F.collect_list(output_col).alias(output_col))
    return aggregated.select(
        F.struct(*DOCUMENT_KEY_COLUMNS).alias("document"), output_col
    )


def _fetch_line_texts(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Read the lines at `positions` from their documents, to avoid storing all lines twice."""
    positions_by_doc = _collect_by_document(
        positions, F.struct("line_id", "line_no"), "lines"
    )
    position_lookup = Lookup(
        positions_by_doc.select("document", "lines.line_id", "lines.line_no"),
        ["document"],
    )
    matched = docs.select(document_key(), "text").join(position_lookup.side, "document")
    matched = matched.withColumn("line", _lines_at(F.col("text"), F.col("line_no")))
    return matched.select(F.inline_outer(F.arrays_zip("line_id", "line"))).distinct()


def _lines_at(text: Column, line_numbers: Column) -> Column:
    # Bind the split text to a lambda argument so it is split once rather than per line number.
    selected = F.transform(
        F.array(F.split(text, "\n")),
        lambda lines: F.transform(line_numbers, lambda n: lines[n]),
    )
    return selected[0]


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash, tile_lines: int
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    Each input pair carries the `size` of a bucket that contains it. Line `b` is shingled once per
    salt value of the lines it is paired with.
    """
    pairs = pairs.groupBy("a", "b").agg(F.max("size").alias("size"))
    pairs = stage(
        pairs.select("a", "b", F.pmod("a", _n_salts(tile_lines)).alias("share"))
    )
    right_lines = stage(
        texts.toDF("b", "right").join(pairs.select("b", "share").distinct(), "b")
    )
    right_lines = right_lines.withColumn("right", minhash.shingles("right"))
    joined = pairs.join(texts.toDF("a", "left"), "a").join(
        right_lines.hint("merge"), ["b", "share"]
    )
    joined = joined.withColumn("left", minhash.shingles("left"))
    scored = stage(minhash.with_similarity(joined, "left", "right"))
    return scored.filter(F.col("similarity") >= minhash.threshold).select("a", "b")


def _get_unresolved_members(
    members: DataFrame, forest: DataFrame, tile_lines: int
) -> DataFrame:
    """Return the non-pivot lines of buckets in which those lines span multiple components.

    `main` is the root of the bucket's largest component, and `n_outside` counts the other lines.
    """
    non_pivots = members.filter("size > 2 AND line_id != pivot").drop("pivot")
    non_pivots = stage(with_root(non_pivots, forest, "line_id", "root"))
    component_sizes = non_pivots.groupBy("bucket", "size", "root").count()
    buckets = component_sizes.groupBy("bucket", "size").agg(
        F.max_by("root", "count").alias("main"),
        (F.sum("count") - F.max("count")).alias("n_outside"),
    )
    return _join_buckets(non_pivots, buckets.filter("n_outside > 0"), tile_lines)


def _generate_candidate_pairs(
    unresolved: DataFrame, texts: DataFrame, minhash: MinHash, tile_lines: int
) -> DataFrame:
    """Return distinct cross-component pairs that share a bucket and pass the bitmap filter."""
    line_buckets = unresolved.groupBy("line_id").agg(
        F.collect_list("bucket").alias("buckets")
    )
    bitmaps = minhash.bitmaps(texts.join(line_buckets, "line_id", "semi")).join(
        line_buckets, "line_id"
    )
    lines = stage(unresolved.join(bitmaps, "line_id"))

    def assign_tiles(df: DataFrame, size_col: str, other_size_col: str) -> DataFrame:
        n_tiles, n_other_tiles = (
            F.ceil(F.col(name) / tile_lines) for name in (size_col, other_size_col)
        )
        assigned = df.withColumn(f"{size_col}_tile", F.pmod("line_id", n_tiles))
        return assigned.withColumn(
            f"{other_size_col}_tile", F.explode(F.sequence(F.lit(0), n_other_tiles - 1))
        )

    outside_main = assign_tiles(
        lines.filter("root != main"), "n_outside", "size"
    ).alias("x")
    all_members = assign_tiles(lines, "size", "n_outside").alias("y")
    return (
        outside_main.join(all_members, ["bucket", "n_outside_tile", "size_tile"])
        .filter(
            F.expr("y.root = y.main OR x.root < y.root") & minhash.may_match("x", "y")
        )
        .filter("x.bucket = array_min(array_intersect(x.buckets, y.buckets))")
        .selectExpr("x.line_id AS a", "y.line_id AS b", "x.size")
    )


def _rebuild_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    text = F.col(PASSTHROUGH_COLUMN)["text"]
    blank_line_numbers = F.transform(
        "lines", lambda line, line_no: F.when(~_has_word(line), line_no)
    )
    line_numbers = F.concat(
        F.coalesce("numbers", F.array()), F.array_compact(blank_line_numbers)
    )
    split_docs = (
        deduplicate_documents(docs)
        .join(
            _collect_by_document(retained_lines, F.col("line_no"), "numbers"),
            "document",
            "left",
        )
        .withColumn("lines", F.split(text, "\n"))
        .withColumn("kept", F.sort_array(line_numbers))
    )
    deduped_text = F.array_join(
        F.transform("kept", lambda line_no: F.col("lines")[line_no]), "\n"
    )
    n_removed = F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0)).cast(
        "bigint"
    )
    return unpack_passthrough(
        split_docs.select(
            F.col(PASSTHROUGH_COLUMN)
            .withField("text", deduped_text)
            .alias(PASSTHROUGH_COLUMN),
            n_removed.alias("n_removed_lines"),
        )
    )
