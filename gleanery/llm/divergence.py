"""Measure vocabulary divergence between sources of the same language.

Distances are chi-squared sums in integer arithmetic, so they do not depend on partitioning.
Sources are compared in *tiles*: one block of a language's terms for one or two buckets of its
sources (the `team` column). Tile size is bounded regardless of the number of terms and sources,
and the partial sums of the blocks add up to the full distance.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gleanery.llm.count_trees import CountTrees
from gleanery.llm.words import (
    Words,
    chunk_bounds,
    dense_codes,
    normalize_texts,
    sanitize_text,
)
from gleanery.operators.lookup import Lookup
from gleanery.operators.partitioning import get_task_count
from gleanery.operators.ranking import top_per_key
from gleanery.sources.workspace import short_lived_shuffles, stage

SCALE = 10**9
GROUP_COLUMNS = ["lang", "source"]

_CHUNK_BYTES = 4 * 2**20
_MAX_BUFFERED_COUNTS = 500_000
_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys((*GROUP_COLUMNS, "term"), pa.string())
    | dict.fromkeys(("n", "n_docs"), pa.int64())
)
_DISTANCES_SCHEMA = pa.schema(
    dict.fromkeys((*GROUP_COLUMNS, "item"), pa.string()) | {"value": pa.int64()}
)
_TILE_COLUMNS = ["lang", "block", "low_team", "high_team"]


def audit_sources(
    docs_df: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    terms_per_block: int = 2**14,
    sources_per_team: int = 32,
) -> DataFrame:
    """For each `lang` and `source`, rank its overrepresented terms and distances to other sources.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lower-cased. A language's
    vocabulary is the V terms that appear in at least `min_documents` of its rows. In a source (or
    whole language) with N occurrences of those terms, each term has the smoothed frequency
    `p = 1 + floor(SCALE * (count + 1) / (N + V))`. The distance from frequency p to frequency q is
    `floor((p - q) ** 2 / q)`.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`. Where `part` is `pair`, the items
    are the language's other sources and the value is the distance summed over the vocabulary. Where
    it is `term`, the items are the source's `top_terms` most overrepresented terms relative to its
    language. Ranks start at 1 for the largest value, with ties broken by ascending item.

    Null texts, languages and sources are treated as empty. Texts are not truncated, rows are not
    deduplicated, and other columns are ignored. A source with no terms is still compared, and a
    language with an empty vocabulary has distances of 0. Empty input produces empty output.
    """
    sanitized_df = docs_df.select(
        *[sanitize_text(name).alias(name) for name in (*GROUP_COLUMNS, "text")]
    )
    with short_lived_shuffles(docs_df.sparkSession):
        counts = stage(_count_frequent_terms(sanitized_df, min_documents))
    totals_lookup = Lookup(
        _compute_group_totals(counts, terms_per_block, sources_per_team), GROUP_COLUMNS
    )
    terms_df = totals_lookup.join(counts.where(F.isnotnull("term")), ["term"], "inner")

    p = _smoothed_frequency("n", "denominator")
    q = _smoothed_frequency("lang_n", "lang_denominator")
    frequencies_df = terms_df.select(
        *GROUP_COLUMNS, F.col("term").alias("item"), p.alias("p"), q.alias("q")
    )
    overrepresented_df = frequencies_df.where("p > q").withColumn(
        "value", F.expr("(p - q) * (p - q) div q")
    )
    sort_keys = [F.desc("value"), "item"]
    rank = F.row_number().over(Window.partitionBy(*GROUP_COLUMNS).orderBy(*sort_keys))
    rankings = {
        "pair": _compute_source_distances(terms_df, totals_lookup.table).withColumn(
            "rank", rank
        ),
        "term": top_per_key(
            overrepresented_df, GROUP_COLUMNS, sort_keys, top_terms, "rank"
        ),
    }
    pair_ranks_df, term_ranks_df = (
        ranked_df.select(
            *GROUP_COLUMNS, F.lit(part).alias("part"), "item", "value", "rank"
        )
        for part, ranked_df in rankings.items()
    )
    return pair_ranks_df.unionByName(term_ranks_df)


def _count_frequent_terms(docs_df: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary term per group (`n`) and per language (`lang_n`).

    `is_first` flags one row per language and term. Every group also has a row with a null term.
    """
    partial_counts_df = docs_df.mapInArrow(
        _compute_partial_counts, from_arrow_schema(_COUNTS_SCHEMA)
    )
    # Counts are pre-aggregated in each task, so even the most frequent term shuffles few rows, and
    # one shuffle serves both the per-group and the per-language aggregation.
    counts = partial_counts_df.repartition("lang", "term").groupBy(
        *GROUP_COLUMNS, "term"
    )
    counts = counts.agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    term_window = Window.partitionBy("lang", "term")
    lang_columns = {
        "lang_n": F.sum("n").over(term_window),
        "n_docs": F.sum("n_docs").over(term_window),
        "is_first": F.col("source") == F.first("source").over(term_window),
    }
    is_frequent_or_null = (F.col("n_docs") >= min_documents) | F.isnull("term")
    return counts.withColumns(lang_columns).where(is_frequent_or_null).drop("n_docs")


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(
            [*GROUP_COLUMNS, "term"], use_threads=False
        )
        sums = grouped.aggregate([("n", "sum"), ("n_docs", "sum")])
        return sums.rename_columns(_COUNTS_SCHEMA.names).to_batches(2**16)

    buffer = []
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], _CHUNK_BYTES):
            buffer.append(_count_terms(batch[start:end]))
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer)
                buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _count_terms(docs: pa.RecordBatch) -> pa.Table:
    group_ids = dense_codes(
        dense_codes(docs["lang"]) * len(docs) + dense_codes(docs["source"])
    )
    groups = docs.select(GROUP_COLUMNS).take(np.unique(group_ids, return_index=True)[1])
    terms = Words(normalize_texts(docs["text"], digits=False))
    rows, codes, frequencies = terms.frequencies()
    keys, inverse = np.unique(
        codes * len(groups) + group_ids[rows], return_inverse=True
    )
    codes, term_group_ids = np.divmod(keys, len(groups))
    sums = [np.bincount(inverse, frequencies).astype(np.int64), np.bincount(inverse)]
    term_counts = [
        *groups.take(term_group_ids).columns,
        terms.distinct.take(codes),
        *sums,
    ]
    placeholders = [
        *groups.columns,
        pa.nulls(len(groups)),
        *np.zeros((2, len(groups)), np.int64),
    ]
    tables = (
        pa.table(columns, _COUNTS_SCHEMA.names).cast(_COUNTS_SCHEMA)
        for columns in (term_counts, placeholders)
    )
    return pa.concat_tables(tables)


def _compute_group_totals(
    counts: DataFrame, terms_per_block: int, sources_per_team: int
) -> DataFrame:
    """Compute each group's frequency denominators and the tile layout of its language."""
    first_term_count = F.count_if(F.col("is_first") & F.isnotnull("term"))
    totals_df = counts.groupBy(*GROUP_COLUMNS).agg(
        F.sum("n").alias("n"), first_term_count.alias("firsts")
    )
    lang_window = Window.partitionBy("lang")
    vocab_size = F.sum("firsts").over(lang_window)
    source_index = F.row_number().over(lang_window.orderBy("source")) - 1
    return totals_df.select(
        *GROUP_COLUMNS,
        vocab_size.alias("vocabulary"),
        (F.col("n") + vocab_size).alias("denominator"),
        (F.sum("n").over(lang_window) + vocab_size).alias("lang_denominator"),
        F.greatest(F.ceil(vocab_size / terms_per_block), F.lit(1)).alias("n_blocks"),
        F.floor(source_index / sources_per_team).alias("team"),
        F.ceil(F.count("*").over(lang_window) / sources_per_team).alias("n_teams"),
    )


def _smoothed_frequency(count_col: str, denominator_col: str) -> Column:
    """Compute a term's smoothed frequency. The product overflows 64 bits at a few terabytes of text."""
    return F.expr(
        f"1 + (CAST({count_col} + 1 AS DECIMAL(19, 0)) * {SCALE}) div {denominator_col}"
    )


def _compute_source_distances(terms_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Compute the distance (`value`) from each source to every other source (`item`) of its language."""

    def group_by_tile(df: DataFrame, *columns: str):
        other_bucket = F.explode(F.sequence(F.lit(0), F.col("n_teams") - 1))
        bucket_pair = {
            "low_team": F.least("team", "opponent"),
            "high_team": F.greatest("team", "opponent"),
        }
        tiled_df = (
            df.withColumn("opponent", other_bucket)
            .withColumns(bucket_pair)
            .select(*_TILE_COLUMNS, *columns)
        )
        return tiled_df.repartition(
            get_task_count(df.sparkSession), *_TILE_COLUMNS
        ).groupBy(*_TILE_COLUMNS)

    term_block = F.pmod(F.xxhash64("term"), "n_blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    counts = group_by_tile(
        terms_df.withColumn("block", term_block), "source", "term", "n"
    )
    members = groups_df.withColumn("block", all_blocks)
    members = group_by_tile(members, "source", "team", "denominator", "vocabulary")
    partial_sums_df = counts.cogroup(members).applyInArrow(
        _compute_tile_distances, from_arrow_schema(_DISTANCES_SCHEMA)
    )
    return partial_sums_df.groupBy(*GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_distances(counts: pa.Table, members: pa.Table) -> pa.Table:
    trees = CountTrees(_build_count_matrix(counts, members["source"].combine_chunks()))
    distances = []
    for (left_index, left), (right_index, right) in combinations(
        enumerate(members.to_pylist()), 2
    ):
        if {left["team"], right["team"]} == {left["low_team"], left["high_team"]}:
            left_counts, right_counts, n_terms = trees.meetings(left_index, right_index)
            # Terms absent from both sources all contribute the same distance. Block 0 counts the
            # whole vocabulary as absent, and every block subtracts the terms it found in either.
            n_terms = np.append(
                n_terms, left["vocabulary"] * (left["block"] == 0) - n_terms.sum()
            )
            p = _smoothed_frequencies(np.append(left_counts, 0), left["denominator"])
            q = _smoothed_frequencies(np.append(right_counts, 0), right["denominator"])
            lang, squared_diffs = left["lang"], (p - q) ** 2
            distances.append(
                (lang, left["source"], right["source"], n_terms @ (squared_diffs // q))
            )
            distances.append(
                (lang, right["source"], left["source"], n_terms @ (squared_diffs // p))
            )
    return pa.Table.from_struct_array(pa.array(distances, pa.struct(_DISTANCES_SCHEMA)))


def _build_count_matrix(counts: pa.Table, sources: pa.Array) -> np.ndarray:
    """Build a source-by-term count matrix. Term IDs ascend by frequency to cluster similar counts."""
    codes = dense_codes(counts["term"].combine_chunks())
    term_counts = counts["n"].to_numpy()
    term_ids = np.bincount(codes, term_counts).argsort(kind="stable").argsort()
    matrix = np.zeros((len(sources), len(term_ids)), np.int64)
    matrix[pc.index_in(counts["source"], sources).to_numpy(), term_ids[codes]] = (
        term_counts
    )
    return matrix


def _smoothed_frequencies(counts: np.ndarray, denominator: int) -> np.ndarray:
    return (1 + (counts.astype(object) + 1) * SCALE // max(denominator, 1)).astype(
        np.int64
    )
