"""A persistent inverted index for substring search, including in languages without spaces.

Every character unigram and bigram is indexed as a *gram*. A search intersects the posting lists
of a keyword's rarest grams, then verifies the remaining candidate rows against its words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.functions.text import SPACES, any_contains
from gleanery.operators.lookup import Lookup
from gleanery.operators.partitioning import repartition_scan
from gleanery.operators.ranking import last_per_key, top_per_key
from gleanery.operators.search import char_ngrams
from gleanery.sources.sinks import write_table
from gleanery.sources.versions import MAX_LISTED_KEYS, MAX_PARTS, VersionStore
from gleanery.sources.workspace import stage

# Posting lists are split into shards of 2 ** 12 rows, so even a gram that occurs in every row
# produces neither a long list nor a hot key.
SHARD_BITS = 12
# The shard id bits above this offset hold the segment id, so no two segments share a shard.
SEGMENT_SHIFT = 44
# More lists would prune few extra candidates. The final check keeps results exact for any value.
LISTS_PER_KEYWORD = 4

_POSTINGS_SCHEMA = "gram string, _shard bigint, rows array<bigint>"
_GRAMS_SCHEMA = "gram string, n_rows bigint"
_REPLACED_SCHEMA = "_shard bigint, _row bigint"
_ROW_KEY = ["_shard", "_row"]


class TextIndex(VersionStore):
    """A versioned text index stored at a path. Reads use the latest complete version.

    Each build or update is a version that adds a *segment*: the indexed `rows`, their `postings`
    sorted by gram, the document frequencies of `grams`, and tombstones for the rows it has
    `replaced` in earlier segments. Concurrent writers are not supported.
    """

    def build(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Index the text `columns` from scratch and return the row count for each gram."""
        return self._add_segment(df, columns, [])

    def update(
        self, df: DataFrame, columns: Sequence[str], key: str, order_by: Sequence[str]
    ) -> DataFrame:
        """Upsert and return the latest row per non-null `key` if it sorts after the indexed row.

        Stale and duplicate rows are therefore ignored. Indexed text is not read until there are
        `MAX_PARTS` segments, at which point all current rows are compacted into one segment.
        """
        incoming = last_per_key(df.dropna(subset=key), [key], order_by).select(
            df.columns
        )
        if self.version() < 0:
            self.build(incoming, columns)
            return self._rows(self._current()).drop(*_ROW_KEY)
        metadata = self._current()
        current = self._without_replaced(self._rows(metadata), metadata)
        if (current.drop(*_ROW_KEY).dtypes, metadata["columns"]) != (
            df.dtypes,
            list(columns),
        ):
            raise ValueError(
                f"the index at {self.path} has other columns; build it anew"
            )

        existing = current.select(key, F.struct(*order_by).alias("_order"), *_ROW_KEY)
        is_newer = F.isnull("_order") | (F.struct(*order_by) > F.col("_order"))
        changes = stage(
            incoming.join(existing, key, "left").filter(is_newer).drop("_order")
        )
        upserts = changes.select(df.columns)
        tombstones = changes.select(_ROW_KEY).dropna()
        if upserts.isEmpty():
            return upserts
        if len(metadata["segments"]) >= MAX_PARTS:
            unchanged = current.join(tombstones, _ROW_KEY, "anti").select(df.columns)
            self.build(unchanged.unionByName(upserts), columns)
        else:
            write_table(tombstones, f"{self.folder(metadata['version'] + 1)}/replaced")
            self._add_segment(upserts, columns, metadata["segments"])
        return upserts

    def search(self, keywords: DataFrame) -> DataFrame:
        """Return each distinct `keyword` with every indexed row that contains all of its words.

        Words are separated by half-width or full-width spaces, and each must be an exact substring
        of a single column. A keyword with no words matches nothing.
        """
        metadata = self._current()
        frequencies = self._part("grams", _GRAMS_SCHEMA, metadata["segments"])
        postings = self._part("postings", _POSTINGS_SCHEMA, metadata["segments"])
        probes = Lookup(_select_rarest_grams(keywords, frequencies), ["gram"])
        candidates = Lookup(_intersect_postings(probes, postings), _ROW_KEY)
        indexed_rows = _prefilter_by_values(
            self._rows(metadata), candidates.table, "_shard"
        )
        candidate_rows = candidates.side.join(indexed_rows, _ROW_KEY)
        texts = [F.col(name) for name in metadata["columns"]]
        hits = candidate_rows.filter(
            F.forall(_tokenize_keyword(), lambda word: any_contains(texts, word))
        )
        return self._without_replaced(hits, metadata).drop(*_ROW_KEY)

    def _add_segment(
        self, df: DataFrame, columns: Sequence[str], prior_segments: list[int]
    ) -> DataFrame:
        version = self.version() + 1
        folder = self.folder(version)
        with_row_ids = df.withColumn("_row", F.monotonically_increasing_id())
        shard = F.shiftright("_row", SHARD_BITS) + (version << SEGMENT_SHIFT)
        segment_df = write_table(
            with_row_ids.withColumn("_shard", shard), f"{folder}/rows"
        )

        ngrams = [
            char_ngrams(F.col(name), length) for name in columns for length in (1, 2)
        ]
        gram = F.explode(F.array_distinct(F.concat(*ngrams))).alias("gram")
        posting_lists = (
            repartition_scan(segment_df)
            .select(gram, "_shard", "_row")
            .groupBy("gram", "_shard")
        )
        posting_lists = posting_lists.agg(
            F.sort_array(F.collect_list("_row")).alias("rows")
        )
        postings = write_table(
            posting_lists.sortWithinPartitions("gram"), f"{folder}/postings"
        )
        frequencies = postings.groupBy("gram").agg(
            F.sum(F.size("rows")).alias("n_rows")
        )
        grams = write_table(frequencies.sortWithinPartitions("gram"), f"{folder}/grams")
        schema = segment_df.schema.jsonValue()
        self._mark(
            version,
            columns=list(columns),
            schema=schema,
            segments=[*prior_segments, version],
        )
        return grams

    def _current(self) -> dict:
        if (version := self.version()) < 0:
            raise FileNotFoundError(f"no index has been built at {self.path}")
        return {"segments": [version], **self._details(version)}

    def _part(
        self, name: str, schema: StructType | str, segments: list[int]
    ) -> DataFrame:
        folders = [f"{self.folder(segment)}/{name}" for segment in segments]
        return self.spark.read.schema(schema).parquet(*folders)

    def _rows(self, metadata: dict) -> DataFrame:
        return self._part(
            "rows", StructType.fromJson(metadata["schema"]), metadata["segments"]
        )

    def _without_replaced(self, df: DataFrame, metadata: dict) -> DataFrame:
        if updates := metadata["segments"][1:]:
            return df.join(
                self._part("replaced", _REPLACED_SCHEMA, updates), _ROW_KEY, "anti"
            )
        return df


def _tokenize_keyword() -> Column:
    return F.array_remove(F.split("keyword", f"[{SPACES}]"), "")


def _select_rarest_grams(keywords: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return the least frequent grams to look up for each keyword, and their count `n_lists`."""

    def extract_grams(word: Column) -> Column:
        return F.when(F.length(word) == 1, F.array(word)).otherwise(
            char_ngrams(word, 2)
        )

    grams = F.array_distinct(F.flatten(F.transform(_tokenize_keyword(), extract_grams)))
    queries = keywords.select("keyword").distinct().withColumn("grams", grams)
    n_lists = F.least(F.size("grams"), F.lit(LISTS_PER_KEYWORD)).alias("n_lists")
    query_grams = stage(
        queries.select("keyword", n_lists, F.explode("grams").alias("gram"))
    )
    counts = _prefilter_by_values(frequencies, query_grams, "gram").join(
        query_grams.select("gram").distinct(), "gram"
    )
    counts = counts.groupBy("gram").agg(F.sum("n_rows").alias("n_rows"))
    with_counts = Lookup(counts, ["gram"]).join(query_grams, ["keyword"])
    rarest = top_per_key(
        with_counts, ["keyword"], ["n_rows", "gram"], LISTS_PER_KEYWORD
    )
    return rarest.select("keyword", "n_lists", "gram")


def _intersect_postings(probes: Lookup, postings: DataFrame) -> DataFrame:
    """Return, for each keyword, the row keys that appear in all of its posting lists."""
    matched = probes.join(
        _prefilter_by_values(postings, probes.table, "gram"), ["_shard"], "inner"
    )
    grouped = matched.groupBy("keyword", "n_lists", "_shard").agg(
        F.collect_list("rows").alias("lists")
    )
    intersection = F.reduce("lists", F.col("lists")[0], F.array_intersect)
    complete = grouped.filter(F.size("lists") == F.col("n_lists"))
    return complete.select("keyword", "_shard", F.explode(intersection).alias("_row"))


def _prefilter_by_values(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Filter `df` to the `column` values in `values_df`, or return it as is if there are too many.

    The data is stored sorted, so the pushed-down filter lets the scan skip non-matching rows.
    """
    values = [
        row[0] for row in values_df.select(column).distinct().take(MAX_LISTED_KEYS + 1)
    ]
    return (
        df.filter(F.col(column).isin(values)) if len(values) <= MAX_LISTED_KEYS else df
    )
