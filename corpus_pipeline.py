"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All stages
except the last preserve their input columns, regardless of column names. No stage truncates long
texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.line_dedup import dedup_lines
from gleanery.llm.mixing import mix_documents
from gleanery.llm.quality_rules import apply_quality_rules
from gleanery.llm.queries import build_packing_manifest, read_documents
from gleanery.llm.rows import pack_passthrough
from gleanery.llm.simhash import drop_near_duplicates
from gleanery.sources.workspace import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts are dropped as too short. A null source is never blocked. Duplicate rows
    get the same result, and a value exactly at a threshold passes.
    """
    flagged_df = apply_quality_rules(
        _select_with_row_struct(docs, "text", "source"), keep=["row"]
    )
    return flagged_df.filter("kept").select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute `n_chars`.

    Null and empty texts are unchanged. Rows with the same id and text are deduplicated. Occurrences
    are ordered by id (nulls last), then by text hash, then by position in the text.
    """
    # Clear the text inside the row struct so that it is not shuffled twice.
    row_without_text = F.col("row").withField("text", F.lit(""))
    deduped_df = dedup_lines(
        _select_with_row_struct(docs, "doc_id", "text").withColumn(
            "row", row_without_text
        )
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, using 3-word shingles and a Hamming distance of at most 3.

    Null, empty and blank texts form one group, as do duplicate rows. Each group keeps the smallest
    id (nulls last), with ties broken by text hash.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to about half the tokens, balancing sources, languages and topics.

    A null source or language is treated as empty. A text with no words is sampled like other texts
    of the same source and language. Duplicate rows are kept or dropped together.
    """
    mixed_df = mix_documents(
        _select_with_row_struct(docs, "doc_id", "text", "source", "lang"), keep=["row"]
    )
    return mixed_df.filter("kept").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences and return the manifest.

    A null or empty text produces only the end token. Every row is packed, including duplicates and
    rows with a null id.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared directory as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's input columns plus a passthrough `row` struct of the full row."""
    return docs.select(*required_cols, pack_passthrough(docs).alias("row"))
