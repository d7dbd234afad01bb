"""Table-level jobs that run the corpus operators with their production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.chat_format import format_conversations, compute_transcript_digests
from gleanery.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from gleanery.llm.divergence import audit_sources
from gleanery.llm.language_id import fit_language_model, identify_languages
from gleanery.llm.licences import scan_licences
from gleanery.llm.line_dedup import dedup_lines
from gleanery.llm.mixing import mix_documents
from gleanery.llm.neighbours import VectorIndex
from gleanery.llm.packing import assemble_sequences, pack_pieces
from gleanery.llm.quality_model import fit_quality_model, score_quality
from gleanery.llm.quality_rules import apply_quality_rules
from gleanery.llm.sampling import is_held_out
from gleanery.llm.simhash import simhash_components
from gleanery.llm.tokenizing import tokenize_into_pieces
from gleanery.llm.toxicity import fit_toxicity, score_toxicity
from gleanery.operators.partitioning import repartition_scan
from gleanery.sources.tables import resolve_table_path

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read all columns of the Parquet table `table_name` in the `source` directory."""
    return spark.read.parquet(resolve_table_path(source, table_name))


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read `documents`, partitioned across all cores even if it is a single small file."""
    return repartition_scan(read_corpus_table(spark, source, "documents"))


def host_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics per document and apply document-level and host-level rules."""
    quality_df = apply_quality_rules(read_documents(spark, source), keep=["doc_id"])
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host_failure_rate", "host_blocked"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def weak_label_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score document quality with a classifier trained on heuristic weak labels."""
    docs = read_documents(spark, source)
    return score_quality(docs, fit_quality_model(docs), keep=["doc_id"])


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout set's labels."""
    docs = _with_holdout_flag(read_documents(spark, source))
    labels = read_corpus_table(spark, source, "labels").filter(~is_held_out("doc_id"))
    return score_toxicity(docs, fit_toxicity(docs, labels), keep=["doc_id", "held_out"])


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each document's language with a model trained without the holdout set."""
    docs = _with_holdout_flag(read_documents(spark, source))
    model = fit_language_model(docs.filter(~is_held_out("doc_id")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def nearest_vectors(
    spark: SparkSession, source: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours of each vector whose id is a multiple of `query_every`."""
    vectors = read_corpus_table(spark, source, "embeddings")
    return VectorIndex(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_documents(spark, source).select("doc_id", "text"))


def chat_transcripts(
    spark: SparkSession, source: str, turns_per_part: int = 1000
) -> DataFrame:
    """Render all conversations as training text with a loss mask."""
    return format_conversations(
        read_corpus_table(spark, source, "conversations"), turns_per_part
    )


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format whole conversations and compute digests of the resulting transcripts."""
    return compute_transcript_digests(format_conversations(turns))


def repaired_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Apply minimum-cost repairs so that roles alternate and no turn is blank or duplicated."""
    return extract_repaired_turns(
        repair_conversations(read_corpus_table(spark, source, "conversations"))
    )


def audit_repairs(turns: DataFrame, expected_ids: DataFrame | None = None) -> DataFrame:
    """Repair conversations and report each one's defects and edits, including `expected_ids`."""
    return build_repair_report(repair_conversations(turns), expected_ids)


def source_divergence(spark: SparkSession, source: str) -> DataFrame:
    """Rank each source's divergence from same-language sources and its over-represented terms."""
    return audit_sources(read_documents(spark, source))


def licence_findings(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licences it names or quotes and report the match positions."""
    return scan_licences(read_documents(spark, source), keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        F.array_size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return simhash_components(read_documents(spark, source))


def balanced_mix(
    spark: SparkSession, source: str, token_fraction: float = 0.5
) -> DataFrame:
    """Flag a sample of documents that is balanced across sources, languages and topics."""
    docs = read_documents(spark, source)
    return mix_documents(
        docs, token_fraction=token_fraction, keep=["doc_id", "source", "lang"]
    )


def packing_manifest(
    spark: SparkSession, source: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and position in the training sequences."""
    return build_packing_manifest(read_documents(spark, source), tokenizer_path)


def training_sequences(
    spark: SparkSession, source: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents and return the padded token ids of each training sequence."""
    pieces = _tokenize_documents(read_documents(spark, source), tokenizer_path)
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack `docs`, first replacing each piece's token ids with a CRC-32 to avoid shuffling them."""
    pieces = _tokenize_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def _tokenize_documents(docs: DataFrame, tokenizer_path: str | None) -> DataFrame:
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_pieces(docs, path, END_ID, SEQUENCE_TOKENS)


def _with_holdout_flag(docs: DataFrame) -> DataFrame:
    return docs.withColumn("held_out", F.coalesce(is_held_out("doc_id"), F.lit(False)))
