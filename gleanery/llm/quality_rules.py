"""Rule-based quality filtering of documents and their source hosts.

A host whose pages mostly fail the rules is rarely worth keeping, even if some pages pass. However,
the raw failure rate is unreliable for a host with only a few pages, so each rate is smoothed
towards the mean host rate using a beta prior estimated from all hosts (empirical Bayes).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.rows import PASSTHROUGH_COLUMN, pack_passthrough, unpack_passthrough
from gleanery.llm.words import Words, as_struct, dense_codes, map_texts
from gleanery.operators.lookup import Lookup
from gleanery.sources.workspace import stage

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOLS = "[#*$%&|<>]"
# Lower and upper bounds on the prior's effective sample size, in documents per host.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document rules and for a host's smoothed failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition as a boolean expression over `COUNT_COLUMNS`."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        max_dup_lines = self.max_duplicate_line_share * F.col("n_lines")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines") > max_dup_lines,
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate each row on its full `text` and on the failure rate of its `host`.

    Returns one row per input row, with the `keep` columns (all by default) followed by:

    - `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_dup_lines`, the non-blank
      lines that duplicate an earlier line; `n_repeat_words`, the words covered by repeated
      trigrams; and `n_lines`, the non-blank lines;
    - `failed_rules`, and `base_failed`, true if the text is too short or repetitive;
    - the smoothed `host_failure_rate`, and `host_blocked`;
    - `kept`, true if no rule failed and the host is not blocked.

    A null text is treated as empty and fails as too short. A row with a null host is evaluated on
    its text alone and has a null rate. Duplicate rows are all counted and get the same result. A
    value exactly at a threshold passes. Output columns replace input columns of the same name.
    Empty input returns an empty DataFrame.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    counts = map_texts(
        lambda texts: as_struct(compute_text_counts(Words(texts))), schema, "text"
    )
    host = (F.col(host) if isinstance(host, str) else host).alias("host")
    with_counts = docs.select(
        pack_passthrough(docs, keep), host, counts.alias("counts")
    )
    failures = thresholds.failures()
    failed_rules = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in failures.items()])
    )
    evaluated = with_counts.select(PASSTHROUGH_COLUMN, "host", "counts.*").withColumns(
        {
            "failed_rules": failed_rules,
            "base_failed": failures["too_short"] | failures["repetitive"],
            "row_no": F.monotonically_increasing_id(),
        }
    )
    evaluated = stage(evaluated)
    host_verdicts = compute_host_verdicts(evaluated, thresholds).select(
        "host", "host_failure_rate", "host_blocked"
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    joined = Lookup(host_verdicts, ["host"]).join(evaluated, ["row_no"])
    return unpack_passthrough(
        joined.select(
            PASSTHROUGH_COLUMN,
            *COUNT_COLUMNS,
            "failed_rules",
            "base_failed",
            "host_failure_rate",
            is_blocked.alias("host_blocked"),
            ((F.size("failed_rules") == 0) & ~is_blocked).alias("kept"),
        )
    )


def compute_host_verdicts(
    evaluated: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate `failed_rules` by `host` into failure counts, a smoothed rate and a blocked flag."""
    rule_counts = [
        F.count_if(F.array_contains("failed_rules", name)).alias(f"n_{name}")
        for name in thresholds.failures()
    ]
    n_failed = F.count_if(F.size("failed_rules") > 0).alias("n_failed")
    hosts = evaluated.filter(F.isnotnull("host")).groupBy("host")
    hosts = stage(hosts.agg(F.count("*").alias("n_docs"), n_failed, *rule_counts))
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return hosts.withColumns(
        {
            "host_failure_rate": rate,
            "host_blocked": rate > thresholds.max_host_failure_rate,
        }
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally, so a very large host does not dominate the prior. The sampling
    variance in the rates of small hosts is subtracted from the observed variance.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, mean_inverse_size = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    min_strength, strength = PRIOR_STRENGTHS
    mean = mean or 0.0
    if 0 < mean < 1 and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength


def compute_text_counts(words: Words) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` values for each text in a chunk."""
    n_lines, n_distinct_lines = _count_lines(words.texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(pc.count_substring_regex(words.distinct, SYMBOLS)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = np.asarray(pc.not_equal(pc.ascii_ltrim_whitespace(lines), ""))
    rows = pc.list_parent_indices(lines_by_text).to_numpy()[has_word]
    distinct_line_rows = np.unique(
        dense_codes(lines)[has_word] * len(texts) + rows
    ) % len(texts)
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    bigrams = dense_codes(words.keys()[starts] * vocab_size + words.codes[starts + 1])
    trigrams = dense_codes(bigrams * vocab_size + words.codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return words.per_text(words.rows[is_covered])
