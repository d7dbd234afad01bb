"""Corpus sampling that matches target token proportions along several dimensions at once.

Tokens are summed per cell, such as a combination of source, language and topic. Iterative
proportional fitting (raking) adjusts each cell's sampling probability until the expected token
counts match every dimension's targets. Each document is then sampled with its cell's probability.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    stage_and_count,
    uniform,
    unpack_passthrough,
)
from gleanery.llm.topics import ClusteringSettings, fit_topics, stratum_of, text_profile
from gleanery.llm.words import Words, as_struct, dense_codes, map_texts
from gleanery.operators.lookup import Lookup
from gleanery.sources.workspace import stage


@dataclass(frozen=True)
class MixTarget:
    """The target distribution over one dimension's values.

    Targets are proportional to `weights`, and unlisted values get zero weight. Without weights,
    they are proportional to each value's token count raised to `exponent`: 1 keeps the natural
    distribution and 0 makes it uniform.
    """

    weights: Mapping[str, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if self.weights is not None and not (
            self.weights and min(self.weights.values()) >= 0
        ):
            raise ValueError(
                "weights must list at least one value, and none may be negative"
            )

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalised weight of `value`, given its token count in the corpus."""
        if self.weights is None:
            raw_weight = F.pow(tokens, self.exponent)
        else:
            keys = map(str, self.weights)
            weights = map(float, self.weights.values())
            weight_map = F.map_from_arrays(F.lit(list(keys)), F.lit(list(weights)))
            raw_weight = F.coalesce(F.try_element_at(weight_map, value), F.lit(0.0))
        return F.when(tokens > 0, raw_weight).otherwise(0.0)


@dataclass(frozen=True)
class RakingSettings:
    """Stopping criteria for raking, and the cell limit for running it in memory on the driver."""

    tolerance: float = 1e-6
    max_sweeps: int = 200
    max_local_cells: int = 200_000

    def give_up(self) -> None:
        """Warn that raking did not converge within `max_sweeps`. The last probabilities are used."""
        message = (
            f"raking has not converged in {self.max_sweeps} sweeps; see margin_report"
        )
        warnings.warn(message, stacklevel=2)


BALANCED_TARGETS = {
    "source": MixTarget(exponent=0.5),
    "lang": MixTarget(exponent=0.7),
    "topic": MixTarget(exponent=0.5),
}


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, MixTarget] = BALANCED_TARGETS,
    token_fraction: float = 0.5,
    n_topics: int | None = 8,
    seed: int = 0,
    raking: RakingSettings = RakingSettings(),
    keep: Sequence[str] | None = None,
    clustering: ClusteringSettings = ClusteringSettings(),
) -> DataFrame:
    """Sample about `token_fraction` of all tokens, in the per-column proportions set by `targets`.

    Returns one row per input row: the `keep` columns (all by default), `topic`, `n_tokens`,
    `probability`, and a `kept` flag marking sampled rows. Tokens are words. Texts are clustered by
    vocabulary into `n_topics` topics, ignoring what is common to the texts of one `lang`. With
    `n_topics=None`, a `topic` target refers to the input column. Sampling is without replacement,
    so a value with too few tokens for its target contributes only what is available. If targets
    conflict, the first dimension takes precedence.

    Null values are treated as empty strings. A null or empty text has no tokens, is assigned to
    topic 0 and is sampled like the rest of its cell. Ties between topics go to the first. Sampling
    hashes `doc_id` and `text`, so duplicate rows get the same outcome and reruns are deterministic.
    Output columns overwrite input columns of the same name. Empty input produces empty output.
    """
    if not targets or not 0 <= token_fraction <= 1:
        raise ValueError("give at least one target and a token_fraction from 0 to 1")
    derived_cols = ["topic"] if n_topics else []
    input_cols = [name for name in targets if name not in derived_cols]
    profile = (
        text_profile(docs)
        if n_topics
        else map_texts(_count_tokens, "n_tokens bigint", "text")
    )
    profiled = docs.select(
        pack_passthrough(docs, keep),
        *[
            F.col(name).cast("string").alias(f"given_{i}")
            for i, name in enumerate(input_cols)
        ],
        stratum_of(F.col("lang") if "lang" in docs.columns else F.lit("")),
        profile.alias("profile"),
        uniform(seed, "doc_id", "text").alias("draw"),
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    df = stage(profiled.select("*", "profile.*", row_no).drop("profile"))
    if n_topics:
        topic = fit_topics(df, n_topics, seed, clustering).topic("sketch", "stratum")
        df = df.withColumn("topic", topic).drop("sketch")
    dimension_exprs = {"topic": F.col("topic").cast("string")}
    dimension_exprs |= {name: F.col(f"given_{i}") for i, name in enumerate(input_cols)}
    axes = {f"axis_{i}": target for i, target in enumerate(targets.values())}
    cell_keys = {
        axis: F.coalesce(dimension_exprs[name], F.lit(""))
        for name, axis in zip(targets, axes)
    }
    df = df.withColumns(cell_keys)

    cells = df.groupBy(*axes).agg(F.sum("n_tokens").alias("tokens"))
    probabilities = rake(cells, axes, token_fraction, raking).select(
        *axes, "probability"
    )
    joined = Lookup(probabilities, list(axes)).join(df, ["row_no"])
    is_sampled = (F.col("draw") < F.col("probability")).alias("kept")
    return unpack_passthrough(
        joined.select(
            PASSTHROUGH_COLUMN, *derived_cols, "n_tokens", "probability", is_sampled
        )
    )


def build_margin_report(
    mixed_docs: DataFrame,
    targets: Mapping[str, MixTarget] = BALANCED_TARGETS,
    token_fraction: float = 0.5,
) -> DataFrame:
    """Compare the output of `mix_documents` with the `targets` and `token_fraction` it was given.

    Returns token counts per `dimension` and `value`: the corpus total (`available`), the target
    (`wanted`), the expectation under the probabilities (`expected`) and the sample total (`drawn`).
    """
    tokens = F.col("n_tokens")

    def compute_marginals(dimension: str, target: MixTarget) -> DataFrame:
        value = F.coalesce(F.col(dimension).cast("string"), F.lit("")).alias("value")
        marginals = mixed_docs.groupBy(F.lit(dimension).alias("dimension"), value).agg(
            F.sum(tokens).alias("available"),
            F.sum(tokens * F.col("probability")).alias("expected"),
            F.sum(tokens * F.col("kept").cast("int")).alias("drawn"),
        )
        marginals = stage(
            marginals.withColumn(
                "wanted", target.weight(F.col("value"), F.col("available"))
            )
        )
        total_tokens, total_weight = marginals.agg(
            F.sum("available"), F.sum("wanted")
        ).first()
        scale = token_fraction * total_tokens / total_weight if total_weight else 0.0
        return marginals.withColumn("wanted", F.col("wanted") * scale)

    return reduce(
        DataFrame.unionByName, map(compute_marginals, targets, targets.values())
    )


def rake(
    cells: DataFrame,
    targets: Mapping[str, MixTarget],
    token_fraction: float,
    raking: RakingSettings = RakingSettings(),
) -> DataFrame:
    """Fit a sampling `probability` for cells that have `tokens` and a non-null string per target."""
    cells, n_cells = stage_and_count(cells.select(*targets, "tokens"))
    with_targets = cells.withColumn("probability", F.lit(float(token_fraction)))
    for axis, target in targets.items():
        marginals = cells.groupBy(axis).agg(F.sum("tokens").alias("tokens"))
        marginals = stage(
            marginals.withColumn("weight", target.weight(F.col(axis), F.col("tokens")))
        )
        total_tokens, total_weight = marginals.agg(
            F.sum("tokens"), F.sum("weight")
        ).first()
        target_tokens = F.col("weight") * (
            token_fraction * total_tokens / total_weight if total_weight else 0.0
        )
        with_targets = with_targets.join(
            marginals.select(axis, target_tokens.alias(f"goal_{axis}")), axis
        )
    rake_fn = _rake_in_memory if n_cells <= raking.max_local_cells else _rake_on_cluster
    return rake_fn(with_targets, list(reversed(targets)), raking).select(
        *targets, "tokens", "probability"
    )


def _rake_in_memory(
    cells: DataFrame, axes: Sequence[str], raking: RakingSettings
) -> DataFrame:
    table = cells.toArrow().sort_by([(axis, "ascending") for axis in axes])
    tokens = table["tokens"].to_numpy()
    probability = table["probability"].to_numpy()
    codes_by_axis = {axis: dense_codes(table[axis].combine_chunks()) for axis in axes}
    for _ in range(raking.max_sweeps):
        prev_probability = probability
        for axis, codes in codes_by_axis.items():
            expected = np.bincount(codes, probability * tokens)[codes]
            target_tokens = table[f"goal_{axis}"].to_numpy()
            factor = np.divide(
                target_tokens,
                expected,
                out=np.zeros(len(target_tokens)),
                where=expected > 0,
            )
            probability = np.minimum(probability * factor, 1.0)
        if np.abs(probability - prev_probability).max(initial=0) <= raking.tolerance:
            break
    else:
        raking.give_up()
    table = table.drop_columns("probability").append_column(
        "probability", pa.array(probability)
    )
    return cells.sparkSession.createDataFrame(table)


def _rake_on_cluster(
    cells: DataFrame, axes: Sequence[str], raking: RakingSettings
) -> DataFrame:
    probability = F.col("probability")
    cells = stage(cells)
    for _ in range(raking.max_sweeps):
        cells = cells.withColumn("before", probability)
        for axis in axes:
            marginals = cells.groupBy(axis).agg(
                F.sum(probability * F.col("tokens")).alias("expected")
            )
            factor = F.coalesce(F.try_divide(f"goal_{axis}", "expected"), F.lit(0.0))
            scaled = Lookup(marginals, [axis]).join(cells, axes)
            scaled = scaled.withColumn(
                "probability", F.least(probability * factor, F.lit(1.0))
            )
            has_changed = F.abs(probability - F.col("before")) > raking.tolerance
            cells, n_changed = stage_and_count(scaled.drop("expected"), has_changed)
        if not n_changed:
            break
    else:
        raking.give_up()
    return cells


def _count_tokens(texts: pa.Array) -> pa.StructArray:
    return as_struct({"n_tokens": Words(texts).counts})
