"""Tests for raking (iterative proportional fitting) to target token shares."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.llm import queries
from gleanery.llm.mixing import (
    RakingSettings,
    MixTarget,
    build_margin_report,
    mix_documents,
    rake,
)
from gleanery.llm.topics import ClusteringSettings
from gleanery.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

CELL_SCHEMA = "x string, y string, tokens bigint"


def compute_token_shares(pdf, dimension, weight):
    tokens = (pdf.n_tokens * weight).groupby(pdf[dimension]).sum()
    return tokens / tokens.sum()


def test_expected_tokens_match_all_three_margins(spark, data):
    pdf = queries.balanced_mix(spark, data).toPandas()
    assert (pdf.n_tokens * pdf.probability).sum() == pytest.approx(
        pdf.n_tokens.sum() / 2
    )
    for dimension, exponent in (("source", 0.5), ("lang", 0.7), ("topic", 0.5)):
        target_weights = compute_token_shares(pdf, dimension, 1) ** exponent
        actual_shares = compute_token_shares(pdf, dimension, pdf.probability)
        assert actual_shares.values == pytest.approx(
            target_weights.values / target_weights.sum(), rel=1e-4
        )


def test_sample_matches_explicit_weights_despite_source_skew(spark, as_if_large):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 7) + 1) AS text",
        "element_at(array('hot', 'hot', 'hot', 'a', 'b', 'unlisted'), int(id % 6) + 1) AS source",
        "if(id % 6 = 0 OR id % 5 = 0, 'news', 'code') AS topic",
    )
    weights = {"hot": 2, "a": 1, "b": 1, "absent": 9}
    targets = {"source": MixTarget(weights), "topic": MixTarget(exponent=0)}
    pdf = mix_documents(docs, targets, 0.3, n_topics=None).toPandas()
    expected_shares = {"hot": 0.5, "a": 0.25, "b": 0.25, "unlisted": 0}
    assert dict(compute_token_shares(pdf, "source", pdf.kept)) == pytest.approx(
        expected_shares, abs=0.015
    )
    assert compute_token_shares(pdf, "topic", pdf.kept).values == pytest.approx(
        [0.5, 0.5], abs=0.015
    )


def test_raking_preserves_odds_ratio_and_matches_in_distributed_mode(spark):
    sizes = zip(product("ab", "cd"), (900, 300, 200, 100))
    cells = create_local_table(
        spark, [(*cell, size) for cell, size in sizes], CELL_SCHEMA
    )
    uniform_targets = dict.fromkeys("xy", MixTarget(exponent=0))
    raked = rake(cells, uniform_targets, 0.1).orderBy("x", "y")
    tokens = np.reshape(
        [row.tokens * row.probability for row in raked.collect()], (2, 2)
    )
    assert [*tokens.sum(axis=0), *tokens.sum(axis=1)] == pytest.approx(
        [75] * 4, rel=1e-5
    )
    assert tokens[0, 0] * tokens[1, 1] / (tokens[0, 1] * tokens[1, 0]) == pytest.approx(
        1.5
    )
    assert_same_rows(
        rake(cells, uniform_targets, 0.1, RakingSettings(max_local_cells=0)),
        raked.collect(),
    )


def test_probabilities_match_per_document_raking(spark, data):
    pdf = queries.balanced_mix(spark, data).toPandas().assign(plain=0.5)
    for dimension, exponent in (("topic", 0.5), ("lang", 0.7), ("source", 0.5)) * 50:
        target_weights = compute_token_shares(pdf, dimension, 1) ** exponent
        target_tokens = (
            pdf[dimension].map(target_weights / target_weights.sum())
            * pdf.n_tokens.sum()
            / 2
        )
        expected_tokens = (
            (pdf.n_tokens * pdf.plain).groupby(pdf[dimension]).transform("sum")
        )
        pdf["plain"] = (pdf.plain * target_tokens / expected_tokens).clip(upper=1)
    assert pdf.probability.values == pytest.approx(pdf.plain.values, abs=1e-4)


def test_rare_value_probability_is_capped_at_one(spark):
    cells = create_local_table(
        spark, [("big", "", 990), ("small", "", 10)], CELL_SCHEMA
    )
    raked = rake(cells, {"x": MixTarget(exponent=0)}, 0.5)
    assert_same_rows(raked["x", "probability"], [("big", 250 / 990), ("small", 1.0)])


def test_reports_missed_targets_and_warns_on_non_convergence(spark):
    docs = make_documents(
        spark, [(i, "word", "en", "big" if i else "small") for i in range(100)]
    )
    uniform_targets = {"source": MixTarget(exponent=0)}
    report = build_margin_report(mix_documents(docs, uniform_targets), uniform_targets)[
        "value", "wanted", "expected"
    ]
    assert_same_rows(report, [("big", 25.0, 25.0), ("small", 25.0, 1.0)])

    cells = create_local_table(
        spark, [("a", "c", 900), ("a", "d", 300), ("b", "c", 200)], CELL_SCHEMA
    )
    with pytest.warns(UserWarning, match="not converged in 2 sweeps"):
        rake(
            cells,
            dict.fromkeys("xy", MixTarget(exponent=0)),
            0.1,
            RakingSettings(max_sweeps=2),
        )


def test_recovers_and_balances_synthetic_topics_across_languages(spark):
    topic_generators = [TextGenerator(seed, size=300) for seed in range(4)]
    lang_seeds = {"de": 5, "en": 6}
    lang_generators = {
        lang: TextGenerator(seed, size=300) for lang, seed in lang_seeds.items()
    }
    true_topics = [0] * 400 + [1] * 200 + [2] * 100 + [3] * 100
    rows = []
    for doc_id, topic in enumerate(true_topics):
        lang = "en" if doc_id % 3 else "de"
        rows.append(
            (
                doc_id,
                f"{lang_generators[lang].text(120)} {topic_generators[topic].text(80)}",
                lang,
            )
        )
    uniform_targets = {"topic": MixTarget(exponent=0)}
    clustering = ClusteringSettings(max_seed_rows=200)
    mixed = mix_documents(
        make_documents(spark, rows),
        uniform_targets,
        0.25,
        n_topics=4,
        clustering=clustering,
    )
    pdf = mixed.orderBy("doc_id").toPandas().assign(planted=true_topics)
    assert len(set(zip(pdf.topic, true_topics))) == pdf.topic.nunique() == 4
    assert compute_token_shares(
        pdf, "planted", pdf.probability
    ).values == pytest.approx([0.25] * 4)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    mixed = mix_documents(docs).withColumn("text", F.hash("text"))
    rows = mixed.collect()
    assert len(rows) == len(make_edge_case_rows()) and len(set(rows)) == len(
        set(make_edge_case_rows())
    )
    assert all(0 <= row.probability <= 1 and row.draw == "theirs" for row in rows)
    assert_same_rows(
        mix_documents(docs.repartition(5)).withColumn("text", F.hash("text")), rows
    )
    assert mix_documents(make_documents(spark, [])).collect() == []
