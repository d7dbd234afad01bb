"""Integration tests for the corpus pipeline stages."""

import pytest

import corpus_pipeline
from gleanery.sources.workspace import stage
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    generator = TextGenerator(10)
    footer = generator.text(12)
    essay = generator.text(400)
    rows = [
        (i, f"{generator.text(80)}\n{footer}", "en", "hot" if i % 4 else "b")
        for i in range(200)
    ]
    # The second essay shares no line with the first, but has the same words.
    rows += [
        (300, essay),
        (301, essay.upper().replace(". ", ".\n")),
        (302, "buy now " * 40),
    ]
    docs = input_docs = with_conflicting_columns(
        make_documents(spark, [*rows, *make_edge_case_rows()])
    )
    outputs = {}
    for name, apply in corpus_pipeline.STAGES:
        docs = stage(apply(spark, docs, "unused"))
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        outputs[name] = docs.collect()
    ids = {
        name: {row.doc_id for row in output_rows}
        for name, output_rows in outputs.items()
    }

    assert (
        ids["quality_rules"]
        == ids["line_dedup"]
        == {*range(200), 300, 301, 904, 905, None}
    )
    assert [row.doc_id for row in outputs["line_dedup"] if footer in row.text] == [0]
    assert ids["line_dedup"] - ids["simhash_near_dedup"] == {301}
    assert ids["packing"] == ids["mixing"] < ids["simhash_near_dedup"]
    for row in outputs["mixing"]:
        assert row.n_chars == len(row.text) and set(row[5:]) == {"theirs"}


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name, apply):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    result = apply(spark, docs, "unused")
    rows = result.collect()
    input_rows = {row[:2] for row in make_edge_case_rows()}
    if name == "packing":
        assert {row.doc_id for row in rows} == {doc_id for doc_id, _ in input_rows}
        assert [row.doc_tokens for row in rows if row.doc_id in (900, 901)] == [1, 1]
        return
    texts = {row.doc_id: row.text for row in rows}
    assert result.dtypes == docs.dtypes and all(
        set(row[5:]) == {"theirs"} for row in rows
    )
    if name == "line_dedup":
        assert {row[:2] for row in rows} == input_rows
    else:
        assert {row[:2] for row in rows} < input_rows
    if name == "simhash_near_dedup":
        assert (
            900 in texts
            and texts.keys().isdisjoint({901, 902})
            and len(set(rows)) == len(rows)
        )


def test_empty_corpus_returns_empty_manifest(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    manifest = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in manifest.columns and manifest.collect() == []
