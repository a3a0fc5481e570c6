"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from halfstar.llm.mixing import MixtureTargets
from halfstar.runtime.materialize import stage
from tests.llm.made_up_corpus import documents, edge_case_documents, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_edge_case_rows(spark):
    # The corrupted text and the email address are synthetic test data.
    texts = [(n, generate_text(n, 400)) for n in range(90)] + [
        (100, "$$$ " * 99),
        (101, generate_text(0, 400)),
    ]
    texts += [
        (102, generate_text(102) + " Write to ann@example.com today."),
        *edge_case_documents(),
    ]
    sources = ["books", "code", "news", "poems", *["web"] * 76]
    rows = [
        (doc_id, text, None, sources[n] if n < 80 else None, None)
        for n, (doc_id, text) in enumerate(texts)
    ]
    docs, outputs = documents(spark, rows, SCHEMA), {}
    for name, transform in corpus_pipeline.STAGES:
        result = stage(transform(spark, docs, "unused"))
        assert name == "best_fit_packing" or result.dtypes == docs.dtypes
        docs, outputs[name] = result, result.collect()
    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert ids["quality_rules"] == Counter(
        [*range(90), 101, 102, None, 903, 903, 903, 904]
    )
    assert ids["quality_rules"] - ids["simhash_near_dedup"] == Counter([101, 903])
    assert ids["pii"] == ids["simhash_near_dedup"]
    assert all(
        ("[EMAIL]" in row.text) == (row.doc_id == 102) and row.n_chars == len(row.text)
        for row in outputs["pii"]
    )
    assert ids["mix_sources"] == ids["pii"]
    assert (
        Counter(row.doc_id for row in outputs["best_fit_packing"] if row.piece == 0)
        == ids["mix_sources"]
    )


@pytest.mark.parametrize("n_documents", [0, 20])
def test_runs_end_to_end_from_input_directory(spark, tmp_path, n_documents):
    rows = [(n, generate_text(n), "en", "web", 0) for n in range(n_documents)]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(pieces) == n_documents and all(
        len(row.ids) == 4 * row.length for row in pieces
    )


def test_mixing_keeps_all_documents_with_many_small_sources(spark):
    columns = (
        "id AS doc_id",
        "'text' AS text",
        "string(if(id < 20000, id % 20, id)) AS source",
        "2000L AS n_chars",
    )
    mixed = corpus_pipeline.mix(
        spark, spark.range(20_025).selectExpr(*columns), "unused"
    )
    assert sorted(row.doc_id for row in mixed.collect()) == list(range(20_025))


def test_packed_sequences_preserve_target_weights(spark, tmp_path):
    rows = [
        (n, generate_text(n, 150 + n % 200), "en", "web" if n < 1_000 else "books", 0)
        for n in range(1_200)
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = (
        corpus_pipeline.run(
            spark, str(tmp_path), MixtureTargets({"web": 1, "books": 1})
        )
        .orderBy("sequence_id")
        .collect()
    )
    for quarter in range(4):
        quarter_pieces = pieces[
            len(pieces) * quarter // 4 : len(pieces) * (quarter + 1) // 4
        ]
        books_share = sum(
            row.length for row in quarter_pieces if row.source == "books"
        ) / sum(row.length for row in quarter_pieces)
        assert books_share == pytest.approx(0.5, abs=0.08)
