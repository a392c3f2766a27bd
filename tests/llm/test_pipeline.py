"""End-to-end tests that run each corpus pipeline stage on the previous stage's output."""

import numpy as np

import corpus_pipeline
from counterweight.sources.scratch import stage
from tests.llm.corpus import documents, text, with_edge_case_rows
from tests.llm.test_tokens import WORDS, library_encoder

# Fake credential for testing.
SECRET_LINE = 'token = "7d1e0b94c3a2f6e85b7c4d90a1f3e2b6c8d5a047"'


def test_each_stage_drops_or_modifies_only_targeted_documents(spark, tmp_path):
    benchmark_df = documents(spark, [(1, text(9, 30))]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    low_quality = text(1).upper()
    near_duplicate = f"{text(0)} tail"
    contaminated = f"{text(3)} {text(9, 30)}"
    texts = [
        text(0),
        low_quality,
        near_duplicate,
        contaminated,
        f"{text(4)} {SECRET_LINE}",
        text(5, 5000),
    ]
    docs = documents(spark, with_edge_case_rows(texts))
    columns, doc_ids_by_stage = docs.columns, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 0, 0, 2, 3, 4, 5],
        [None, 0, 3, 4, 5],
        [None, 0, 4, 5],
        [None, 0, 4, 5],
    ]
    redacted = f'{text(4)} token = "[SECRET]"'
    assert tuple(docs.filter("doc_id = 4").select("text", "n_chars").first()) == (
        redacted,
        len(redacted),
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in pieces} == {None, 0, 4, 5}
    assert max(row.offset + row.length for row in pieces) == 2048
    ids = next(
        np.frombuffer(row.ids, "<u2").tolist() for row in pieces if row.doc_id == 4
    )
    assert ids == [*library_encoder(WORDS)(redacted), 0]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, []).withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
