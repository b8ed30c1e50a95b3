"""End-to-end pipeline tests and per-stage edge case tests."""

import pytest

import corpus_pipeline
from tablemill.llm.quality import BASE_POLICY
from tablemill.llm.tables import SCHEMAS
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    SHARED_TEXT,
    replace_words,
    prose,
    with_conflicting_columns,
)

QUESTION = prose("question", 14)
FOOTER = "Follow us for more stories."


@pytest.fixture
def folder(spark, tmp_path):
    from_rows(spark, [(1, QUESTION)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_applies_all_stages_and_resumes_on_rerun(spark, folder, monkeypatch):
    clean = {n: prose(n, 80) for n in range(12)}
    texts = {n: f"{text}\n{FOOTER}" for n, text in clean.items()}
    texts |= {
        20: "too short",
        21: replace_words(clean[3], 40),
        22: f"{prose(22, 30)} {QUESTION} {prose(23, 5)}",
        23: None,
    }
    rows = [(n, text, "en", f"site{n}", len(text or "")) for n, text in texts.items()]
    from_rows(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )

    expected = clean.items()
    assert_rows(
        corpus_pipeline.run(spark, folder, f"{folder}/out").select("doc_id", "decoded"),
        expected,
    )
    stage_outputs = [
        spark.read.parquet(f"{folder}/out/{name}-*")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in stage_outputs] == [14, 14, 13, 12, 12]
    assert all(
        df.dtypes == from_rows(spark, [], SCHEMAS["documents"]).dtypes
        for df in stage_outputs[:-1]
    )
    assert stage_outputs[1].filter("n_chars != length(text)").isEmpty()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, folder, f"{folder}/out").count() == 12


def test_input_or_config_change_invalidates_saved_output(spark, folder, monkeypatch):
    def append_documents(*texts):
        rows = [(n, text, "en", "site", len(text)) for n, text in enumerate(texts)]
        from_rows(spark, rows, SCHEMAS["documents"]).write.parquet(
            f"{folder}/documents.parquet", mode="append"
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    append_documents(prose(1, 30))
    assert corpus_pipeline.run(spark, folder, f"{folder}/out").count() == 1
    append_documents(prose(2, 30), prose(3, 30).upper())
    assert corpus_pipeline.run(spark, folder, f"{folder}/out").count() == 2
    monkeypatch.setattr(corpus_pipeline, "POLICY", BASE_POLICY)
    assert corpus_pipeline.run(spark, folder, f"{folder}/out").count() == 3


RETAINED_DOCS_BY_STAGE = {
    "quality_rules": [
        row for row in EDGE_CASE_DOCS if len((row[1] or "").split(" ")) >= 10
    ],
    "line_dedup": EDGE_CASE_DOCS,
    "near_dedup": set(EDGE_CASE_DOCS) - {(7, SHARED_TEXT), (None, SHARED_TEXT)},
    "decontamination": EDGE_CASE_DOCS,
    "piece_encoding": [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs = with_conflicting_columns(
        from_rows(
            spark,
            [(*row, None, None, None) for row in EDGE_CASE_DOCS],
            SCHEMAS["documents"],
        )
    )
    result = stage(spark, docs, folder).withColumnRenamed("decoded", "text")
    assert (-5, LONG_TEXT) in RETAINED_DOCS_BY_STAGE[name]
    assert_rows(result.select("doc_id", "text"), RETAINED_DOCS_BY_STAGE[name])
    assert stage(spark, docs.limit(0), folder).isEmpty()
