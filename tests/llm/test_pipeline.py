"""End-to-end tests for the corpus pipeline. The low-quality text and the credential are synthetic."""

import pytest

import corpus_pipeline
from tallyweir.llm.tables import DOCUMENTS, LABELS
from tallyweir.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, collect_as_dict, generate_text
from tests.support import write_rows


def run_pipeline(spark, docs, data_dir: str) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs)
    assert all(
        result.dtypes == DOCUMENTS.load(spark, data_dir).dtypes
        for result in results[:-1]
    )
    return results


@pytest.fixture
def data_dir(tmp_path):
    def write_inputs(docs, labels) -> str:
        for source, rows in ((DOCUMENTS, docs), (LABELS, labels)):
            write_rows(source.path_in(str(tmp_path)), source.schema, rows)
        return str(tmp_path)

    return write_inputs


def test_each_stage_produces_expected_output(spark, data_dir):
    texts = {i: generate_text(100 + i, seed=i) for i in range(100)}
    low_quality = {100 + i: texts[i].replace(" ", "### ") for i in range(40)}
    injected = {
        200: texts[3],
        201: f"{texts[4]} end",
        202: f'{generate_text(90, 202)} token = "made-up-1"',
    }
    rows = [
        (k, v, "en", f"src{k % 20}", len(v))
        for k, v in (texts | low_quality | injected).items()
    ]
    labels = [(doc_id, int(doc_id < 100), 0) for doc_id in range(40, 130)]
    input_dir = data_dir(rows, labels)

    filtered, deduplicated, redacted, mixed, packed = run_pipeline(
        spark, DOCUMENTS.load(spark, input_dir), input_dir
    )
    assert collect_as_dict(filtered, "doc_id", "text") == texts | injected
    assert collect_as_dict(deduplicated, "doc_id", "text").keys() == {*texts, 202}
    redacted_texts = texts | {202: f'{generate_text(90, 202)} token = "<SECRET>"'}
    expected = {doc_id: (text, len(text)) for doc_id, text in redacted_texts.items()}
    assert collect_as_dict(redacted, "doc_id", "text", "n_chars") == expected
    assert 70 <= mixed.count() <= 90 and mixed.exceptAll(redacted).count() == 0
    assert collect_as_dict(packed, "doc_id", "piece") == dict.fromkeys(
        collect_as_dict(mixed, "doc_id", "text"), 0
    )
    assert sorted(corpus_pipeline.run(spark, input_dir).collect()) == sorted(
        packed.collect()
    )


def test_each_stage_handles_edge_case_rows(spark, data_dir, odd_docs):
    input_dir = data_dir([], [])
    counts = [
        stage(spark, odd_docs, input_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:3] == [
        len(EDGE_CASE_ROWS),
        len(EDGE_CASE_ROWS) - 2,
        len(EDGE_CASE_ROWS),
    ]
    assert 0 < counts[3] <= len(EDGE_CASE_ROWS) < counts[4]


def test_empty_corpus_produces_empty_output(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir([], [])).collect() == []
