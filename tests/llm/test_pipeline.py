"""Test the pipeline end to end with injected defects, and each stage on edge cases. The low-quality text is synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_rows,
    make_documents_df,
    edge_case_rows,
    random_text,
    sha256_hex,
    read_parquet_rows,
    write_corpus,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(15)
    clean_rows = [(doc_id, random_text(rng, 200)) for doc_id in range(40)]
    footer = random_text(rng, 15)
    question = random_text(rng, 30)
    body_rows = [(doc_id, random_text(rng, 100)) for doc_id in range(50, 56)]
    dirty_rows = [
        *[(doc_id, f"{text}\n{footer}") for doc_id, text in body_rows],
        (60, random_text(rng, 100).upper().replace(" ", "!! ") + f"\n{footer}"),
        (61, clean_rows[0][1]),
        (62, clean_rows[1][1] + " with a new ending"),
        (63, f"{random_text(rng, 100)} {question}"),
        (64, None),
    ]
    result = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, clean_rows + dirty_rows, benchmark=[(1, question)]),
    )
    expected = [*clean_rows, *body_rows[:-1], dirty_rows[5]]
    assert_rows(
        result.select("doc_id", "decoded_sha256"),
        [(doc_id, sha256_hex(text)) for doc_id, text in expected],
    )


def test_keeps_one_intact_document_per_duplicate_group(spark, tmp_path):
    rng = random.Random(16)
    unique_texts = [random_text(rng, 200) for _ in range(65)]
    copy_counts = {
        "\n".join(random_text(rng, 40) for _ in range(5)): count
        for count in (4, 5, 50, 62)
    }
    texts = unique_texts + [
        text for text, count in copy_counts.items() for _ in range(count)
    ]
    rng.shuffle(texts)
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, list(enumerate(texts))))
    assert_rows(
        result.select("decoded_sha256"),
        [(sha256_hex(text),) for text in [*unique_texts, *copy_counts]],
    )


@pytest.mark.parametrize(("number", "n_kept"), list(enumerate([6, 13, 7, 13, 13])))
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, number, n_kept):
    _, stage = corpus_pipeline.STAGES[number]
    input_dir = write_corpus(tmp_path, [], benchmark=[(1, "never seen")])
    docs = make_documents_df(spark, edge_case_rows(), lang=None)
    result = stage(spark, docs, input_dir)
    assert len(result.collect()) == n_kept
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.tokenize
    assert stage(spark, make_documents_df(spark, []), input_dir).collect() == []


def test_failed_run_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    failures = [RuntimeError("stopped")]

    def drop_first(spark, docs, input_dir):
        return docs.orderBy("doc_id").offset(1)

    def fail_once(spark, docs, input_dir):
        if failures:
            raise failures.pop()
        return drop_first(spark, docs, input_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("one", drop_first), ("two", fail_once), ("three", drop_first)],
    )
    input_dir = write_corpus(tmp_path, [(doc_id, "text") for doc_id in range(5)])
    work_dir = f"{tmp_path}/work"
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run_resumable(spark, input_dir, work_dir)
    assert corpus_pipeline.run_resumable(spark, input_dir, work_dir) == {
        "two": 3,
        "three": 2,
    }
    assert sorted(read_parquet_rows(work_dir, "three", "doc_id")) == [(3,), (4,)]
    assert corpus_pipeline.run_resumable(spark, input_dir, work_dir) == {}

    assert corpus_pipeline.run_resumable(spark, input_dir, work_dir, only="two") == {
        "two": 3
    }
    assert corpus_pipeline.run_resumable(spark, input_dir, work_dir) == {"three": 2}

    write_corpus(tmp_path, [(1, "text")])
    assert corpus_pipeline.run_resumable(spark, input_dir, work_dir) == {
        "one": 0,
        "two": 0,
        "three": 0,
    }


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert (
        corpus_pipeline.main(
            ["--input-dir", str(tmp_path), "--work-dir", f"{tmp_path}/work"]
        )
        == 1
    )
    assert "documents.parquet is missing" in capsys.readouterr().err
