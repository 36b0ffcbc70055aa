"""Test line deduplication against Python and SQL reference implementations."""

import random

import pytest

from fairlease.llm import queries
from fairlease.llm.line_dedup import (
    LineRules,
    apply_bitmaps,
    drop_boilerplate_lines,
    build_keep_bitmaps,
)
from fairlease.llm.queries_sql import REMAINING_LINES_SQL
from tests.llm import by_hand
from tests.llm.support import (
    assert_documents,
    assert_rows,
    make_documents_df,
    edge_case_rows,
    sha256_hex,
    sql_rows,
    read_parquet_rows,
)
from tests.support import assert_same_rows

LINE = "é" + "x" * 39


def test_bitmaps_encode_runs_and_max_doc_id_keeps_all_lines(spark):
    rows = [
        (1, f"a\n{LINE}\n \x0b{LINE}\r\nb\né{'X' * 39}"),
        (2, LINE),
        (3, f"{LINE}\n"),
        (4, f"{LINE}\nÉ{'x' * 39}"),
    ]
    docs = make_documents_df(spark, [*rows, (5, f"{LINE}\n{LINE}"), (6, None)])
    assert_rows(
        build_keep_bitmaps(docs).select("doc.doc_id", "keep"),
        [(1, [1, 3, 4, 5]), *[(n, [0, 1]) for n in (2, 3, 4)]],
    )
    expected = [
        (1, "a\nb"),
        (2, ""),
        (3, ""),
        (4, f"É{'x' * 39}"),
        (5, f"{LINE}\n{LINE}"),
        (6, None),
    ]
    assert_documents(drop_boilerplate_lines(docs), expected)


def test_ignores_lines_below_min_chars_or_min_documents(spark):
    rows = [(doc_id, f" {LINE[:39]} ") for doc_id in range(9)] + [
        (doc_id, LINE) for doc_id in (10, 11, 12, 13, 13)
    ]
    assert build_keep_bitmaps(make_documents_df(spark, rows)).isEmpty()


@pytest.mark.parametrize(
    "rules", [LineRules(), LineRules(min_chars=0, min_documents=2)]
)
def test_skewed_lines_and_edge_cases_match_reference(spark, rules):
    rng = random.Random(5)
    rows = edge_case_rows() + [(None, LINE), (7, f"{LINE}\nown\n" * 20_000)]
    for doc_id in range(400):
        rows.append(
            (
                doc_id,
                "\n".join(
                    f"{LINE}{'!' * int(rng.paretovariate(0.7) % 90 - 1)}"
                    for _ in range(4)
                ),
            )
        )
    docs = make_documents_df(spark, rows)
    result = apply_bitmaps(docs, build_keep_bitmaps(docs, rules)).drop("keep")
    assert_rows(
        result,
        by_hand.remove_repeated_lines(rows, rules.min_chars, rules.min_documents),
    )


def test_generated_documents_match_reference_sql_without_python_udfs(
    spark, typical_dir
):
    result = queries.shared_line_dedup(spark, typical_dir)
    assert_same_rows(result, sql_rows(typical_dir, REMAINING_LINES_SQL))
    expected = by_hand.remove_repeated_lines(
        read_parquet_rows(typical_dir, "documents", "doc_id", "text")
    )
    assert_rows(result, [(*counts, sha256_hex(text)) for *counts, text in expected])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(hash" in plan
    assert "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert_documents(drop_boilerplate_lines(make_documents_df(spark, [])), [])
