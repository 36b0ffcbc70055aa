"""Test benchmark decontamination against Python and SQL reference implementations."""

import random

import pytest

from fairlease.llm import queries
from fairlease.llm.decontamination import (
    ContaminationRules,
    contamination_report,
    remove_benchmark_spans,
    drop_contaminated,
)
from fairlease.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from tests.llm import by_hand
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    assert_documents,
    assert_rows,
    make_documents_df,
    edge_case_rows,
    sha256_hex,
    sql_rows,
    read_parquet_rows,
    table,
    random_words,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("windows_per_scan", "shortest"),
    [(2_000_000, "Été"), (12, "one two three four five")],
)
def test_report_matches_reference_across_item_lengths_and_block_sizes(
    spark, windows_per_scan, shortest
):
    words = random_words(random.Random(6), 30)
    items = [
        (9, " ".join(words)),
        (10, " ".join(words[:14])),
        (10, " ".join(words[:14])),
        (2, shortest),
        (3, None),
    ]
    items += [(4, "?!"), (None, "an item without any id"), (5, "la la la la la la")]
    rows = edge_case_rows() + [
        (1, "Intro: " + "_,".join(word.capitalize() for word in words[:13]) + "."),
        (2, " ".join(words[3:15])),
        (3, " ".join(words * 2)),
        (4, f"{shortest} {shortest.lower()} an item without any id"),
        (5, "la " * 5000),
        (6, "la la la la la"),
    ]
    rules = ContaminationRules(windows_per_scan=windows_per_scan)
    report = contamination_report(
        make_documents_df(spark, rows), table(spark, BENCHMARK_SCHEMA, items), rules
    )
    assert_rows(report.drop("keep"), by_hand.benchmark_overlap(rows, items))


def test_drops_documents_at_five_percent_overlap_or_removes_spans(spark):
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "test question")])
    rows = [
        (1, "w " * 38 + "test question"),
        (2, "w " * 39 + "test question"),
        (3, "- A Test, QUESTION! b"),
        (4, None),
    ]
    docs = make_documents_df(spark, rows)
    assert_documents(drop_contaminated(docs, benchmark), [rows[1], rows[3]])
    assert_documents(
        remove_benchmark_spans(docs, benchmark),
        [(1, "w " * 38), (2, "w " * 39), (3, "- A b"), (4, None)],
    )


def test_generated_documents_match_reference_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, BENCHMARK_OVERLAP_SQL)
    assert any(row["contaminated"] for row in expected)
    result = queries.benchmark_overlap(spark, sample_dir)
    assert_same_rows(result, expected)
    inputs = read_parquet_rows(
        sample_dir, "documents", "doc_id", "text"
    ), read_parquet_rows(sample_dir, "benchmark", "item_id", "text")
    overlaps = by_hand.benchmark_overlap(*inputs)
    assert_rows(
        result,
        [
            (*counts, len(items), sha256_hex(",".join(items)), contaminated)
            for *counts, items, contaminated in overlaps
        ],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        contamination_report(
            make_documents_df(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    assert_documents(
        drop_contaminated(
            make_documents_df(spark, edge_case_rows()),
            table(spark, BENCHMARK_SCHEMA, []),
        ),
        edge_case_rows(),
    )
