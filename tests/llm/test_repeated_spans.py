"""Tests for repeated-span removal, checked against a brute-force count of every window."""

import random

import numpy as np
import pytest

from fairlease.llm import queries, suffix_sort
from fairlease.llm.repeated_spans import (
    RepeatRules,
    remove_repeated_spans,
    repeated_span_report,
)
from tests.llm import by_hand
from tests.llm.support import (
    assert_documents,
    assert_rows,
    make_documents_df,
    edge_case_rows,
    random_text,
    sha256_hex,
    read_parquet_rows,
)


def test_handles_edge_cases_boundaries_and_periodic_texts(spark):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh", k=1500))
    rows = edge_case_rows() + [
        *[(1, f"1{passage[:400]}1"), (2, f"22{passage[:400]}2")],
        *[(3, f"3{passage[500:899]}3"), (4, f"4{passage[500:899]}4")],
        *[(5, passage[1000:1200]), (6, passage[1200:1400]), (7, passage[1000:1400])],
        *[
            (8, "z" * 400),
            (9, "y" * 401),
            (10, "x" * 300_000),
            (11, "start " + "né " * 30_000 + "end"),
        ],
        (12, (repeated_text := random_text(rng, 90)) + " and between " + repeated_text),
    ]
    assert_rows(
        repeated_span_report(make_documents_df(spark, rows)),
        by_hand.repeated_spans(rows, 400),
    )


@pytest.mark.parametrize(
    ("width", "part_size", "letters"), [(12, 512, "ab"), (40, 4, "abc")]
)
def test_near_duplicates_in_unsplit_and_split_buckets(spark, width, part_size, letters):
    rng = random.Random(width)
    source = rng.choices(letters, k=8 * width)
    rows = []
    for doc_id in range(60):
        mutated = [
            rng.choice(letters) if rng.random() < 1.5 / width else letter
            for letter in source
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    mutated[
                        rng.randrange(3 * width) : rng.randrange(4 * width, 9 * width)
                    ]
                ),
            )
        )
    result = repeated_span_report(
        make_documents_df(spark, rows), RepeatRules(width, part_size)
    )
    assert_rows(result, by_hand.repeated_spans(rows, width))


def test_removes_spans_and_replaces_split_multibyte_characters(spark):
    rows = [
        (1, "one: shared wordsé"),
        (2, "two; shared wordsè"),
        (3, None),
        (4, "untouched"),
    ]
    result = remove_repeated_spans(make_documents_df(spark, rows), RepeatRules(10))
    assert_documents(result, [(1, "one:�"), (2, "two;�"), (3, None), (4, "untouched")])


def test_suffix_sort_is_correct_despite_hash_collisions():
    rng = np.random.default_rng(4)
    data = rng.integers(1, 3, 3000).astype(np.uint8)
    start = np.arange(0, 2900, 10)
    end = start + rng.integers(0, 60, len(start))
    group = np.arange(len(start)) // 100
    # With base 1 the hash is the sum of the bytes, so all permutations collide.
    assert (
        suffix_sort.PrefixHashes(np.uint8([1, 2, 2, 1]), 1).common_extension(
            *np.int64([[0], [2], [2]])
        )
        == 2
    )
    order = suffix_sort.sort_suffixes(data, start, end, group, base=1)
    suffixes = [
        (group[index], data[start[index] : end[index]].tobytes())
        for index in range(len(start))
    ]
    assert [suffixes[index] for index in order] == sorted(suffixes)


def test_periodic_text_is_pruned_to_few_contexts():
    data = np.frombuffer(b"ab" * 100_000, np.uint8)
    contexts, keys = suffix_sort.choose_anchors(
        data, np.array([0, len(data)]), 400, 100
    )
    assert (
        np.count_nonzero(~suffix_sort.flag_periodic_repeats(data, contexts, keys, 400))
        < 30
    )


def test_suffix_dedup_matches_brute_force_on_generated_documents(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    expected = by_hand.repeated_spans(rows, 400)
    assert any(spans for _, _, spans, _ in expected)
    summary = [
        (doc_id, size, size - len(deduped), len(spans), sha256_hex(deduped))
        for doc_id, size, spans, deduped in expected
    ]
    passage_word_counts = by_hand.count_repeated_passage_words(rows, 51)
    assert_rows(
        queries.suffix_dedup(spark, sample_dir),
        [(*row, count) for row, count in zip(summary, passage_word_counts)],
    )


def test_passages_of_short_words_are_counted_but_not_removed(spark):
    long_passage, short_passage = (
        [f"{letter}{i}" for i in range(size)] for letter, size in (("a", 51), ("b", 50))
    )
    rows = [
        (1, " ".join(["x", *long_passage, "y", *short_passage])),
        (2, "\n ".join([*short_passage, "z", *long_passage])),
        *edge_case_rows(),
    ]
    report = repeated_span_report(make_documents_df(spark, rows), passage_words=51)
    expected = by_hand.count_repeated_passage_words(rows, 51)
    assert expected[:2] == [51, 51]
    assert_rows(
        report.select("doc_id", "n_passage_words"),
        [(row[0], count) for row, count in zip(rows, expected)],
    )
    assert report.filter("doc_id in (1, 2) and size(spans) > 0").isEmpty()


def test_empty_input(spark):
    assert repeated_span_report(make_documents_df(spark, [])).count() == 0
