"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from fairlease.llm import queries
from fairlease.llm.jaccard_join import (
    JoinTuning,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from fairlease.llm.prefixes import SimilarityRules
from fairlease.llm.shingles import overlap_counts
from tests.llm import by_hand
from tests.llm.support import (
    assert_documents,
    assert_rows,
    make_documents_df,
    edge_case_rows,
    read_parquet_rows,
    random_words,
)

# Limits low enough that a few dozen documents produce oversized buckets and span multiple blocks.
LOW_LIMIT_TUNING = JoinTuning(n_counters=64, crowded_bucket=3, block_nodes=8)


def make_near_duplicate_clusters() -> list[tuple]:
    """Generate chain- and star-shaped clusters of edited copies, many just above or below the similarity threshold."""
    rng, texts = random.Random(7), []
    for n_words in (1, 2, 4, 12, 30, 60, 60, 100, 150, 400):
        cluster = [random_words(rng, n_words)]
        for _ in range(45 if n_words == 100 else 12):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + n_words // 45)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 2)] = random_words(
                    rng, rng.randint(0, 2)
                )
            cluster.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in cluster]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "percent", "tuning"),
    [(3, 90, JoinTuning()), (3, 90, LOW_LIMIT_TUNING), (5, 80, LOW_LIMIT_TUNING)],
)
def test_components_match_brute_force(spark, width, percent, tuning):
    rows = (
        make_near_duplicate_clusters()
        + edge_case_rows()
        + [(800, "Two Words"), (801, "two  words"), (802, "É"), (803, "é"), (None, "é")]
    )
    result = near_duplicate_classes(
        make_documents_df(spark, rows), SimilarityRules(width, percent), tuning
    )
    assert_rows(result, by_hand.jaccard_components(rows, width, percent))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_clusters()
    shingle_sets = [by_hand.shingles(text, 3) for _, text in rows]
    representatives = {
        index
        for index, shingles in enumerate(shingle_sets)
        if shingle_sets.index(shingles) == index
    }
    expected = [
        (left, right, jaccard)
        for (left, right), jaccard in by_hand.links(shingle_sets, 90).items()
        if left in representatives and (right in representatives or jaccard == 1)
    ]
    assert_rows(
        similar_pairs(
            make_documents_df(spark, rows), SimilarityRules(3, 90), LOW_LIMIT_TUNING
        ),
        expected,
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    def make_text(n_words: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    expected = [
        (1, make_text(14, "a")),
        (3, make_text(15, "b")),
        (4, make_text(12, "b")),
        (5, None),
        (6, ""),
    ]
    rows = [*expected, expected[0], (2, make_text(12, "a")), (None, make_text(14, "A"))]
    assert_documents(drop_near_duplicates(make_documents_df(spark, rows)), expected)


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_prefix_filter_has_no_false_negatives(percent):
    rng = np.random.default_rng(percent)
    similarity = SimilarityRules(1, percent)
    rarity = rng.integers(0, 128, 16).astype(np.uint8)
    for _ in range(2000):
        hashes = rng.integers(0, 2**64, rng.integers(1, 60), np.uint64)
        left, right = (
            hashes[rng.random(len(hashes)) < (100 + percent) / 200] for _ in range(2)
        )
        if len(left) and similarity.links(
            len(left), len(right), len(np.intersect1d(left, right))
        ):
            prefix_overlap = len(
                np.intersect1d(
                    similarity.prefix(left, rarity), similarity.prefix(right, rarity)
                )
            )
            assert prefix_overlap
            assert similarity.sizes_fit(len(left), len(right))
            assert similarity.prefixes_fit(len(left), len(right), prefix_overlap)


def test_overlap_counts_of_rare_and_common_values():
    rng = np.random.default_rng(8)
    sets = [
        np.flatnonzero(rng.random(6000) < np.linspace(0, 1, 6000)) for _ in range(20)
    ]
    assert overlap_counts(sets).tolist() == [
        [len(np.intersect1d(left, right)) for right in sets] for left in sets
    ]


def test_generated_documents_match_reference(spark, typical_dir):
    expected = by_hand.jaccard_components(
        read_parquet_rows(typical_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert_rows(queries.jaccard_components(spark, typical_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).count() == 0
