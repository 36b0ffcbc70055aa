"""Test embedding deduplication against brute-force pairwise comparison. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from fairlease.llm import embedding_dedup, queries
from fairlease.llm.int8_tiles import (
    estimate_cosines,
    link_blocks,
    linked_pairs,
    quantise,
)
from fairlease.llm.queries_sql import EMBEDDING_CLASSES_SQL
from tests.llm.support import assert_rows, sql_rows, table
from tests.support import LARGE_DATA_CONF, count_shuffled_rows

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.string()}
)


def brute_force_neighbors(rows: list[tuple], threshold: float) -> list[list[int]]:
    def normalize(vec_id, vector, label) -> list[float] | None:
        if (
            None in (vec_id, vector, label)
            or None in vector
            or not all(map(math.isfinite, vector))
            or not any(vector)
        ):
            return None
        return [value / math.hypot(*vector) for value in vector]

    unit_vectors = [normalize(*row) for row in rows]
    return [
        [
            j
            for j, right in enumerate(unit_vectors)
            if i != j
            and left
            and right
            and (rows[i][2], len(left)) == (rows[j][2], len(right))
            if math.sumprod(left, right) >= threshold
        ]
        for i, left in enumerate(unit_vectors)
    ]


def expected_dedup_rows(rows: list[tuple], threshold: float = 0.93) -> list[tuple]:
    adjacency, min_ids = brute_force_neighbors(rows, threshold), [
        row[0] for row in rows
    ]
    while (
        next_ids := [
            min([min_ids[i], *(min_ids[j] for j in neighbors)])
            for i, neighbors in enumerate(adjacency)
        ]
    ) != min_ids:
        min_ids = next_ids
    return [
        (row[0], len(neighbors), min_id, row[0] == min_id)
        for row, neighbors, min_id in zip(rows, adjacency, min_ids)
    ]


def expected_cross_match_counts(new: list[tuple], stored: list[tuple]) -> list[tuple]:
    return [
        (row[0], sum(j >= len(new) for j in neighbors))
        for row, neighbors in zip(new, brute_force_neighbors(new + stored, 0.93))
    ]


def edge_case_vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(5, 16))
    # This noise level puts many within-cluster pairs close to the similarity threshold.
    clustered = [
        (centroids[n % 5] + 0.27 * rng.normal(size=16)).tolist() for n in range(240)
    ]
    chain = [[math.cos(0.3 * n), math.sin(0.3 * n)] for n in range(12)]
    rows = [(vector, "ab"[n % 7 == 0]) for n, vector in enumerate(clustered)] + [
        (vector, "a") for vector in chain
    ]
    rows += (
        [(clustered[0], "b")] * 130 + [(clustered[1], None)] * 2 + [(clustered[1], "")]
    )
    rows += [
        ([scale * value for value in clustered[2]], "a")
        for scale in (1e300, 1e-300, -1)
    ]
    rows += [
        (invalid, "a")
        for invalid in (
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [1.0, math.nan],
            [math.inf, 0.0],
        )
    ] * 2
    rows += [
        ([0.0, 1.0], "a"),
        ([-0.0, 1.0], "a"),
        ([1.0] * 3000, "a"),
        ([1.0] * 2999 + [2.0], "a"),
    ]
    rows_with_ids = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(rows)) - 50, rows)
    ]
    id_edge_cases = [
        rows_with_ids[3],
        (rows_with_ids[4][0], chain[0], "c"),
        (None, clustered[1], "a"),
        (-(2**63), chain[5], "a"),
    ]
    return rows_with_ids + id_edge_cases


@pytest.mark.parametrize(
    "block_numbers", [embedding_dedup.BLOCK_ELEMENTS, 16 * 55, 16 * 10]
)
def test_clusters_match_brute_force_across_block_sizes(spark, block_numbers):
    rows = edge_case_vectors()
    result = embedding_dedup.near_duplicate_clusters(
        table(spark, EMBEDDINGS_SCHEMA, rows), block_numbers=block_numbers
    )
    assert (
        result.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_rows(result, expected_dedup_rows(rows))


def test_drop_near_duplicates_preserves_columns_without_broadcast_or_labels(
    spark, settings
):
    settings(LARGE_DATA_CONF | {"spark.fairlease.finishEdges": 100})
    rows = edge_case_vectors()
    conflicting_cols = ("content", "row", "kept", "scope", "n_links", "node")
    embeddings = table(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", *[f"'{name}' as {name}" for name in conflicting_cols]
    )
    deduplicated = embedding_dedup.drop_near_duplicates(embeddings, 0.95, within=None)
    assert deduplicated.columns == embeddings.columns
    expected = expected_dedup_rows(
        [(vec_id, vector, "") for vec_id, vector, _ in rows], 0.95
    )
    assert_rows(
        deduplicated.drop("embedding", "label"),
        [(row[0], *conflicting_cols) for row in expected if row[3]],
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        embedding_dedup.near_duplicate_clusters(
            table(spark, EMBEDDINGS_SCHEMA, [])
        ).collect()
        == []
    )


@pytest.mark.parametrize("block_numbers", [embedding_dedup.BLOCK_ELEMENTS, 16 * 7])
def test_stored_match_counts_equal_brute_force(spark, block_numbers):
    rows = edge_case_vectors()
    new, stored = rows[::3] + rows[-25:], rows[::2]
    tables = (table(spark, EMBEDDINGS_SCHEMA, side) for side in (new, stored))
    assert_rows(
        embedding_dedup.count_stored_matches(*tables, block_numbers=block_numbers),
        expected_cross_match_counts(new, stored),
    )


def test_drop_stored_duplicates_preserves_columns_without_broadcast(spark, settings):
    settings(LARGE_DATA_CONF)
    new = edge_case_vectors()[3:]
    stored = edge_case_vectors()[:3]
    conflicting_cols = ("content", "row", "n_links", "is_guest")
    batch = table(spark, EMBEDDINGS_SCHEMA, new).selectExpr(
        "*", *[f"'{name}' as {name}" for name in conflicting_cols]
    )
    deduplicated = embedding_dedup.drop_stored_duplicates(
        batch, table(spark, EMBEDDINGS_SCHEMA, stored)
    )
    assert deduplicated.columns == batch.columns
    expected = [
        (vec_id, *conflicting_cols)
        for vec_id, n_links in expected_cross_match_counts(new, stored)
        if not n_links
    ]
    assert_rows(deduplicated.drop("embedding", "label"), expected)


def test_batch_is_kept_against_empty_table_and_dropped_against_its_copy(spark):
    vectors = np.random.default_rng(4).normal(size=(60, 9)).astype(np.float32).tolist()
    batch = table(spark, EMBEDDINGS_SCHEMA, [(*row, "a") for row in enumerate(vectors)])
    empty = table(spark, EMBEDDINGS_SCHEMA, [])
    single_precision = batch.withColumn(
        "embedding", batch.embedding.cast("array<float>")
    )
    assert embedding_dedup.drop_stored_duplicates(batch, empty).count() == 60
    assert (
        embedding_dedup.drop_stored_duplicates(
            batch, single_precision, threshold=1
        ).count()
        == 0
    )
    assert embedding_dedup.count_stored_matches(empty, batch).collect() == []


@pytest.mark.parametrize("width", [1, 3, 64, 1040, 1500])
def test_cosine_estimate_is_within_error_bound(width):
    rng = np.random.default_rng(width)
    vectors = np.vstack(
        [
            rng.normal(size=(90, width)),
            rng.standard_cauchy((90, width)),
            np.ones((2, width)),
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    estimates, error_bounds = estimate_cosines(quantise(vectors), quantise(vectors))
    assert (np.abs(estimates - unit_vectors @ unit_vectors.T) <= error_bounds).all()
    assert np.median(error_bounds[:90, :90]) < 0.02


def test_borderline_pairs_fall_back_to_full_precision():
    angles = math.acos(0.93) + np.array([-1e-12, 1e-12])
    borderline = quantise(np.column_stack([np.cos(angles), np.sin(angles)]))
    assert (borderline.codes[0] == borderline.codes[1]).all()
    assert linked_pairs(
        quantise(np.array([[1.0, 0.0]])), borderline, 0.93
    ).tolist() == [[True, False]]
    assert linked_pairs(
        quantise(np.array([[1.0, 0.0]])), quantise(np.array([[4.0, 3.0]])), 0.8
    ).all()


@pytest.mark.parametrize("n_hosts", [700, 1300])
def test_multi_tile_blocks_count_each_link_once(n_hosts):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1300, 6))
    copy_counts = rng.integers(1, 4, 1300)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    is_left = np.arange(1300) < n_hosts
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (
        is_left[:, None] != is_left if n_hosts < 1300 else ~np.eye(1300, dtype=bool)
    )
    n_links, roots = link_blocks(vectors, copy_counts, n_hosts, 0.93)
    min_ids = np.arange(1300)
    while (
        (
            next_ids := np.minimum(
                min_ids, np.where(adjacency, min_ids, 1300).min(axis=1)
            )
        )
        != min_ids
    ).any():
        min_ids = next_ids
    assert (n_links == adjacency @ copy_counts).all() and (roots == min_ids).all()


def test_dense_cluster_avoids_quadratic_shuffle(spark, tmp_path):
    cluster = 1 + 0.01 * np.random.default_rng(3).normal(size=(2000, 8))
    embeddings = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, vector.tolist(), "a") for n, vector in enumerate(cluster)],
    )
    result = []

    def collect_clusters() -> None:
        result.extend(embedding_dedup.near_duplicate_clusters(embeddings).collect())

    assert count_shuffled_rows(spark, collect_clusters, tmp_path / "log") < 30 * len(
        cluster
    )
    assert {(row.n_links, row.component_id) for row in result} == {(1999, 0)}


def test_query_matches_reference_sql(spark, typical_dir):
    expected = sql_rows(typical_dir, EMBEDDING_CLASSES_SQL, ["embeddings"])
    assert_rows(
        queries.embedding_duplicates(spark, typical_dir),
        [row.values() for row in expected],
    )
