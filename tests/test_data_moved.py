"""Tests for the shuffle volume and disk usage of the most expensive operators. All listings are synthetic."""

import random

import pytest

from fairlease.jobs.register import build_flat_register
from fairlease.operators import features, joins, localities, validation
from fairlease.operators.comparables import comparables_for_manual_pricing
from fairlease.operators.matching import match_flats
from fairlease.operators.ordering import with_running_count
from fairlease.sources import files, scratch
from tests.awkward import make_listing
from tests.support import (
    assert_same_rows,
    make_input_df,
    count_shuffled_rows,
    collect_task_metrics,
    write_tables,
)

NUM_FLATS = 3_000


def make_dense_flats() -> list[dict]:
    """Generate flats in 20 localities within one square kilometre. Some lack coordinates; many have null attributes."""
    rng, flats = random.Random(1), []
    for i in range(NUM_FLATS):
        attributes = {
            "bhk": rng.choice([2] * 9 + [4]),
            "floor": rng.randrange(20),
            "total_floors": rng.randint(20, 29),
        }
        sparse_attributes = {
            name: None if rng.random() < 0.3 else value
            for name, value in attributes.items()
        }
        coords = {
            axis: 10 + rng.random() / 100 if i % 50 else None for axis in ("lat", "lng")
        }
        area_and_price = {
            "area_sqft": rng.randrange(800, 1_200),
            "price": rng.randrange(30_000, 300_000),
        }
        flats.append(
            make_listing(
                i,
                locality=f"Sector {i % 20}",
                **sparse_attributes,
                **coords,
                **area_and_price,
            )
        )
    return flats


def test_register_does_not_shuffle_flats_per_block_and_missing_attribute(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", raw_listings=make_dense_flats())
    output_dir = f"{tmp_path}/out"
    assert (
        count_shuffled_rows(
            spark,
            lambda: build_flat_register(spark, data_dir, output_dir),
            tmp_path / "log",
        )
        < 21 * NUM_FLATS
    )


def test_matching_keeps_only_its_result_on_disk(spark):
    with scratch.scratch_scope(spark):
        matched_df = match_flats(
            make_input_df(spark, "raw_listings", make_dense_flats()[:100])
        )
        scratch_dir = scratch.scratch_path(spark, "unused").rpartition("/")[0]
        assert len(files.list_dir(spark, scratch_dir)) == 1
        assert matched_df.count() == 100


def test_matching_does_not_shuffle_all_listings_per_non_broadcast_lookup(
    spark, settings, tmp_path
):
    raw_df = make_input_df(
        spark,
        "raw_listings",
        [
            *make_dense_flats(),
            make_listing(NUM_FLATS, url=make_dense_flats()[7]["url"]),
        ],
    )
    expected_df, results = match_flats(raw_df), []
    settings({joins.BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    n_shuffled = count_shuffled_rows(
        spark, lambda: results.append(match_flats(raw_df)), tmp_path / "log"
    )
    assert_same_rows(results[0], expected_df)
    assert n_shuffled < 15 * NUM_FLATS


@pytest.mark.parametrize(
    ("how", "words"), [("left", 1), ("left", 1_024), ("inner", 1_024), ("left_semi", 1)]
)
def test_sparse_lookup_matches_plain_join_regardless_of_bitmap_saturation(
    spark, settings, monkeypatch, how, words
):
    settings({joins.BROADCAST_SETTING: -1})
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = spark.range(600).selectExpr("id", "if(id % 7 = 0, null, id div 2 - 50) as key")
    lookup_df = spark.range(60).selectExpr(
        "if(id = 0, null, int(id div 2 * 5 - 60)) as key", "id as value"
    )
    assert_same_rows(
        joins.sparse_lookup(df, lookup_df, ["key"], how),
        df.join(lookup_df, ["key"], how),
    )


def test_materialize_in_passes_splits_rows_by_key(spark, settings):
    settings({joins.BROADCAST_SETTING: -1})
    df = spark.range(1_000).selectExpr("nullif(id % 200, 0) as key")
    pass_sizes = []

    def count_by_key(pass_df):
        pass_sizes.append(pass_df.count())
        return pass_df.groupBy("key").count()

    assert_same_rows(
        joins.materialize_in_passes(df, ["key"], "counts", count_by_key),
        df.groupBy("key").count(),
    )
    assert max(pass_sizes) < 400


def count_validation_shuffled_rows(spark, monkeypatch, log_dir, validate) -> int:
    """Count the rows a validation shuffles when localities cannot be broadcast, and assert its output is unchanged."""
    listings_df = features.prepare_model_listings(
        make_input_df(spark, "raw_listings", make_dense_flats()),
        make_input_df(spark, "metro_stations", []),
    )
    expected = [row.asDict() for row in validate(listings_df).collect()]
    actual = []
    monkeypatch.setattr(
        localities,
        "lookup",
        lambda df, lookup_df, on: joins.salted_join(df, lookup_df.hint("merge"), on),
    )
    n_shuffled = count_shuffled_rows(
        spark, lambda: actual.extend(validate(listings_df).collect()), log_dir
    )
    assert_same_rows([row.asDict() for row in actual], expected)
    return n_shuffled


def test_learning_curve_does_not_shuffle_listings_per_trial(
    spark, monkeypatch, tmp_path
):
    assert (
        count_validation_shuffled_rows(
            spark, monkeypatch, tmp_path / "log", validation.learning_curve
        )
        < 8 * NUM_FLATS
    )


def test_leak_free_predictions_do_not_shuffle_listings_per_fold(
    spark, monkeypatch, tmp_path
):
    assert (
        count_validation_shuffled_rows(
            spark, monkeypatch, tmp_path / "log", validation.leak_free_predictions
        )
        < 7 * NUM_FLATS
    )


def test_comparables_search_has_bounded_shuffle_volume(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    raw_df = make_input_df(spark, "raw_listings", make_dense_flats())
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: comparables_for_manual_pricing(raw_df).collect(),
        tmp_path / "log",
    )
    assert n_shuffled < 13 * NUM_FLATS


def test_comparables_search_has_bounded_write_amplification(spark, tmp_path):
    raw_df = make_input_df(spark, "raw_listings", make_dense_flats())
    task_metrics = collect_task_metrics(
        spark,
        lambda: comparables_for_manual_pricing(raw_df).collect(),
        tmp_path / "log",
    )
    assert (
        sum(metrics["Output Metrics"]["Records Written"] for metrics in task_metrics)
        < 6 * NUM_FLATS
    )


def test_running_count_continues_across_arrow_batches_and_range_partitions(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    counts_df = with_running_count(
        spark.range(500).repartition(3), ["id"], "id % 3 = 0", "n"
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (i, i // 3 + 1) for i in range(500)
    ]
