"""Tests for the generic operators used by the jobs, compared with brute-force reference implementations."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import floor
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from fairlease.functions import numbers, text
from fairlease.operators import joins, ordering, quantiles
from fairlease.operators.components import FINISH_EDGES_SETTING, connected_components
from fairlease.plans import maps, maps_sql
from fairlease.schemas import DOUBLE, LONG, TEXT, make_schema
from fairlease.session import run_concurrently
from fairlease.sources import files, scratch
from fairlease.sources.batch_table import BatchTable
from fairlease.sources.tables import create_small_df
from tests.awkward import NO_BREAK, make_listing, make_station
from tests.by_hand.graphs import lowest_connected
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    collect_column,
    write_tables,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then id end as key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, settings, how):
    settings(LARGE_DATA_CONF)
    lookup_df = spark.range(0, 9_000).selectExpr("int(id div 2) as key", "id as value")
    assert Counter(joins.lookup(skewed, lookup_df, ["key"], how).collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


def test_salted_lookup_distributes_hot_keys(spark, skewed, settings):
    settings(
        LARGE_DATA_CONF
        | {"spark.sql.shuffle.partitions": 64, "spark.sql.adaptive.enabled": False}
    )
    joined_df = joins.lookup(
        skewed, spark.range(9_000).selectExpr("id as key", "id as value"), ["key"]
    )
    rows_per_task = Counter(
        row.task for row in joined_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) < 30_000 / 20


def test_is_broadcastable_checks_both_byte_and_row_limits(spark, settings):
    materialized_df = scratch.materialize(
        spark.range(joins.BROADCAST_ROWS + 1), "numbers"
    )
    assert not joins.is_broadcastable(materialized_df)
    assert joins.is_broadcastable(materialized_df.filter("id > 0"))
    settings({joins.BROADCAST_SETTING: 1_000_000})
    assert not joins.is_broadcastable(materialized_df.filter("id = 0"))


def test_salted_lookup_distributes_duplicate_rows_from_different_partitions(
    spark, settings
):
    settings(
        LARGE_DATA_CONF
        | {"spark.sql.shuffle.partitions": 64, "spark.sql.adaptive.enabled": False}
    )
    df = spark.range(0, 30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 7, id) as key"
    )
    joined_df = joins.lookup(
        df, spark.range(9_000).selectExpr("id as key", "id as value"), ["key"]
    )
    rows_per_task = Counter(
        row.task for row in joined_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) < 30_000 / 12


def test_exact_medians_match_python_median(spark):
    rng = random.Random(1)
    groups = {
        size: [float(rng.randrange(8)) for _ in range(size)] for size in range(1, 40)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    actual_df = quantiles.exact_medians(
        create_small_df(spark, rows, make_schema(size=LONG, x=DOUBLE)), ["size"], ["x"]
    )
    assert dict(actual_df.collect()) == {
        size: statistics.median(values) for size, values in groups.items()
    }


@pytest.mark.parametrize("keys", [[], ["size"]])
def test_high_cardinality_median_is_exact(spark, settings, keys):
    settings(LARGE_DATA_CONF)
    rng = np.random.default_rng(1)
    groups = {
        size: rng.normal(size=size).tolist()
        for size in (1, 2, 3, 4, 30_000, 100_001, 250_000)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    actual_df = quantiles.high_cardinality_median(
        create_small_df(spark, rows, make_schema(size=LONG, x=DOUBLE)), keys, "x"
    )
    expected_groups = (
        groups.values()
        if keys
        else [[value for values in groups.values() for value in values]]
    )
    assert sorted(row.x for row in actual_df.collect()) == sorted(
        map(statistics.median, expected_groups)
    )


@pytest.mark.parametrize("sizes", [{}, LARGE_DATA_CONF])
def test_row_numbers_and_running_totals_continue_across_range_partitions(
    spark, settings, sizes
):
    settings(sizes | {"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(5_000).selectExpr("id", "id % 3 as rate", "id % 7 as amount")
    expected = sorted(range(5_000), key=lambda i: (-(i % 3), i))
    numbered_df = ordering.with_row_number(df, [desc("rate"), "id"], "number")
    assert [
        (row.number, row.id) for row in numbered_df.orderBy("number").collect()
    ] == list(enumerate(expected, start=1))
    totals_df = ordering.with_running_total(df, "id", "amount", "so_far")
    assert collect_column(totals_df, "so_far", "id") == list(
        accumulate(i % 7 for i in range(5_000))
    )


@pytest.mark.parametrize("finish_edges", [0, 200, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, settings, finish_edges
):
    settings({FINISH_EDGES_SETTING: finish_edges})
    rng = random.Random(2)
    chain_edges = [(node, node + 1) for node in range(1_000)]
    star_edges = [(3_000, node) for node in range(2_000, 3_000)]
    random_edges = [
        (-rng.randrange(1, 900), -rng.randrange(900, 1_800)) for _ in range(800)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:9]
    actual = connected_components(
        create_small_df(spark, [*edges, (9_999, 9_999)], make_schema(a=LONG, b=LONG))
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        lowest_connected({node for edge in edges for node in edge}, edges).items()
    )


@pytest.mark.parametrize(
    "changes", [{}, LARGE_DATA_CONF], ids=["in tasks", "with joins"]
)
def test_nearest_station_matches_sql_for_worldwide_coordinates(
    spark, tmp_path, settings, changes
):
    rng = np.random.default_rng(4)

    def generate_coordinates(count: int) -> list[list[float]]:
        clusters = [
            rng.normal(centre, 0.05, (count, 2))
            for centre in [(10, 70), (89.8, 0), (-5, 180)]
        ]
        return np.vstack(
            [*clusters, rng.uniform((-90, -180), (90, 180), (count, 2))]
        ).tolist()

    stations = [
        make_station(i, *coords)
        for i, coords in enumerate(
            [[30, 50.25], [30, 49.75], *generate_coordinates(400)]
        )
    ]
    listings = [
        make_listing(i, lat=lat, lng=lng)
        for i, (lat, lng) in enumerate([[30, 50]] * 6_000 + generate_coordinates(700))
    ]
    data_dir = write_tables(
        tmp_path, raw_listings=listings, metro_stations=stations[::-1]
    )
    settings(changes)
    assert_matches_sql(
        maps.nearest_station(spark, data_dir), data_dir, maps_sql.NEAREST_STATIONS_SQL
    )


def test_integer_division_rounds_exactly(spark):
    pairs = [
        (dividend, divisor)
        for dividend in [*range(-13, 14), 2**61 + 1]
        for divisor in range(1, 7)
    ]
    actual_df = create_small_df(spark, pairs, make_schema(a=LONG, b=LONG)).select(
        "a",
        "b",
        numbers.divide_half_even("abs(a)", "b"),
        numbers.divide_half_away("a", "b"),
        numbers.floor_divide("a", "b"),
    )
    for dividend, divisor, half_even, half_away, floored in actual_df.collect():
        exact = Fraction(dividend, divisor)
        assert (half_even, half_away, floored) == (
            round(abs(exact)),
            floor(abs(exact) + Fraction(1, 2)) * (-1) ** (dividend < 0),
            floor(exact),
        )


def test_normalize_place_name_matches_python_title_case(spark):
    rng = random.Random(5)
    names = [
        "".join(rng.choices(f"aAbBzZ  \t{NO_BREAK}5'-(._éÉन", k=rng.randrange(7)))
        for _ in range(20_000)
    ]
    actual_df = create_small_df(spark, zip(names), make_schema(name=TEXT)).select(
        "name", text.normalize_place_name(col("name"))
    )
    assert dict(actual_df.collect()) == {
        name: name.strip().title() or None for name in names
    }


def test_batch_table_ignores_uncommitted_batches_and_compacts(spark, tmp_path):
    schema = make_schema(key=LONG, n=LONG)
    table = BatchTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        compact_after=2,
    )
    batch_df = create_small_df(spark, [(1, 1)], schema)
    assert table.read().collect() == []
    create_small_df(spark, [(1, 100)], schema).write.parquet(f"{tmp_path}/1-batch")
    for batch_id in (0, 0, 1, 2, 2, 3):
        table.add(batch_id, batch_df)
        assert dict(table.read().collect()) == {1: batch_id + 1}
    assert table.read_uncombined().count() == 2
    assert (dict(table.read(before=2).collect()), table.next_batch_id()) == ({1: 2}, 4)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_DIR_CONF) in file


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def write_scratch_file() -> str:
        return scratch.materialize(spark.range(3).coalesce(1), "numbers").inputFiles()[
            0
        ]

    unscoped_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(files.exists(spark, file) for file in scoped_files)
    assert [files.exists(spark, file) for file in (unscoped_file, *scoped_files)] == [
        True,
        False,
        False,
    ]


def test_materialize_steps_deletes_intermediate_tables_and_preserves_conf(spark):
    original_conf = spark.conf.getAll
    intermediate_files = []

    def build_counts():
        numbers_df = scratch.materialize(spark.range(9).coalesce(1), "numbers")
        intermediate_files.extend(numbers_df.inputFiles())
        return numbers_df.groupBy(expr("id % 2 as odd")).count()

    assert dict(scratch.materialize_steps(spark, "counts", build_counts).collect()) == {
        0: 5,
        1: 4,
    }
    assert [files.exists(spark, file) for file in intermediate_files] == [False]
    assert spark.conf.getAll == original_conf


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
