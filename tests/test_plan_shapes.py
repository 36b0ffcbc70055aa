"""Properties of the physical plans that small data cannot show but large data depends on."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from fairlease.operators import cleaning, extraction
from fairlease.plans import crawl, duplicates, maps, market, pricing
from fairlease.sources.tables import read_input
from tests.support import LARGE_DATA_CONF

UNSCALABLE_PLAN_PATTERNS = {
    "a join of every row with every row": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python code per row": r"BatchEvalPython",
    "a window in a single task": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
    "a broadcast of unchecked size": r"BroadcastExchange",
}


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        crawl.crawl_progress,
        duplicates.merge_locality_spellings,
        maps.listing_flood_risk,
        maps.station_catchment_rents,
        market.locality_ranking,
        market.locality_rank_gap,
        market.rent_density_curve,
        market.sample_scatter_points,
        pricing.error_by_segment,
    ],
    ids=lambda query: query.__name__,
)
def test_no_step_of_a_query_depends_on_small_data(
    spark, sample_dir, settings, monkeypatch, query
):
    settings(LARGE_DATA_CONF)
    steps, write = [], DataFrameWriter.parquet

    def note_and_write(writer, path):
        steps.append(get_executed_plan(writer._df))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", note_and_write)
    steps.append(get_executed_plan(query(spark, sample_dir)))
    assert not [
        what
        for what, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        for step in steps
        if re.search(pattern, step)
    ]


def test_cleaning_pushes_its_bands_into_a_pruned_scan(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 1_000})
    plan = get_executed_plan(
        cleaning.filter_and_normalize(
            read_input(spark, sample_dir, "raw_listings")
        ).select("locality", "rent_per_sqft")
    )
    assert "GreaterThanOrEqual(price,5000)" in plan
    assert "LessThanOrEqual(area_sqft,10000.0)" in plan
    assert "ReadSchema: struct<locality:string,price:bigint,area_sqft:double>" in plan
    assert "Exchange" not in plan


def test_extraction_scans_pages_once_and_shuffles_only_what_it_found(spark, sample_dir):
    pages = read_input(spark, sample_dir, "listing_pages")
    cities = read_input(spark, sample_dir, "cities")
    for listings in (
        extraction.page_listings(pages),
        extraction.extract_listings(pages, cities),
    ):
        plan = get_executed_plan(listings)
        assert (plan.count("html:string"), plan.count("Exchange hashpartitioning")) == (
            1,
            1,
        )
        assert plan.index("Exchange hashpartitioning") < plan.index("html")
