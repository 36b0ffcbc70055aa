"""Tests for extracting listings from HTML pages and free text. All pages and ads are synthetic."""

import csv
import json
from collections import Counter
from itertools import accumulate

import pytest

from fairlease.jobs import crawl as crawl_jobs
from fairlease.operators import extraction
from fairlease.plans import cleaning_sql, crawl, duplicates_sql, maps_sql
from fairlease.schemas import LISTING
from fairlease.sources.csv_files import read_csv
from fairlease.sources.page_files import read_page_files
from tests.awkward import block, card, make_listing, make_page
from tests.by_hand import pages as by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    make_input_df,
    sql_rows,
    write_tables,
)

CITIES = [
    {"city_slug": "alder", "city": "Alder"},
    {"city_slug": "birch", "city": "Birch"},
]


def parse_texts(spark, parse, column: str, texts: list[str]) -> list[tuple]:
    texts_df = make_input_df(
        spark,
        "listing_texts",
        [{"text_id": i, column: text} for i, text in enumerate(texts)],
    )
    return [tuple(row)[1:] for row in parse(texts_df).orderBy("text_id").collect()]


def test_parse_prices_handles_abbreviations(spark):
    cases = {
        "₹45,000": (45_000, "per_month"),
        "45k": (45_000, "per_month"),
        "1.5 L": (150_000, "per_month"),
        "2 Cr": (20_000_000, "total"),
        "1.5L": (1, "per_month"),
        "1.15 lakh": (114_999, "per_month"),
        "900 for 2 BHK": (900_000, "per_month"),
        "Rs. 500": (None, "per_month"),
        "many crore": (None, "per_month"),
    }
    assert parse_texts(
        spark, extraction.parse_prices, "price_text", list(cases)
    ) == list(cases.values())


def test_parse_descriptions_extracts_fields(spark):
    cases = {
        "Unfurnished 2 BHK, 1,250 Sq.Ft., 5 of 12": (2, 1_250.0, 5, 12, "unfurnished"),
        "3 bedroom semi-detached on the 12th Floor": (
            3,
            None,
            12,
            None,
            "semi-furnished",
        ),
        "2.5 BHK, 650.5 sqft, 3rd floor, 24/7 security": (5, 5.0, 24, 7, None),
        "3 Bedroom, 60 sq m, Ground floor": (None, None, None, None, None),
        "1" * 200_000
        + " " * 200_000
        + "and at last 4 bed": (4, None, None, None, None),
    }
    assert parse_texts(
        spark, extraction.parse_descriptions, "description", list(cases)
    ) == list(cases.values())


def test_parse_amenities_distinguishes_negated_from_unmentioned(spark):
    cases = {
        "The building is 13 years old. Two lifts serve the wing. No balcony.": (
            13,
            True,
            False,
            None,
            None,
        ),
        "Built about 16 years ago. Sit-out and stilt car park.": (
            16,
            None,
            True,
            "covered",
            True,
        ),
        "No lift in the building. Parking is on the street only.": (
            None,
            False,
            None,
            "street",
            False,
        ),
        "Elevator and power backup. The balcony faces a yard. Off-street parking.": (
            None,
            True,
            True,
            "unspecified",
            True,
        ),
        "Newly built, without a lift or balcony; no covered parking": (
            0,
            False,
            False,
            "none",
            False,
        ),
        "Lift: no. Parking not available. Property age: 4": (
            4,
            False,
            None,
            "none",
            False,
        ),
        "A 2.5-year-old tower. No pets. Lift to all floors.": (
            2,
            True,
            None,
            None,
            None,
        ),
        "Uplifting view of Old Park all year, no need for a cooler, 3 years lease": (
            None,
            None,
            None,
            None,
            None,
        ),
        "No lift, parking or balcony.": (None, False, False, "none", False),
        "No "
        + "gym, pool, " * 2_000
        + "lift, "
        + "garden, " * 20
        + "garage or balcony": (None, False, False, "none", False),
        "No gym or pool, lift, balcony": (None, True, True, None, None),
        "No lift, parking available, large balcony": (
            None,
            False,
            True,
            "unspecified",
            True,
        ),
        "Lift: No Parking: Yes": (None, False, None, "unspecified", True),
        "Building doesn't have a lift": (None, False, None, None, None),
        "Covered parking for one car; street parking for guests.": (
            None,
            None,
            None,
            "covered",
            True,
        ),
        "No street parking.": (None, None, None, "none", False),
        "Suitable for a family with a 5 year old child.": (
            None,
            None,
            None,
            None,
            None,
        ),
        "filler " * 20_000 + "garage": (None, None, None, "covered", True),
        None: (None, None, None, None, None),
    }
    assert parse_texts(
        spark, extraction.parse_amenities, "description", list(cases)
    ) == list(cases.values())


def test_extract_amenities_returns_one_row_per_text(spark, data_dir):
    actual_df = crawl.extract_amenities(spark, data_dir).select("text_id")
    assert_matches_sql(
        actual_df, data_dir, "SELECT DISTINCT text_id FROM listing_texts"
    )


def test_jsonld_items_match_reference_parser(spark, data_dir):
    actual = crawl.extract_jsonld_items(spark, data_dir).collect()
    expected = by_hand.items(data_dir)
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        item = expected[row[:3]]
        assert (row.url, row.name, json.loads(row.item_json)) == (
            by_hand.text(item, "url"),
            by_hand.text(item, "name"),
            item,
        )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (crawl.project_entities, by_hand.entities),
        (crawl.merge_page_sources, by_hand.page_listings),
        (crawl.extract_listings, by_hand.listings),
    ],
)
def test_extraction_matches_reference_implementation(spark, data_dir, query, expected):
    assert_same_rows(query(spark, data_dir), expected(data_dir))


def test_crawl_progress_counts_each_url_on_its_first_page(spark, data_dir):
    listing_counts = Counter(row["page_id"] for row in by_hand.page_listings(data_dir))
    new_listing_counts = Counter(row["page_id"] for row in by_hand.listings(data_dir))
    pages = sorted(by_hand.unique_pages(data_dir).items())
    running_totals = accumulate(new_listing_counts[page_id] for page_id, _ in pages)
    assert sorted(map(tuple, crawl.crawl_progress(spark, data_dir).collect())) == [
        (
            page_id,
            page["city_slug"],
            page["page_no"],
            not page["html"],
            listing_counts[page_id],
            new_listing_counts[page_id],
            total,
        )
        for (page_id, page), total in zip(pages, running_totals)
    ]


def test_merge_crawl_inserts_only_new_urls(spark, data_dir):
    existing_rows = sql_rows(
        data_dir,
        f"SELECT 'stored' AS origin, * EXCLUDE n_seen FROM ({duplicates_sql.DEDUPLICATED_LISTINGS_SQL})",
    )
    existing_urls = {row["url"] for row in existing_rows}
    new_rows = [
        {"origin": "crawl", "listing_id": None}
        | {column: row[column] for column in LISTING.names}
        for row in by_hand.listings(data_dir)
        if row["url"] not in existing_urls
    ]
    assert_same_rows(crawl.merge_new_crawl(spark, data_dir), existing_rows + new_rows)


def test_merge_crawl_is_idempotent(spark, tmp_path):
    pages = [
        make_page(
            1,
            card(url="https://ads.example/1", price="99000")
            + card(url="new", price="20000"),
        )
    ]
    input_dir = write_tables(
        tmp_path / "in",
        raw_listings=[make_listing(1), make_listing(2, url=None)],
        listing_pages=pages,
    )
    first_result = crawl_jobs.merge_crawl(spark, input_dir, f"{tmp_path}/table")
    second_result = crawl_jobs.merge_crawl(spark, input_dir, f"{tmp_path}/table")
    assert (first_result[1:], second_result[1:]) == ((1, 1), (0, 2))
    assert sorted(row.price for row in second_result.listings.collect()) == [
        20_000,
        50_000,
        50_000,
    ]


def test_localities_from_pages_match_localities_from_extracted_tables(
    spark, data_dir, tmp_path
):
    raw_listings = [
        row | {"listing_id": i} for i, row in enumerate(by_hand.listings(data_dir))
    ]
    extracted_dir = write_tables(
        tmp_path,
        raw_listings=raw_listings,
        metro_stations=sql_rows(data_dir, maps_sql.METRO_STATIONS_SQL),
    )
    assert_matches_sql(
        crawl.pages_to_localities(spark, data_dir),
        extracted_dir,
        cleaning_sql.LOCALITIES_SQL,
    )


def test_single_city_rerun_deduplicates_urls_across_cities(spark, tmp_path):
    later_page = make_page(
        2, card(url="a", price="20000") + card(url="b", price="30000"), "birch"
    )
    input_dir = write_tables(
        tmp_path / "in",
        listing_pages=[make_page(1, card(url="a", price="10000")), later_page],
        cities=CITIES,
    )
    for slug in (None, "birch"):
        crawl_jobs.extract(spark, input_dir, f"{tmp_path}/out", slug)
        exported_df = read_csv(
            spark, f"{tmp_path}/out/raw_listings/city_slug=birch", LISTING
        )
        assert [(row.url, row.price) for row in exported_df.collect()] == [
            ("b", 30_000)
        ]


def test_extraction_job_overwrites_city_partitions_and_returns_report(spark, tmp_path):
    def run_extraction(price: str, city_slug: str | None = None):
        pages = [
            make_page(1, card(url="a", price=price, unittype="2 BHK")),
            make_page(2, card(url="b", price=price), "birch"),
        ]
        input_dir = write_tables(
            tmp_path / price,
            listing_pages=[*pages, make_page(3, "blocked", "cedar")],
            cities=CITIES,
        )
        return crawl_jobs.extract(spark, input_dir, f"{tmp_path}/out", city_slug)

    def read_prices(slug: str) -> list[int]:
        return [
            row.price
            for row in read_csv(
                spark, f"{tmp_path}/out/raw_listings/city_slug={slug}", LISTING
            ).collect()
        ]

    report = run_extraction("10000")
    assert [tuple(row) for row in report.prices.collect()] == [
        (slug, 1, 10_000, 10_000, 10_000) for slug in ("alder", "birch")
    ]
    assert [tuple(row) for row in report.bedrooms.collect()] == [
        ("alder", "2", 1),
        ("birch", "?", 1),
    ]
    assert not (tmp_path / "out/raw_listings/city_slug=cedar").exists()
    (file,) = (tmp_path / "out/raw_listings/city_slug=alder").glob("*.csv")
    assert next(csv.reader(file.open())) == LISTING.names

    run_extraction("20000", "birch")
    assert (read_prices("alder"), read_prices("birch")) == ([10_000], [20_000])
    run_extraction("30000")
    assert (read_prices("alder"), read_prices("birch")) == ([30_000], [30_000])
    run_extraction("unpriced", "birch")
    assert (
        read_prices("alder"),
        list((tmp_path / "out/raw_listings/city_slug=birch").glob("*.csv")),
    ) == ([30_000], [])


def test_extract_listings_merges_card_and_jsonld_entity_fields(spark):
    item = {
        "@type": "Apartment",
        "url": "a",
        "name": "2 BHK flat",
        "description": "Bright flat in a 20-story tower",
        "floorlevel": "7",
        "geo": {"latitude": "19.10", "longitude": 72.85},
    }
    html = (
        card(url="a", price="72000", unittype="0 BHK", area="1,050 Sq.Ft.")
        + block(item)
        + block("{broken")
    )
    (row,) = extraction.extract_listings(
        make_input_df(spark, "listing_pages", [make_page(1, html)]),
        make_input_df(spark, "cities", CITIES),
    ).collect()
    assert (row.locality, row.bhk, row.price, row.area_sqft) == (
        "Alder",
        2,
        72_000,
        1_050.0,
    )
    assert (row.floor, row.total_floors, row.lat, row.lng, row.location_exact) == (
        7.0,
        20,
        19.1,
        72.85,
        True,
    )


def test_pathological_pages_are_parsed_in_linear_time(spark):
    valid_card = card(url="a", price="9000")
    suffixes = [
        '<script type="application/ld+json">' * 30_000,
        '<div class="favorite-btn" ' * 30_000,
        block('"' + '\\"' * 300_000),
        block("[" * 100_000),
        block({"@type": "House", "url": "a", "description": "<" * 500_000}),
    ]
    pages_df = make_input_df(
        spark,
        "listing_pages",
        [make_page(i, valid_card + suffix) for i, suffix in enumerate(suffixes)],
    )
    assert extraction.page_listings(pages_df).count() == len(suffixes)


def test_read_page_files_loads_html_files_into_page_table(spark, tmp_path):
    for relative_path, content in {
        "birch/page-1.html": b"b1",
        "alder/page-10.html": b"a10 \xff",
        "alder/page-2.html": "₹".encode(),
    }.items():
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_bytes(content)
    (tmp_path / "alder/notes.txt").write_text("not a page")
    pages = collect_dicts(
        read_page_files(spark, str(tmp_path)).drop("fetched_at").orderBy("page_id")
    )
    assert [tuple(row.values()) for row in pages] == [
        (1, "alder", 2, "₹"),
        (2, "alder", 10, "a10 \N{REPLACEMENT CHARACTER}"),
        (3, "birch", 1, "b1"),
    ]
