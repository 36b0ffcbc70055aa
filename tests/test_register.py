"""Compare the flat register and locality zones with a plain Python reference. All flats and wards are synthetic."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

from fairlease.jobs import register
from fairlease.plans import cleaning_sql, duplicates, maps
from tests.awkward import START, make_listing, make_square_ring
from tests.support import assert_same_rows, read_rows, sql_rows, write_tables
from tests.test_maps import expected_flood_risk


def expected_register(
    data_dir: str, flat_id_by_listing: dict, canonical_localities: dict
) -> list[dict]:
    scraped_at_by_listing = {
        row["listing_id"]: row["scraped_at"]
        for row in read_rows(data_dir, "raw_listings")
    }
    listings_by_flat = defaultdict(list)
    flats = []
    rates_by_locality = defaultdict(list)
    clean_rows = sql_rows(data_dir, cleaning_sql.CLEAN_LISTINGS_SQL)
    for row in sorted(
        clean_rows,
        key=lambda row: (scraped_at_by_listing[row["listing_id"]], row["listing_id"]),
    ):
        listings_by_flat[flat_id_by_listing[row["listing_id"]]].append(row)
    for flat_id, rows in listings_by_flat.items():
        locality_names = [None] + [
            canonical_localities[row["city"], row["locality"]]
            for row in rows
            if row["locality"] is not None
        ]
        geocoded_rows = [{}] + [
            row for row in rows if None not in (row["lat"], row["lng"])
        ]
        price_by_source = {row["source"]: row["price"] for row in rows}
        flats.append(
            {
                "flat_id": flat_id,
                "locality": locality_names[-1],
                "n_sightings": len(rows),
                "n_sources": len(price_by_source),
            }
            | {
                column: rows[-1][column]
                for column in (
                    "listing_id",
                    "city",
                    "bhk",
                    "area_sqft",
                    "price",
                    "rent_per_sqft",
                )
            }
            | {
                column: geocoded_rows[-1].get(column)
                for column in ("lat", "lng", "metro_km")
            }
            | dict(
                zip(
                    ("best_price", "best_source"),
                    min(zip(price_by_source.values(), price_by_source)),
                )
            )
            | {
                "first_seen": scraped_at_by_listing[rows[0]["listing_id"]],
                "last_seen": scraped_at_by_listing[rows[-1]["listing_id"]],
            }
        )
        rates_by_locality[locality_names[-1]].append(
            round(10 * rows[-1]["rent_per_sqft"])
        )
    medians = {
        name: median(rates)
        for name, rates in rates_by_locality.items()
        if name is not None
    }
    scaled_ranks = {
        name: 3 * sum(other_rate < rate for other_rate in medians.values())
        for name, rate in medians.items()
    }
    max_rank = len(medians) - 1
    tiers = {
        name: (
            "budget"
            if rank <= max_rank
            else "mid" if rank <= 2 * max_rank else "premium"
        )
        for name, rank in scaled_ranks.items()
    }
    return [flat | {"tier": tiers.get(flat["locality"])} for flat in flats]


def test_flat_register_matches_reference(spark, data_dir, tmp_path):
    flats_df, listing_flats_df, spellings_df, localities_df = (
        register.build_flat_register(spark, data_dir, str(tmp_path))
    )
    canonical_localities = {
        (row.city, row.locality): row.canonical_locality
        for row in spellings_df.collect()
    }
    expected = expected_register(
        data_dir, dict(listing_flats_df.collect()), canonical_localities
    )
    assert_same_rows(flats_df, expected)
    flat_counts = Counter(
        flat["locality"] for flat in expected if flat["locality"] is not None
    )
    assert dict(localities_df.select("locality", "n_listings").collect()) == flat_counts


def test_deduplicates_flat_across_portals_with_best_current_price(spark, tmp_path):
    def make_scraped_listing(listing_id: int, day: int, **overrides) -> dict:
        return (
            make_listing(
                listing_id,
                scraped_at=START + timedelta(day),
                url="https://ads.example/flat",
            )
            | overrides
        )

    rows = [
        make_scraped_listing(1, 0, price=45_000, lat=10.0001),
        make_scraped_listing(
            2, 5, price=49_000, source="portal_b", locality="Lake  Side"
        ),
        make_scraped_listing(3, 5, price=51_000, locality=None, lat=None),
        make_scraped_listing(4, 9, price=1),
    ]
    (flat,) = duplicates.build_flat_register(
        spark, write_tables(tmp_path, raw_listings=rows)
    ).collect()
    assert (flat.listing_id, flat.price, flat.locality, flat.lat, flat.n_sightings) == (
        3,
        51_000,
        "Lake Side",
        10.0,
        3,
    )
    assert (flat.best_price, flat.best_source, flat.last_seen) == (
        49_000,
        "portal_b",
        START + timedelta(5),
    )


def test_locality_zones_match_reference(spark, data_dir):
    locality_by_listing = {
        row["listing_id"]: row["locality"]
        for row in sql_rows(data_dir, cleaning_sql.CLEAN_LISTINGS_SQL)
    }
    wards_by_locality = defaultdict(list)
    expected = []
    for row in expected_flood_risk(data_dir):
        if row["ward_id"] is not None:
            wards_by_locality[locality_by_listing[row["listing_id"]]].append(
                (row["ward_id"], row["ward_label"], row["flood_risk"])
            )
    for row in sql_rows(
        data_dir,
        f"SELECT locality, n_listings, tier FROM ({cleaning_sql.LOCALITIES_SQL})",
    ):
        wards = wards_by_locality[row["locality"]]
        majority_ward = next(
            (ward for ward, count in Counter(wards).items() if 2 * count > len(wards)),
            (None,) * 3,
        )
        high_risk_share = (
            sum(risk in ("high", "very_high") for *_, risk in wards) / len(wards)
            if wards
            else None
        )
        metrics = {
            "n_placed": len(wards),
            "n_wards": len(set(wards)),
            "high_risk_share": high_risk_share,
        }
        expected.append(
            row
            | metrics
            | dict(zip(("ward_id", "ward_label", "flood_risk"), majority_ward))
        )
    assert_same_rows(maps.assign_locality_zones(spark, data_dir), expected)


def test_locality_without_majority_ward_has_no_zone(spark, tmp_path):
    polygons = [
        json.dumps({"type": "Polygon", "coordinates": [make_square_ring(west, 9.5, 1)]})
        for west in (69.5, 71.5)
    ]
    wards = [
        {"ward_id": i, "city_slug": "alder", "name": "AB"[i], "geometry": polygon}
        for i, polygon in enumerate(polygons)
    ]
    risk = {
        "lookup_order": 1,
        "city_slug": "alder",
        "ward": "A",
        "risk": "high",
        "label": "Docks",
        "notes": "",
    }
    locations = [
        ("Even", 70),
        ("Even", 72),
        ("Most", 70),
        ("Most", 80),
        ("Most", 80),
        ("Outside", 80),
    ]
    rows = [
        make_listing(i, locality=name, lng=lng)
        for i, (name, lng) in enumerate(locations)
    ]
    input_dir = write_tables(tmp_path, raw_listings=rows, wards=wards, ward_risk=[risk])
    assert sorted(
        register.assign_zones(spark, input_dir, f"{tmp_path}/out")
        .drop("n_listings", "tier")
        .collect()
    ) == [
        ("Even", 2, 2, None, None, None, 0.5),
        ("Most", 1, 1, 0, "Docks", "high", 1.0),
        ("Outside", 0, 0, None, None, None, None),
    ]
