"""Small input tables full of edge cases. All names, addresses, listings and malformed pages are synthetic."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

from fairlease.schemas import LISTING

START = datetime(2025, 1, 1)
NO_BREAK = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

LOCALITIES = [
    *["Lake Side"] * 8,
    *[
        " lake side",
        "LAKE SIDE\t",
        f"{NO_BREAK}Lake Side{EM_SPACE}",
        "Lake  Side",
        "d'ab 5a",
        "D'Ab 5A",
        "élan cité",
    ],
    *[
        "नगर park",
        "sector-5a (east)",
        'Mill, behind "gate 4"',
        "two\nlines",
        "cr\rlf\r\nend",
        "back\\slash",
        "#hash",
    ],
    *["", " ", None, "null"],
    *[f"Quarter {number}" for number in range(25)],
]
DESCRIPTIONS = [
    *[
        "",
        "2.5 BHK, 650.5 sqft",
        "3 Bedroom then 4 bedroom",
        f"2{NO_BREAK}bhk with 1,250{EM_SPACE}Sq.\nFt.",
        "1 RK",
    ],
    *["0 BHK, 0 sqft", ",,5 SQUARE FEET", "1,,2, sq ft", "60 sq m"],
    *["24/7 security, 3rd floor", "12TH Floor", "5 OF 12"],
    *[
        "5 of 12 in a 39-Storey block",
        "Ground floor",
        "99999999999 BHK on 99999999999/12",
        "7 / 99999999999",
        "٣ BHK",
    ],
    *[
        "semi-detached",
        "UNFURNISHED 🌿",
        "well Furnished",
        "bare",
        "9" * 400 + " sqft",
        "x " * 9_000 + "4 bed, 8 floor",
    ],
]
PRICE_TEXTS = [
    *[
        "",
        "₹45,000",
        "45K",
        "1.5 L",
        "1.5L",
        "2 Cr",
        "1.15 lakh",
        "900 for 2 BHK",
        "Rs. 500",
        "5 lower floor",
        "1.2.3",
    ],
    *[
        " l 5",
        ".5k",
        "5.",
        "on request",
        "cr",
        "99999999999999 cr",
        "9223372036854775808",
        f"2{NO_BREAK}L",
        "₹ ,L7",
    ],
]


def make_listing(listing_id: int, **overrides) -> dict:
    """Build a raw listing with valid defaults and the given overrides."""
    return {
        "listing_id": listing_id,
        "scraped_at": START,
        "source": "portal_a",
        "locality": "Lake Side",
        "city": "Alder",
        "bhk": 2,
        "price": 50_000,
        "price_unit": "per_month",
        "area_sqft": 1_000.0,
        "floor": 3.0,
        "furnishing": "furnished",
        "url": f"https://ads.example/{listing_id}",
        "lat": 10.0,
        "lng": 70.0,
        "location_exact": True,
    } | overrides


def make_station(
    station_id: int, lat: float | None, lng: float | None, **overrides
) -> dict:
    defaults = {
        "city_slug": "alder",
        "name": f"Stop {station_id}",
        "lines": [],
        "is_interchange": False,
    }
    return defaults | {"station_id": station_id, "lat": lat, "lng": lng} | overrides


def make_page(page_id: int, html: str | None, city_slug: str = "alder") -> dict:
    return {
        "page_id": page_id,
        "city_slug": city_slug,
        "page_no": page_id % 5 + 1,
        "fetched_at": START,
        "html": html,
    }


def card(**attributes: str) -> str:
    return (
        '<div class="favorite-btn" '
        + " ".join(f'data-{name}="{value}"' for name, value in attributes.items())
        + "></div>"
    )


def block(content: object) -> str:
    return f'<script type="application/ld+json">{content if isinstance(content, str) else json.dumps(content)}</script>'


def make_square_ring(west: float, south: float, side: float) -> list[list[float]]:
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    city_by_slug = {
        "alder": "Alder",
        "new-alder": "Alder",
        "birch": "Birch",
        "cedar": "Cedar/Öst: 50%",
    }
    return {
        "raw_listings": _generate_raw_listings(rng),
        "metro_stations": _stations(rng),
        "cities": [
            {"city_slug": slug, "city": city} for slug, city in city_by_slug.items()
        ],
        "listing_pages": _generate_pages(rng),
        "listing_texts": _texts(rng),
        "listing_csv_lines": _generate_csv_lines(rng),
        "osm_elements": _generate_osm_elements(rng),
        "transit_cities": [
            {
                "city_slug": slug,
                "network_pattern": pattern,
                "south": 9.9,
                "west": 69.9,
                "north": 10.1,
                "east": east,
            }
            for slug, pattern, east in [
                ("alder", "Alder Metro|AMX", 70.1),
                ("birch", "^Birch|AMX$", 70.05),
                ("cedar", "Cedar", 70.1),
                ("broken", "(Alder", 70.1),
            ]
        ],
        "line_meta": [
            {
                "city_slug": slug,
                "ref": "1",
                "name": f"{slug} one",
                "color": "#123456",
                "status": "open",
                "open_year": 2014,
            }
            for slug in ("alder", "cedar")
        ],
        "wards": _make_wards(),
        "ward_risk": [
            {
                "lookup_order": order,
                "city_slug": "alder",
                "ward": ward,
                "risk": risk,
                "label": f"Area {order}",
                "notes": notes,
            }
            for order, ward, risk, notes in [
                (9, "K", "low", ""),
                (4, "K/E", "very_high", 'by the "river"'),
                (5, "K/W", "high", "pockets"),
                (2, "F/N", "high", ""),
                (7, "N", "low", "hills"),
                (8, "Q", "unlisted", ""),
            ]
        ],
        "risk_levels": [
            {
                "risk": risk,
                "severity_order": order,
                "color": f"#00000{order}",
                "label": f"Level {order}",
            }
            for order, risk in enumerate(
                ["very_high", "high", "medium", "low"], start=1
            )
        ],
    }


def _maybe_edge_case(luck: random.Random, default, *edge_cases, share: float = 0.15):
    return luck.choice(edge_cases) if luck.random() < share else default


def _generate_raw_listings(luck: random.Random) -> list[dict]:
    rows = []
    for listing_id in luck.sample(range(-50, 3_000), 900):
        locality = _maybe_edge_case(
            luck, luck.choice(LOCALITIES), f"Lonely {listing_id}", share=0.04
        )
        area = _maybe_edge_case(
            luck,
            luck.randrange(300, 2_000, 25),
            149.9,
            150,
            675,
            1_125,
            10_000,
            10_001,
            0,
            nan,
            inf,
            None,
        )
        rent = round(
            luck.choice(
                [19.96, 19.94, 50, 50.05, 80, 600.04, 600.06, luck.uniform(30, 200)]
            )
            * _area_or_default(area)
        )
        lat_offset, lng_offset = (luck.randrange(-16, 17) / 256 for _ in range(2))
        rows.append(
            make_listing(
                listing_id,
                scraped_at=START
                + timedelta(
                    hours=luck.randrange(0, 120, 12), microseconds=-luck.randrange(2)
                ),
                source=luck.choice(
                    ["portal_a", "portal_a", "portal_b", "portal_c", ""]
                ),
                city=_maybe_edge_case(
                    luck,
                    luck.choice(["Alder", "Alder", "Birch", "Cedar/Öst: 50%"]),
                    "",
                    "007",
                    share=0.015,
                ),
                locality=locality,
                scraped_locality=locality,
                bhk=_maybe_edge_case(luck, luck.randint(1, 4), 0, -1, 8, None, None),
                price=_maybe_edge_case(
                    luck,
                    rent,
                    4_999,
                    5_000,
                    1_000_000,
                    1_000_001,
                    0,
                    -7,
                    2**63 - 1,
                    None,
                    None,
                    None,
                ),
                area_sqft=area,
                floor=_maybe_edge_case(
                    luck, luck.randrange(30), -1, 2.5, nan, -inf, None, None
                ),
                total_floors=_maybe_edge_case(luck, None, 30, 40),
                furnishing=_maybe_edge_case(
                    luck,
                    luck.choice(["furnished", " Semi-Furnished"]),
                    "it's ${bare}\\",
                    " ",
                    None,
                ),
                url=_maybe_edge_case(
                    luck,
                    f"https://ads.example/{luck.randrange(800)}",
                    "",
                    None,
                    "https://ads.example/1/",
                    " ",
                ),
                lat=_maybe_edge_case(
                    luck, 10 + lat_offset, None, nan, inf, 0.0, -0.0, 95.0, -10.001
                ),
                lng=_maybe_edge_case(
                    luck, 70 + lng_offset, None, nan, 0.0, -179.999, 200.0
                ),
                location_exact=luck.choice([True, False, None]),
            )
        )
    return [
        *rows,
        make_listing(5_000, furnishing="seen once"),
        make_listing(5_001, city="Hamlet"),
    ]


def _area_or_default(area: float | None) -> float:
    return area if area and area < inf else 500


def _stations(luck: random.Random) -> list[dict]:
    random_stations = [
        make_station(
            station_id,
            luck.uniform(9.93, 10.07),
            luck.uniform(69.93, 70.07),
            city_slug=luck.choice(["alder", "new-alder", "birch"]),
        )
        for station_id in range(20, 50)
    ]
    return [
        *random_stations,
        make_station(
            2, 10.0, 70.0, name=" मध्य ", lines=["2", "1"], is_interchange=True
        ),
        make_station(1, 10.0, 70.0, city_slug="unlisted"),
        make_station(3, 10.0, 179.999),
        *[
            make_station(station_id, *position)
            for station_id, position in enumerate(
                [(0.0, 70.0), (10.0, None), (nan, 70.0)], start=4
            )
        ],
    ]


def _generate_jsonld_item(luck: random.Random, url: str) -> dict:
    numeric_edge_cases = [
        "",
        " 10.01 ",
        "0",
        0,
        0.0,
        "n/a",
        "NaN",
        " ",
        None,
        True,
        [1],
        "1e1",
        "0x10",
        "10d",
    ]
    item = {
        "@type": _maybe_edge_case(
            luck,
            "Apartment",
            ["Product", "House"],
            "SingleFamilyResidence",
            "apartment",
            {"is": "House"},
            5,
        ),
        "url": _maybe_edge_case(luck, url, f" {url}", "", 17, None, share=0.08),
        "name": luck.choice(
            [
                "2 BHK flat",
                "0 BHK",
                'Unfurnished "3 bhk" \\ ☂',
                3,
                None,
                {"text": "2 BHK"},
            ]
        ),
        "description": luck.choice([*DESCRIPTIONS[:-1], None, ["3 BHK"]]),
        "floorlevel": _maybe_edge_case(
            luck,
            "7",
            None,
            None,
            7.9,
            -2.5,
            1e3,
            f" +3{NO_BREAK}",
            "3.0",
            "",
            "Ground",
            2**31,
            True,
            share=0.4,
        ),
        "floorSize": luck.choice(
            ["1,050 sqft", "600 sq ft", "0 sqft", 900, {"value": "900 sqft"}, None]
        ),
        "address": _maybe_edge_case(
            luck,
            {
                "streetAddress": luck.choice(
                    ["Lake Side, Alder", "", " , Alder", 12, None]
                ),
                "addressLocality": " Mill &amp; Dock ",
            },
            None,
            '{"streetAddress": "text"}',
            {},
        ),
        "geo": _maybe_edge_case(
            luck,
            {
                "latitude": _maybe_edge_case(luck, "10.02", *numeric_edge_cases),
                "longitude": _maybe_edge_case(luck, 70.03, *numeric_edge_cases),
            },
            None,
            [10, 70],
            {},
        ),
        "offers": {"geo": None, "@graph": [], "url": "https://ads.example/nested"},
    }
    return {key: value for key, value in item.items() if luck.random() > 0.08}


def _generate_jsonld_block(luck: random.Random, urls: list[str]) -> str:
    items = [
        json.dumps(
            _generate_jsonld_item(luck, luck.choice(urls)),
            ensure_ascii=luck.random() < 0.5,
            indent=luck.choice([None, 1]),
        )
        for _ in range(3)
    ]
    item = items[0]
    item_array = f'[{items[0]}, null, "{{}}", [{items[1]}], 5, {items[2]}]'
    payloads = [
        *[item] * 8,
        *[
            item_array,
            f'{{"@type": "House", "@graph": {item_array}}}',
            f'{{"@graph": [], "\\u0040graph": {item_array}}}',
        ],
        *[
            f'{item[:-1]}, "@graph": null}}',
            f'{{"@graph": {item}}}',
            json.dumps(item),
            f"\n {item}\t",
        ],
        f'{{"url": "first", "geo": null, "floorlevel": "x", {item[1:]}',
        f'{item[:-1]}, "geo": {{"latitude": "bad", "latitude": 10.04, "longitude": 70}}, "floorlevel": null}}',
        *[f"{item[:-1]},}}", item[:-9], f"{item} x", f"{item}{item}", f"{item},{item}"],
        *[f'{item},"end"]', item.replace('"', "'"), ""],
        *[
            f'{item[:-1]}, "x": NaN}}',
            f'{item[:-1]}, "x": 01}}',
            f'{item[:-1]}, "x": "a\nb"}}',
            f"/* note */{item}",
        ],
    ]
    opening_tag = _maybe_edge_case(
        luck,
        '<script type="application/ld+json">',
        "<SCRIPT id='a' TYPE='application/LD+JSON' defer>",
        '<script type="application/json">',
    )
    return opening_tag + luck.choice(payloads) + luck.choice(["</script>", "</Script>"])


def _generate_card(luck: random.Random, urls: list[str]) -> str:
    attributes = {
        "url": _maybe_edge_case(
            luck, luck.choice(urls), f"{NO_BREAK}{urls[0]} ", " ", ""
        ),
        "price": _maybe_edge_case(
            luck,
            str(luck.randrange(20, 200) * 1_000),
            "0",
            "45,000",
            "-5",
            " 5",
            "9" * 19,
            "٥٠٠",
            "007",
        ),
        "sublocalityname": luck.choice(
            [
                "Lake Side, Alder",
                " quarter 3 ",
                "Quarter 4",
                "Nowhere Known",
                ", Alder",
                "a > b",
            ]
        ),
        "unittype": luck.choice(["1 BHK", "2 BHK", "4 BHK", "0 BHK", "1 RK"]),
        "area": luck.choice(["1,050 Sq.Ft.", "700 sqft", "0 sqft", "90 sq m"]),
        "propstatus": luck.choice(["Semi-Furnished", "FURNISHED", "Ready"]),
    }
    html = card(
        **{name: value for name, value in attributes.items() if luck.random() > 0.08}
    )
    return _maybe_edge_case(
        luck,
        html,
        html.replace('div class="favorite-btn"', 'DIV CLASS="Favorite-Btn >small"\n'),
        html.replace("></div>", ' data-price="31000" DATA-AREA="1 sqft">'),
        html.replace(" data-url", ' data-note="data-url'),
        html.replace("favorite", "share"),
    )


def _generate_pages(luck: random.Random) -> list[dict]:
    pages = []
    for page_id in luck.sample(range(1, 200), 70):
        urls = [
            f"https://ads.example/{luck.randrange(700, 1_300)}" for _ in range(9)
        ] + ["https://ads.example/promoted"]
        html = "\n".join(
            luck.choice([_generate_card, _generate_jsonld_block])(luck, urls)
            for _ in range(26)
        )
        fetched_html = _maybe_edge_case(
            luck,
            html,
            None,
            "",
            "Access denied",
            html[: luck.randrange(len(html))],
            html[:-3],
            share=0.25,
        )
        pages.append(
            make_page(
                page_id,
                fetched_html,
                luck.choice(["alder", "new-alder", "birch", "Alder"]),
            )
        )
    return pages + pages[:6]


def _texts(luck: random.Random) -> list[dict]:
    rows = [
        {
            "text_id": text_id,
            "price_text": luck.choice([*PRICE_TEXTS, None]),
            "description": _maybe_edge_case(
                luck,
                ". ".join(luck.sample(DESCRIPTIONS, luck.randint(1, 2))),
                None,
                share=0.03,
            ),
        }
        for text_id in range(300)
    ]
    return rows + rows[:9]


def _generate_csv_lines(luck: random.Random) -> list[dict]:
    valid_line = "portal_a,Lake Side,Alder,2,75000,per_month,,900,3,12,furnished,ads.example/1,Lake Side,10.5,70.25,True"
    edge_case_fields = [
        *["", '""', '"a,b"', '"say ""hi"""', '""""', "back\\", '"7"', " 7", "7 "],
        *["7.0", "7.", ".0", "+7", "-7", "7.5", "75e-1"],
        *["7.5e1", "70E-1", "1e9", "1e10", "1e19"],
        *["0e999999999999", "1e-999999999", "1e999", "9223372036854775807", "."],
        *["9223372036854775808", "9007199254740993.0", "1.00000000000000000000000001"],
        *["NaN", "0x10", "7d", "٧", "FALSE", "t"],
        *['"open', 'stray"', '"a"b', "a,b", "two\nlines"],
    ]
    rows = []
    for line_id in range(900):
        fields = valid_line.split(",")
        fields[luck.randrange(len(fields))] = luck.choice(edge_case_fields)
        header = ",".join(LISTING.names)
        line = _maybe_edge_case(
            luck,
            ",".join(fields),
            None,
            "",
            " ",
            header,
            header.upper(),
            "," * 15,
            valid_line[9:],
            share=0.06,
        )
        rows.append(
            {
                "line_id": line_id,
                "file_name": f"crawl_{line_id % 3}.csv",
                "line_no": line_id // 3 + 1,
                "line": line,
            }
        )
    long_line = valid_line.replace("Lake Side", '"' + 'a"",' * 30_000 + '"', 1)
    return [
        *rows,
        *rows[:9],
        {"line_id": 900, "file_name": "long.csv", "line_no": 1, "line": long_line},
    ]


def _generate_osm_elements(luck: random.Random) -> list[dict]:
    def generate_point() -> dict:
        lat = luck.uniform(9.85, 10.15)
        lon = luck.uniform(69.9, 70.1)
        return {
            "lat": _maybe_edge_case(luck, lat, 9.9, 10.1, None, nan),
            "lon": _maybe_edge_case(luck, lon, 70.05, 70.1, None),
        }

    def generate_member() -> dict | None:
        geometry = _maybe_edge_case(
            luck,
            [
                _maybe_edge_case(luck, generate_point(), None)
                for _ in range(luck.randrange(4))
            ],
            None,
        )
        return _maybe_edge_case(
            luck,
            {"type": luck.choice(["way", "way", "node", None]), "geometry": geometry},
            None,
            share=0.05,
        )

    rows = []
    for pos in luck.sample(range(5_000), 700):
        stop_name = f"Stop {luck.randrange(40)}"
        tags = {
            "network": luck.choice(
                [
                    "Alder Metro",
                    "The Alder Metro",
                    "AMX",
                    "Birch Rail",
                    "alder metro",
                    None,
                ]
            ),
            "railway": luck.choice(
                ["station", "station", "subway_entrance", "halt", None]
            ),
            "station": luck.choice(["subway", "Subway", None]),
            "route": luck.choice(["subway", "light;monorail", "bus"]),
            "name": luck.choice(
                [
                    stop_name,
                    stop_name.upper(),
                    f"{NO_BREAK}{stop_name} ",
                    "",
                    " ",
                    None,
                    'Quote "É" 100%s',
                ]
            ),
            "name:en": luck.choice([f"English {stop_name}", "", None]),
            "line": luck.choice(["1", f"1; 2{NO_BREAK};;1", "", None]),
            "lines": "3;4",
            "ref": luck.choice([*map(str, range(12)), "", None, None]),
            "colour": luck.choice(["red", "", None]),
        }
        tags = _maybe_edge_case(
            luck,
            [pair for pair in tags.items() if luck.random() > 0.1],
            None,
            [],
            share=0.05,
        )
        members = _maybe_edge_case(
            luck, [generate_member() for _ in range(luck.randrange(4))], None
        )
        rows.append(
            {
                "pos": pos,
                "type": luck.choice(["node", "node", "relation", "way"]),
                "tags": tags,
                "members": members,
            }
            | generate_point()
        )
    return rows


def _make_wards() -> list[dict]:
    diamond = [
        [70.0, 9.9375],
        [70.0625, 10.0],
        [70.0, 10.0625],
        [69.9375, 10.0],
        [70.0, 9.9375],
    ]
    shapes = [
        {
            "type": "Polygon",
            "coordinates": [
                make_square_ring(70, 10, 1 / 16),
                make_square_ring(70 + 1 / 64, 10 + 1 / 64, 1 / 32),
            ],
        },
        {
            "type": "MultiPolygon",
            "coordinates": [
                [make_square_ring(69.9375, 9.9375, 1 / 32)],
                [make_square_ring(69.953125, 9.953125, 1 / 32)],
            ],
        },
        {"coordinates": [[[*vertex, 12.5] for vertex in diamond]], "type": "Polygon"},
        {"type": "Polygon", "coordinates": [make_square_ring(-200, -50, 201)]},
        {"type": "Point", "coordinates": [70, 10]},
        {"type": "Polygon", "coordinates": []},
        {"type": "Polygon", "coordinates": [[[60], [80, 0], [80, 20], [60, 20]]]},
        {"type": "MultiPolygon", "coordinates": [make_square_ring(60, 0, 20)]},
        {"coordinates": None},
    ]
    geometries = [
        *map(json.dumps, shapes),
        None,
        "[1, 2]",
        '{"type": "Polygon", "coordinates": [[[60, 0], [80',
        json.dumps(shapes[0]),
    ]
    names = [
        f" k/e{NO_BREAK}",
        "K",
        "F",
        "K/",
        "K/W 2",
        "",
        None,
        "Z",
        "Q",
        " ",
        "N",
        "k/e",
        "K/E",
    ]
    return [
        {
            "ward_id": 10 + index,
            "city_slug": "alder" if index < 12 else "birch",
            "name": name,
            "geometry": geometry,
        }
        for index, (name, geometry) in enumerate(zip(names, geometries, strict=True))
    ]
