"""Reference implementation of JSON-LD extraction using the standard library JSON parser."""

import json
import math
import re
import tempfile
from pathlib import Path

from fairlease.functions.text import WHITE_SPACE
from fairlease.plans.crawl_sql import CARDS_SQL, FIELDS_FROM_TEXT_SQL
from fairlease.schemas import EXTRACTED_LISTINGS
from tests.support import read_rows, sql_rows, write_tables


def unique_pages(data_dir: str) -> dict[int, dict]:
    return {page["page_id"]: page for page in read_rows(data_dir, "listing_pages")}


def items(data_dir: str) -> dict[tuple[int, int, int], dict]:
    """Return the residential JSON-LD items, keyed by (page_id, block_no, item_no)."""
    return {
        (page_id, block_no, item_no): item
        for page_id, page in unique_pages(data_dir).items()
        for block_no, block in enumerate(
            _extract_json_ld_blocks(page["html"] or ""), start=1
        )
        for item_no, item in enumerate(_parse_json_ld_block(block), start=1)
        if isinstance(item, dict) and _is_residential_type(item.get("@type"))
    }


def entities(data_dir: str) -> list[dict]:
    valid_items = [
        (item_key[0], item)
        for item_key, item in sorted(items(data_dir).items())
        if _has_valid_numeric_fields(item)
    ]
    fields_by_text = _parse_texts(
        {
            text(item, key)
            for _, item in valid_items
            for key in ("name", "description", "floorSize")
        }
    )
    last_by_page_and_url = {}
    for page_id, item in valid_items:
        name, description, size = (
            fields_by_text[text(item, key)]
            for key in ("name", "description", "floorSize")
        )
        row = {"page_id": page_id, "url": item["url"]} | description
        for field, preferred, fallback in [
            ("area_sqft", size, description),
            ("bhk", name, description),
            ("furnishing", description, name),
        ]:
            row[field] = preferred[field] or fallback[field]
        for field, key in [("lat", "latitude"), ("lng", "longitude")]:
            row[field] = _parse_number(item.get("geo", {}).get(key) or 0) or None
        if item.get("floorlevel") is not None:
            floor_counts = re.findall(
                "([0-9]+)-stor", (text(item, "description") or "").lower()
            )
            row |= {
                "floor": math.trunc(_parse_number(item["floorlevel"])),
                "total_floors": int(floor_counts[0]) if floor_counts else None,
            }
        address_lines = [
            text(item.get("address", {}), key)
            for key in ("streetAddress", "addressLocality")
        ]
        row["locality"] = (
            next(filter(None, address_lines), "").partition(",")[0].strip(WHITE_SPACE)
            or None
        )
        last_by_page_and_url[page_id, row["url"]] = row
    return list(last_by_page_and_url.values())


def extract_descriptions(data_dir: str) -> dict[tuple[int, str], str | None]:
    """Return the description of the last valid item for each (page_id, url)."""
    valid_items = [
        (item_key[0], item)
        for item_key, item in sorted(items(data_dir).items())
        if _has_valid_numeric_fields(item)
    ]
    return {
        (page_id, item["url"]): text(item, "description")
        for page_id, item in valid_items
    }


def page_listings(data_dir: str) -> list[dict]:
    pages = unique_pages(data_dir)
    city_by_slug = {
        row["city_slug"]: row["city"] for row in read_rows(data_dir, "cities")
    }
    fields = (
        "locality",
        "bhk",
        "price",
        "area_sqft",
        "floor",
        "total_floors",
        "furnishing",
        "lat",
        "lng",
    )
    defaults = dict.fromkeys(fields) | {"has_card": False, "has_entity": False}
    rows = {
        (entity["page_id"], entity["url"]): defaults | entity | {"has_entity": True}
        for entity in entities(data_dir)
    }
    for card in sql_rows(data_dir, CARDS_SQL):
        overrides = {
            name: value
            for name, value in card.items()
            if value or name in ("page_id", "price")
        }
        rows[card["page_id"], card["url"]] = (
            rows.get((card["page_id"], card["url"]), defaults)
            | overrides
            | {"has_card": True}
        )
    for row in rows.values():
        row["city"] = city_by_slug.get(pages[row["page_id"]]["city_slug"])
        row["locality"] = row["locality"] or row["city"]
    return [row for row in rows.values() if row["bhk"] or row["price"]]


def listings(data_dir: str) -> list[dict]:
    pages = unique_pages(data_dir)
    earliest_by_url = {
        row["url"]: row
        for row in sorted(page_listings(data_dir), key=lambda row: -row["page_id"])
    }
    for row in earliest_by_url.values():
        row.update(
            city_slug=pages[row["page_id"]]["city_slug"],
            source="portal_a",
            price_unit="per_month",
        )
        row.update(
            scraped_locality=row["locality"], location_exact=row["lat"] is not None
        )
        row["floor"] = None if row["floor"] is None else float(row["floor"])
    return [
        {name: row.get(name) for name in EXTRACTED_LISTINGS.names}
        for row in earliest_by_url.values()
    ]


def text(obj: dict, key: str) -> str | None:
    return obj[key] if isinstance(obj.get(key), str) else None


def _extract_json_ld_blocks(html: str) -> list[str]:
    segments = re.split("(?i)</script>", html)[:-1]
    opening_tags = (
        [
            tag
            for tag in re.finditer("(?i)<script[^>]+>", segment)
            if _declares_json_ld(tag[0])
        ]
        for segment in segments
    )
    return [tags[0].string[tags[0].end() :] for tags in opening_tags if tags]


def _declares_json_ld(tag: str) -> bool:
    return 'type="application/ld+json"' in tag.lower().replace("'", '"')


def _parse_json_ld_block(block: str) -> list:
    try:
        value = json.loads(block, parse_constant=int)
    except ValueError:
        return []
    value = value.get("@graph", [value]) if isinstance(value, dict) else value
    return value if isinstance(value, list) else []


def _is_residential_type(item_type: object) -> bool:
    return isinstance(item_type, str | list) and bool(
        re.search("Apartment|Residence|House|RealEstate", json.dumps(item_type))
    )


def _parse_number(value: object) -> float:
    """Convert a number or numeric string to a float, returning NaN for anything else."""
    try:
        return float(value) if type(value) in (int, float, str) else math.nan
    except ValueError:
        return math.nan


def _has_valid_numeric_fields(item: dict) -> bool:
    if not text(item, "url") or not all(
        isinstance(item.get(key, {}), dict) for key in ("address", "geo")
    ):
        return False
    level = item.get("floorlevel")
    if isinstance(level, str) and not re.fullmatch(
        "[+-]?[0-9]+", level.strip(WHITE_SPACE)
    ):
        return False
    coordinates = [
        _parse_number(item.get("geo", {}).get(key) or 0)
        for key in ("latitude", "longitude")
    ]
    return all(map(math.isfinite, coordinates)) and (
        level is None or -(2**31) - 1 < _parse_number(level) < 2**31
    )


def _parse_texts(texts: set[str | None]) -> dict[str | None, dict]:
    ordered_texts = list(texts)
    rows = [
        {"text_id": text_id, "description": content}
        for text_id, content in enumerate(ordered_texts)
    ]
    with tempfile.TemporaryDirectory() as tmp_dir:
        parsed_rows = sql_rows(
            write_tables(Path(tmp_dir), listing_texts=rows), FIELDS_FROM_TEXT_SQL
        )
    return {ordered_texts[row.pop("text_id")]: row for row in parsed_rows}
