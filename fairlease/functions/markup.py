"""Column expressions that extract ads from the HTML of a search results page.

An ad appears as a *card* (a div whose ``data-`` attributes contain the price), as a structured-data
*item* in a JSON-LD block (which contains the coordinates and floor), or as both. An item whose values
all parse successfully is an *entity*.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    flatten,
    get,
    lit,
    nullifzero,
    regexp_extract_all,
    reverse,
    struct,
    transform,
    when,
)

from fairlease.functions import json_text, listing_text
from fairlease.functions.binding import let
from fairlease.functions.json_text import as_string
from fairlease.functions.numbers import DECIMAL
from fairlease.functions.text import before_comma, empty_to_null, first_match, strip

# Patterns for the portal's markup: a card's attribute text, a single attribute, and a JSON-LD block.
# An unclosed tag consumes the rest of the page to avoid rescanning it repeatedly.
_CARD = r'(?is)<div class="favorite-btn[^"]*+(?:"([^>]*+)>|.*+)'
_ATTRIBUTE = r'(?U)data-([\w-]++)="([^"]*+)"'
_JSON_LD_BLOCK = r"""(?is)<script[^>]+?type=["']application/ld\+json["'][^>]*+>(?:((?:[^<]++|<(?!/script>))*+)</script>|.*+)"""
# Structured-data types that describe a home.
_HOME_TYPES = "Apartment|Residence|House|RealEstate"

_ITEM_KEYS = (
    "@type",
    "url",
    "name",
    "description",
    "floorlevel",
    "floorSize",
    "address",
    "geo",
)


def cards(html: Column | str) -> Column:
    """Extract the page's cards in order, as structs of url, price, locality, bhk, area_sqft and furnishing."""

    def parse_attributes(text: Column) -> Column:
        names, values = (
            reverse(regexp_extract_all(text, lit(_ATTRIBUTE), group))
            for group in (1, 2)
        )
        return struct(names.alias("names"), values.alias("values"))

    return transform(
        transform(regexp_extract_all(html, lit(_CARD), 1), parse_attributes),
        _parse_card,
    )


def extract_home_items(html: Column | str) -> Column:
    """Extract the page's JSON-LD items that describe a home, in order.

    Each has a ``block_no`` and ``item_no`` (assigned before filtering), its marked ``json`` and
    the marked values of its ``members``.
    """

    def enumerate_items(block: Column, block_idx: Column) -> Column:
        return transform(
            let(
                json_text.normalize_strict_json(json_text.mark_strings(block)),
                _extract_json_ld_items,
            ),
            lambda item, item_idx: struct(
                (block_idx + 1).alias("block_no"),
                (item_idx + 1).alias("item_no"),
                item.alias("json"),
                json_text.members(item, *_ITEM_KEYS).alias("members"),
            ),
        )

    def is_home(item: Column) -> Column:
        item_type = item.members["@type"]
        return ~json_text.is_object(item_type) & item_type.rlike(_HOME_TYPES)

    return F.filter(
        flatten(
            transform(regexp_extract_all(html, lit(_JSON_LD_BLOCK), 1), enumerate_items)
        ),
        is_home,
    )


def entities(html: Column | str) -> Column:
    """Parse the items from ``extract_home_items`` into typed structs, in order; null for items with invalid values."""

    def parse_fields(home_item: Column) -> Column:
        members = home_item.members
        coordinates = json_text.members(members.geo, "latitude", "longitude")
        return struct(
            members.alias("members"),
            (
                _is_object_or_absent(home_item, "address")
                & _is_object_or_absent(home_item, "geo")
            ).alias("well_shaped"),
            transform(
                let(coordinates, lambda geo: array(geo.latitude, geo.longitude)),
                _parse_coordinate,
            ).alias("position"),
            _parse_floor_level(members.floorlevel).alias("level"),
            as_string(members.description).alias("description"),
        )

    return transform(transform(extract_home_items(html), parse_fields), _parse_entity)


def _parse_card(attributes: Column) -> Column:
    names = attributes.names
    values = attributes.values

    def get_last_value(name: str) -> Column:
        return get(values, (array_position(names, name) - 1).cast("int"))

    return struct(
        strip(get_last_value("url")).alias("url"),
        first_match(get_last_value("price"), r"\A([0-9]++)\z")
        .try_cast("bigint")
        .alias("price"),
        before_comma(get_last_value("sublocalityname")).alias("locality"),
        listing_text.bedrooms(get_last_value("unittype")).alias("bhk"),
        listing_text.area_sqft(get_last_value("area")).alias("area_sqft"),
        listing_text.furnishing(get_last_value("propstatus")).alias("furnishing"),
    )


def _extract_json_ld_items(document: Column) -> Column:
    """Return an array's elements, an object's ``@graph`` items if it has that key, or else the value as a single item."""
    graph = when(
        json_text.has_key(document, "@graph"),
        json_text.members(document, "@graph")["@graph"],
    )
    fallback = when(json_text.has_key(document, "@graph"), array()).otherwise(
        array(document)
    )
    return coalesce(let(graph.otherwise(document), json_text.elements), fallback)


def _parse_entity(item: Column) -> Column:
    members = item.members
    level = item.level
    description = item.description
    name = as_string(members["name"])
    lat = item.position[0]
    lng = item.position[1]
    is_valid = (
        item.well_shaped
        & (F.abs(lat + lng) < float("inf"))
        & (members.floorlevel.isNull() | level.isNotNull())
    )
    total_floors = when(
        level.isNull(), listing_text.total_floors(description)
    ).otherwise(listing_text.parse_storeys(description))
    area = _coalesce_nonzero(
        listing_text.area_sqft(as_string(members.floorSize)),
        listing_text.area_sqft(description),
    )
    entity = struct(
        as_string(members.url).alias("url"),
        nullifzero(lat).alias("lat"),
        nullifzero(lng).alias("lng"),
        coalesce(level, listing_text.floor(description)).alias("floor"),
        total_floors.alias("total_floors"),
        area.alias("area_sqft"),
        _coalesce_nonzero(
            listing_text.bedrooms(name), listing_text.bedrooms(description)
        ).alias("bhk"),
        coalesce(
            listing_text.furnishing(description), listing_text.furnishing(name)
        ).alias("furnishing"),
        let(
            json_text.members(members.address, "streetAddress", "addressLocality"),
            _parse_locality,
        ).alias("locality"),
        description.alias("description"),
    )
    return when(is_valid, entity)


def _parse_locality(address: Column) -> Column:
    return before_comma(
        coalesce(
            empty_to_null(as_string(address.streetAddress)),
            as_string(address.addressLocality),
        )
    )


def _coalesce_nonzero(primary: Column, fallback: Column) -> Column:
    return coalesce(let(primary, nullifzero), fallback)


def _is_object_or_absent(home_item: Column, key: str) -> Column:
    return coalesce(
        json_text.is_object(home_item.members[key]),
        ~json_text.has_key(home_item.json, key),
    )


def _parse_coordinate(value: Column) -> Column:
    """Parse a number or numeric string; return 0 if it is missing or empty, and null for anything else."""
    raw_text = coalesce(as_string(value), value, lit(""))
    number = let(
        strip(raw_text), lambda text: when(text.rlike(DECIMAL), text)
    ).try_cast("double")
    return when((raw_text == "") | value.isin("[]", "{}", "false"), 0.0).otherwise(
        number
    )


def _parse_floor_level(value: Column) -> Column:
    """Parse an integer string or truncate a number to an int; return null for anything else."""
    integer_text = first_match(strip(as_string(value)), r"\A([+-]?[0-9]++)\z")
    return coalesce(integer_text, value).try_cast("double").try_cast("int")
