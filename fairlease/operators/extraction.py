"""Extract listings from stored result pages and free text.

Only the extracted fields are shuffled, never the page HTML. Pages and texts that are stored
more than once are deduplicated during extraction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from fairlease.functions import amenities, json_text, listing_text, markup
from fairlease.functions.binding import let
from fairlease.operators.joins import lookup
from fairlease.operators.ordering import first_per_key, with_running_total
from fairlease.schemas import EXTRACTED_LISTINGS
from fairlease.sources.scratch import materialize

DEFAULT_SOURCE = "portal_a"


def parse_prices(texts: DataFrame) -> DataFrame:
    """Parse ``price`` and ``price_unit`` from each ad's ``price_text``."""
    return texts.select(
        "text_id", inline(F.array(listing_text.price("price_text")))
    ).distinct()


def parse_descriptions(texts: DataFrame) -> DataFrame:
    """Parse bedrooms, area, floor, total floors and furnishing from each ad's ``description``."""
    text = col("description")
    return texts.select(
        "text_id",
        listing_text.bedrooms(text).alias("bhk"),
        listing_text.area_sqft(text).alias("area_sqft"),
        listing_text.floor(text).alias("floor"),
        listing_text.total_floors(text).alias("total_floors"),
        listing_text.furnishing(text).alias("furnishing"),
    ).distinct()


def parse_amenities(texts: DataFrame) -> DataFrame:
    """Parse building age, lift, parking and balcony from each ad's ``description``."""
    return with_amenities(texts.select("text_id", "description")).distinct()


def with_amenities(ads: DataFrame) -> DataFrame:
    """Replace ``description`` with the amenities parsed from it. Street parking does not count as ``has_parking``."""
    text = col("description")
    parsed = ads.select(
        *ads.drop("description").columns,
        amenities.parse_building_age_years(text).alias("building_age_years"),
        amenities.has_amenity(text, amenities.LIFT).alias("has_lift"),
        amenities.has_amenity(text, amenities.BALCONY).alias("has_balcony"),
        amenities.parse_parking_type(text).alias("parking_kind"),
    )
    return parsed.withColumn(
        "has_parking", expr("parking_kind in ('covered', 'unspecified')")
    )


def extract_cards(pages: DataFrame) -> DataFrame:
    """Extract card fields, keeping the last card per page and URL."""
    return _last_per_url(pages, markup.cards("html"))


def extract_items(pages: DataFrame) -> DataFrame:
    """Extract the structured-data items that describe a home, with their positions in the page."""
    homes = pages.select(
        "page_id", _explode_with_position(markup.extract_home_items("html"), "home")
    ).select("page_id", "place", "home.*")
    items = homes.filter("place is not null").select(
        "page_id",
        "block_no",
        "item_no",
        json_text.as_string(col("members.url")).alias("url"),
        json_text.as_string(col("members.name")).alias("name"),
        json_text.unmark_strings("json").alias("item_json"),
    )
    return items.distinct()


def extract_entities(pages: DataFrame) -> DataFrame:
    """Extract typed entity fields, keeping the last valid item per page and URL."""
    return _last_per_url(pages, markup.entities("html"), "description")


def page_listings(pages: DataFrame) -> DataFrame:
    """Merge cards and entities into one row per page and URL. Card values take precedence."""
    return extract_listings_without_shuffle(pages).distinct()


def extract_listings_without_shuffle(pages: DataFrame, *extra_fields: str) -> DataFrame:
    """Return ``page_listings`` plus the entity's ``extra_fields`` without a shuffle. Duplicate pages yield duplicate rows."""
    paired = pages.select(
        "page_id",
        "city_slug",
        _explode_with_position(_pair_cards_with_entities(), "ad"),
    ).select("*", "ad.*")
    merged = paired.selectExpr(
        "page_id",
        "city_slug",
        "url",
        "coalesce(card.locality, entity.locality) as locality",
        "coalesce(nullif(card.bhk, 0), entity.bhk) as bhk",
        "card.price",
        "coalesce(nullif(card.area_sqft, 0), entity.area_sqft) as area_sqft",
        "entity.floor",
        "entity.total_floors",
        "coalesce(card.furnishing, entity.furnishing) as furnishing",
        "entity.lat",
        "entity.lng",
        "card is not null as has_card",
        "entity is not null as has_entity",
        *[f"entity.{name}" for name in extra_fields],
    )
    return merged.filter("bhk != 0 or price != 0")


def with_city(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """Look up ``city`` by ``city_slug`` and use it as the fallback for a missing locality."""
    return lookup(listings, cities, ["city_slug"]).withColumn(
        "locality", expr("coalesce(locality, city)")
    )


def as_raw_listings(
    listings: DataFrame, source: str = DEFAULT_SOURCE, kept: Sequence[str] = ()
) -> DataFrame:
    """Convert page listings to the raw listing schema, retaining the source page and the ``kept`` columns."""
    return listings.withColumns(
        {
            "source": lit(source),
            "price_unit": lit("per_month"),
            "deposit": expr("bigint(null)"),
            "floor": expr("double(floor)"),
            "scraped_locality": col("locality"),
            "location_exact": expr("lat is not null"),
        }
    ).select(*EXTRACTED_LISTINGS.names, *kept)


def extract_listings(
    pages: DataFrame,
    cities: DataFrame,
    source: str = DEFAULT_SOURCE,
    described: bool = False,
) -> DataFrame:
    """Extract one raw listing per URL from the first page it appears on. Set ``described`` to include ``description``."""
    extra_fields = ["description"] if described else []
    deduplicated = first_per_key(
        extract_listings_without_shuffle(pages, *extra_fields).drop(
            "has_card", "has_entity"
        ),
        ["url"],
        "page_id",
    )
    return as_raw_listings(with_city(deduplicated, cities), source, extra_fields)


def crawl_progress(pages: DataFrame) -> DataFrame:
    """Count each page's listings and those not seen on an earlier page, with a running total of new listings."""
    page_urls = materialize(
        extract_listings_without_shuffle(pages).select("page_id", "url").distinct(),
        "found",
    )
    first_seen = page_urls.groupBy("url").agg(expr("min(page_id) as page_id"))
    page_metadata = pages.selectExpr(
        "page_id",
        "struct(city_slug, page_no, coalesce(html, '') = '' as failed) as page",
    )
    counts = (
        page_urls.selectExpr("page_id", "1 as found", "0 as new")
        .union(first_seen.selectExpr("page_id", "0", "1"))
        .groupBy("page_id")
        .agg(expr("sum(found) as n_found"), expr("sum(new) as n_new"))
    )
    progress = (
        page_metadata.distinct()
        .join(counts, "page_id", "left")
        .select("page_id", "page.*", "n_found", "n_new")
    )
    progress = materialize(progress.fillna(0, ["n_found", "n_new"]), "progress")
    return with_running_total(progress, "page_id", "n_new", "n_total")


def _pair_cards_with_entities() -> Column:
    """Pair the last ``card`` and last ``entity`` for each ``url`` on a page. Sorting makes them adjacent."""

    def build_entry(record: Column, position: Column, is_entity: bool) -> Column:
        card, entity = (lit(None), record) if is_entity else (record, lit(None))
        key = struct(record.url.alias("url"), lit(is_entity).alias("is_entity"))
        return struct(
            key.alias("kind"),
            position.alias("place"),
            card.alias("card"),
            entity.alias("entity"),
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: (entry.kind.url != "")
            & ~entry.kind.eqNullSafe(get(sorted_entries, index + 1).kind),
        )

    def pair_adjacent_entries(sorted_entries: Column) -> Column:
        def build_pair(entry: Column, index: Column) -> Column:
            url = entry.kind.url
            previous_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            card = when(previous_entry.kind.url == url, previous_entry.card).otherwise(
                entry.card
            )
            ad = struct(
                url.alias("url"), card.alias("card"), entry.entity.alias("entity")
            )
            return when(~url.eqNullSafe(next_entry.kind.url), ad)

        return array_compact(transform(sorted_entries, build_pair))

    entries = concat(
        transform(
            markup.cards("html"),
            lambda card, position: build_entry(card, position, False),
        ),
        transform(
            markup.entities("html"),
            lambda entity, position: build_entry(entity, position, True),
        ),
    )
    return let(let(sort_array(entries), keep_last_per_key), pair_adjacent_entries)


def _explode_with_position(array: Column, alias: str) -> Column:
    """Explode an array, with each element's position as ``place``. An empty array yields a row of nulls."""
    # The outer variant keeps Spark from evaluating the array a second time to filter out empty arrays.
    return posexplode_outer(array).alias("place", alias)


def _last_per_url(pages: DataFrame, ads: Column, *drop_columns: str) -> DataFrame:
    exploded = (
        pages.select("page_id", _explode_with_position(ads, "ad"))
        .select("page_id", "place", "ad.*")
        .drop(*drop_columns)
    )
    return first_per_key(
        exploded.filter("url != ''"), ["page_id", "url"], "-place"
    ).drop("place")
