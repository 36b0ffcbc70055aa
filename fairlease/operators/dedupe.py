"""Deduplicate listings by exact key and track the current state of each ad."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fairlease.operators.joins import prune_to_batch_keys
from fairlease.operators.ordering import first_per_key
from fairlease.schemas import LISTING

HAS_URL = "url is not null and url != ''"


def listing_key() -> Column:
    """Build a listing's deduplication key: its URL, falling back to its coordinates and price."""
    # Adding 0 turns -0.0 into 0.0; they are the same coordinate but would cast to different strings.
    position_and_price = "string(array(string(nanvl(lat, null) + 0), string(nanvl(lng, null) + 0), string(price)))"
    return expr(f"if({HAS_URL}, concat('url ', url), {position_and_price})")


def deduplicate_listings(raw: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``listing_id`` per listing key, and add the key's row count as ``n_seen``."""
    keyed = raw.select(listing_key().alias("key"), "listing_id", *LISTING.names)
    return first_per_key(keyed, ["key"], "listing_id", expr("count(*) as n_seen")).drop(
        "key"
    )


def find_new_listings(crawl: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the listings in a stored ``crawl`` whose URL is not in ``existing``."""
    return crawl.join(
        prune_to_batch_keys(existing.select("url"), crawl, "url").distinct(),
        "url",
        "left_anti",
    )


def build_ad_states(observations: DataFrame) -> DataFrame:
    """Aggregate observations into one state per ad URL, ignoring duplicates and rows without a URL."""
    projected = observations.filter(HAS_URL).select(
        "listing_id", "scraped_at", "url", "locality", "price", "area_sqft"
    )
    partial_states = projected.distinct().selectExpr(
        "url",
        "struct(scraped_at, listing_id, price) as earliest",
        "struct(scraped_at, listing_id, locality, price, area_sqft) as latest",
        "1L as n_sightings",
    )
    return merge_ad_states(partial_states)


def merge_ad_states(states: DataFrame) -> DataFrame:
    """Merge per-batch states into one state per ad. The result does not depend on batch order."""
    return states.groupBy("url").agg(
        expr("min(earliest) as earliest"),
        expr("max(latest) as latest"),
        expr("sum(n_sightings) as n_sightings"),
    )


def flatten_ad_states(states: DataFrame) -> DataFrame:
    """Flatten ad states into the latest values, the first price, and first-seen and last-seen timestamps."""
    return states.selectExpr(
        "url",
        "latest.listing_id",
        "latest.locality",
        "latest.price",
        "latest.area_sqft",
        "earliest.price as first_price",
        "earliest.scraped_at as first_seen",
        "latest.scraped_at as last_seen",
        "n_sightings",
    )
