"""Build the current record for each flat from all portals' observations, and assign localities to wards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fairlease.operators.joins import lookup
from fairlease.operators.wards import match_ward_risk, with_ward
from fairlease.sources.scratch import materialize

HIGH_RISK_LEVELS = ("high", "very_high")

_RECENCY_ORDER = "scraped_at, listing_id"
# These structs sort by recency, so max() picks the latest observation overall, with a locality, and with coordinates.
_LATEST_STRUCTS = {
    "latest": f"struct({_RECENCY_ORDER}, city, bhk, area_sqft, price, rent_per_sqft)",
    "named": f"if(locality is null, null, struct({_RECENCY_ORDER}, locality))",
    "pinned": f"if(lat is null or lng is null, null, struct({_RECENCY_ORDER}, lat, lng))",
}


def get_latest_flat_records(observations: DataFrame) -> DataFrame:
    """Return one row per ``flat_id`` from cleaned observations that include ``scraped_at``.

    Attributes come from the latest observation, with ties broken by the highest ``listing_id``. Locality and
    coordinates use the latest non-null values. The best price is the lowest of each source's latest price.
    Both steps are aggregations, so partial aggregation limits skew from flats with many observations.
    """
    latest_by_source = observations.groupBy("flat_id", "source").agg(
        *[
            expr(f"max({struct_sql}) as {name}")
            for name, struct_sql in _LATEST_STRUCTS.items()
        ],
        expr("count(*) as n_sightings"),
        expr("min(scraped_at) as first_seen"),
    )
    flats = latest_by_source.groupBy("flat_id").agg(
        *[F.max(name).alias(name) for name in _LATEST_STRUCTS],
        expr("sum(n_sightings) as n_sightings"),
        expr("count(*) as n_sources"),
        expr("min(struct(latest.price, source)) as best"),
        expr("min(first_seen) as first_seen"),
    )
    return flats.selectExpr(
        "flat_id",
        "latest.*",
        "named.locality",
        "pinned.lat",
        "pinned.lng",
        "n_sightings",
        "n_sources",
        "best.price as best_price",
        "best.source as best_source",
        "first_seen",
    ).withColumnRenamed("scraped_at", "last_seen")


def with_locality_zones(
    listings: DataFrame, localities: DataFrame, wards: DataFrame, ward_risk: DataFrame
) -> DataFrame:
    """Add each locality's majority ward and flood exposure, based on its listings that match a ward.

    The zone columns are null unless one ward contains more than half of the matched listings. ``high_risk_share``
    is the fraction of matched listings whose ward risk is in ``HIGH_RISK_LEVELS``. Listings are pre-aggregated by
    locality and ward before any shuffle.
    """
    ward_counts = (
        with_ward(listings.select("locality", "lat", "lng"), wards)
        .groupBy("locality", "ward_id")
        .count()
    )
    risks = materialize(match_ward_risk(wards, ward_risk), "ward_risks")
    exposure = (
        lookup(materialize(ward_counts, "placed"), risks, ["ward_id"], "inner")
        .groupBy("locality")
        .agg(
            expr("sum(count) as n_placed"),
            expr("count(*) as n_wards"),
            expr(
                "if(2 * max(count) > sum(count), max_by(struct(ward_id, ward_label, flood_risk), count), null) as zone"
            ),
            expr(
                f"sum(if(flood_risk in {HIGH_RISK_LEVELS}, count, 0)) / sum(count) as high_risk_share"
            ),
        )
    )
    enriched = localities.join(exposure, "locality", "left").fillna(
        0, ["n_placed", "n_wards"]
    )
    return enriched.select(
        *localities.columns, "n_placed", "n_wards", "zone.*", "high_risk_share"
    )
