"""Map locality spelling variants to canonical names, so that fewer localities have only one listing."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
)

from fairlease.functions.geo import haversine_km
from fairlease.functions.text import normalize_place_name
from fairlease.operators.components import connected_components
from fairlease.operators.joins import lookup
from fairlease.operators.proximity import HAS_VALID_COORDINATES
from fairlease.sources.scratch import materialize

# Abbreviations in place names. Single letters are expanded only at the end of a name.
ABBREVIATIONS = {
    "rd": "road",
    "ngr": "nagar",
    "blk": "block",
    "sec": "sector",
    "ph": "phase",
    "col": "colony",
    "mkt": "market",
    "extn": "extension",
}
COMPASS_POINTS = {"e": "east", "w": "west", "n": "north", "s": "south"}
# Words that start a landmark suffix, such as "near the station".
LANDMARK_WORDS = ("behind", "beside", "near", "next to", "opp", "opposite")

# Maps accented Latin letters to their unaccented equivalents.
_ACCENT_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
}
# Designators that distinguish similarly named localities, as in Sector 5A, Block B and Phase II.
_DESIGNATOR_PATTERN = r"[0-9]+(?:[a-z]\b)?|\b(?:[a-z]|[ivx]+)\b"
# Below this length, a one-letter difference is more likely a different name than a typo.
_MIN_TYPO_NAME_LENGTH = 5
_NAME_KEYS = ("city", "name", "whole_name")


def normalize_name(text: Column | str, keep_suffix: bool = False) -> Column:
    """Lowercase a name, remove accents and punctuation, and expand abbreviations.

    Unless ``keep_suffix`` is set, also drop any suffix that starts with a comma, newline or landmark word.
    """
    name = translate(
        lower(text), "".join(_ACCENT_MAP) + "'’", "".join(_ACCENT_MAP.values())
    )
    if not keep_suffix:
        name = regexp_replace(
            name,
            rf"(?sU)(?<=\S)(?:\s*+,|\s*?\n|\s++(?:{'|'.join(LANDMARK_WORDS)})\b).*",
            "",
        )
    name = trim(
        regexp_replace(
            replace(name, lit("&"), lit(" and ")), r"[^\p{L}\p{M}\p{N}]++", " "
        )
    )
    for abbreviation, word in ABBREVIATIONS.items():
        name = regexp_replace(name, rf"\b{abbreviation}\b", word)
    for letter, word in COMPASS_POINTS.items():
        name = regexp_replace(name, f"(?<= ){letter}$", word)
    return name


def merge_spellings(
    raw_listings: DataFrame, max_km: float = 3.0, min_count_ratio: float = 5.0
) -> DataFrame:
    """Map each city's cleaned locality names to a ``canonical_locality``.

    Names are merged when they are equal after ``normalize_name`` (``rule`` "format"), or when a rare
    name is one edit away from a more frequent one (``rule`` "typo"). A change to a number or block
    letter is never a typo. A name is rare if the other has at least ``min_count_ratio`` times as many
    listings, or if it has a single listing and both have coordinates. For typo matches and matches
    that drop a suffix, the two names' centroids, where known, must be within ``max_km`` of each other.
    The most frequent spelling in each merged group is the canonical one.
    """
    spellings = materialize(_count_spellings(raw_listings), "spellings")
    names = spellings.groupBy(*_NAME_KEYS).agg(
        expr("min(first_id) as node"),
        expr("sum(n_listings) as n"),
        expr("try_divide(sum(lat_sum), sum(n_pins)) as lat"),
        expr("try_divide(sum(lng_sum), sum(n_pins)) as lng"),
    )
    names = materialize(names, "names")
    format_edges = materialize(
        _format_variant_edges(names, max_km).filter("a != b"), "shortenings"
    )
    # Drop typo edges from names that are already a format variant of another, or they would link unrelated names.
    typo_edges = _typo_edges(names, max_km, min_count_ratio).join(
        format_edges, "a", "left_anti"
    )
    components = connected_components(format_edges.union(typo_edges))
    groups = names.join(components, "node", "left").selectExpr(
        *_NAME_KEYS, "coalesce(component, node) as merged"
    )
    grouped = lookup(spellings, materialize(groups, "groups"), _NAME_KEYS)
    sort_key = "struct(-n_listings, -length(name), length(locality), locality)"
    canonical_names = grouped.groupBy("merged").agg(
        expr(f"min_by(struct(locality, name, whole_name), {sort_key}) as leader"),
        expr("sum(n_listings) as canonical_n_listings"),
    )
    rule_sql = """case
        when locality = leader.locality then 'kept'
        when name = leader.name or whole_name = leader.whole_name then 'format'
        else 'typo'
    end"""
    return lookup(
        grouped, materialize(canonical_names, "leaders"), ["merged"]
    ).selectExpr(
        "city",
        "locality",
        "n_listings",
        "leader.locality as canonical_locality",
        "canonical_n_listings",
        f"{rule_sql} as rule",
    )


def with_canonical_locality(listings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace ``locality`` in normalised listings with its canonical spelling from ``merge_spellings``."""
    replacements = mapping.filter("rule != 'kept'").select(
        "city", "locality", "canonical_locality"
    )
    joined = lookup(
        listings, materialize(replacements, "respellings"), ["city", "locality"]
    )
    return joined.withColumn(
        "locality", coalesce("canonical_locality", "locality")
    ).select(listings.columns)


def _count_spellings(raw_listings: DataFrame) -> DataFrame:
    counts = raw_listings.groupBy(
        "city", normalize_place_name("locality").alias("locality")
    ).agg(
        expr("min(listing_id) as first_id"),
        expr("count(*) as n_listings"),
        expr(f"count_if({HAS_VALID_COORDINATES}) as n_pins"),
        expr(f"sum(if({HAS_VALID_COORDINATES}, lat, null)) as lat_sum"),
        expr(f"sum(if({HAS_VALID_COORDINATES}, lng, null)) as lng_sum"),
    )
    base_name, full_name = (
        coalesce(nullif(normalize_name("locality", keep_suffix), lit("")), "locality")
        for keep_suffix in (False, True)
    )
    return counts.filter("locality is not null").withColumns(
        {"name": base_name, "whole_name": full_name}
    )


def _format_variant_edges(names: DataFrame, max_km: float) -> DataFrame:
    """Build edges between names that match in full, or that match without their suffixes and are within ``max_km``.

    When coordinates are missing, a suffixed name links only to the base name, never to one with a different suffix.
    """
    variants = names.selectExpr(
        "city",
        "explode(array_distinct(array(name, whole_name))) as form",
        "struct(name = whole_name as is_bare, n, whole_name, node, lat, lng) as own",
    )
    return (
        variants.join(
            variants.groupBy("city", "form").agg(expr("max(own) as rival")),
            ["city", "form"],
        )
        .withColumn("km", haversine_km("own.lat", "own.lng", "rival.lat", "rival.lng"))
        .filter(
            f"own.whole_name = rival.whole_name or coalesce(km <= {max_km}, rival.is_bare)"
        )
        .selectExpr("own.node as a", "rival.node as b")
    )


def _typo_edges(names: DataFrame, max_km: float, min_count_ratio: float) -> DataFrame:
    """Build an edge from each misspelt name to its most frequent eligible correction.

    A name is first compared only with the most frequent variant of each spelling one edit away. That spelling's other
    variants, which differ by suffix, are checked only if the most frequent one fails the distance check.
    """
    variants = names.filter(f"length(name) >= {_MIN_TYPO_NAME_LENGTH}").selectExpr(
        "city",
        "name",
        "struct(n, length(name) as letters, name, node, lat, lng) as own",
    )
    most_frequent = variants.groupBy("city", "name").agg(F.max("own").alias("own"))
    distance_km = haversine_km("own.lat", "own.lng", "rival.lat", "rival.lng")
    is_rare = expr(f"own.n * {min_count_ratio} <= rival.n")
    is_singleton = expr("own.n = 1 and own.lat is not null")
    is_match = (
        expr("own < rival")
        & coalesce(distance_km <= max_km, lit(True))
        & (is_rare | is_singleton & distance_km.isNotNull())
    )

    candidates = lookup(
        variants,
        materialize(_single_edit_pairs(most_frequent), "slips"),
        ["city", "name"],
        "inner",
    )
    unmatched = candidates.filter(
        expr("own < rival") & (is_rare | is_singleton) & ~is_match
    ).selectExpr("city", "rival.name", "own")
    fallbacks = lookup(
        variants.withColumnRenamed("own", "rival"),
        materialize(unmatched, "far"),
        ["city", "name"],
        "inner",
    )
    return (
        candidates.unionByName(fallbacks)
        .filter(is_match)
        .groupBy(expr("own.node as a"))
        .agg(expr("max(rival).node as b"))
    )


def _single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Pair each ``name`` with every candidate (``rival``) in the same city that is one edit or transposition away.

    Such names are equal after deleting at most one character from each, so the deletion variants serve as join keys.
    The number of names per key is bounded by the number of ways to reinsert a character.
    """
    deletion_hashes = "transform(sequence(1, length(name) + 1), gap -> xxhash64(designation, overlay(name, '', gap, 1)))"
    with_designators = spellings.withColumn(
        "designation", regexp_extract_all("name", lit(_DESIGNATOR_PATTERN), 0)
    )
    variants = with_designators.selectExpr(
        "city", f"explode(array_distinct({deletion_hashes})) as form", "own as rival"
    )
    is_anagram = "sort_array(split(name, '')) = sort_array(split(rival.name, ''))"
    return (
        variants.selectExpr("city", "form", "rival.name")
        .join(variants, ["city", "form"])
        .filter(
            f"name != rival.name and levenshtein(name, rival.name, 2) = if({is_anagram}, 2, 1)"
        )
        .drop("form")
    )
