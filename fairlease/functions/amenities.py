"""Extract building age, lift, parking and balcony features from listing descriptions.

An unmentioned feature is treated as unknown: it is true if the text affirms it, false if the text
negates it, and null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    coalesce,
    exists,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from fairlease.functions.binding import let

# Keyword patterns for each amenity.
LIFT = r"lifts?|elevators?"
BALCONY = r"balcon(?:y|ies)|sit[- ]?outs?|verandah?s?|private\s+terrace"
PARKING = r"parking|car\s*(?:parks?|ports?)|garages?"

# Negation cues that precede or follow an amenity.
_NEGATION_PREFIX = (
    r"no|not|without|lacks?|lacking|neither|nor|(?:does|do|is|are|has|have)n['’]?t"
)
_NEXT_LABEL = r"\w+(?: \w+)?\s*[:=]"
_NEGATION_SUFFIX = (
    rf"[:=?-]\s*(?:no|none|nil)\b\s*(?:[.,;|\n]|\z|{_NEXT_LABEL})"
    r"|(?:[:=-]\s*|is\s+|are\s+)?(?:(?:not|(?:is|are)n['’]?t)\s+(?:available|included|provided)|unavailable)"
)
# Filler words allowed between a negation and its amenity, as in "does not have any covered parking".
_FILLER = r"(?:(?:an?|any|have|got|offer|come\s+with|own|car|covered|reserved|private|separate|working)\s+){0,4}"
# Items and conjunctions of a negated list such as "no lift, power backup or balcony". Commas alone don't form one.
_KNOWN_AMENITIES = (
    rf"{LIFT}|{BALCONY}|{PARKING}|gym|pool|garden|security|power\s+back-?up"
)
_OR = r"(?:,?\s+n?or\s+|\s*/\s*)"

_COVERED_PARKING = rf"(?:covered|stilt|basement|underground|podium)\s+(?:car\s+)?(?:{PARKING})|garages?|car\s*ports?"
_STREET_PARKING = (
    rf"(?<!off[- ])(?:street|road\s*side)\s+(?:{PARKING})"
    rf"|(?:{PARKING})\s+(?:is\s+)?(?:only\s+)?on\s+the\s+(?:street|road)"
)

# Nouns an age must refer to, to avoid matching the ages of children or furniture.
_BUILDING = r"(?:building|property|tower|block|society|complex|construction|house|flat|apartment)"
_YEARS = r"(?:years?|yrs?)"
_YEARS_OLD = rf"[0-9]+(?:\.[0-9]+)?[\s-]*{_YEARS}[\s-]+old"
_AGE_QUALIFIER = r"(?:(?:about|around|over|just|only)\s+)?"
_AGE = (
    rf"(?:(?:built|constructed|completed)\s+{_AGE_QUALIFIER}(?=[0-9]+\s*{_YEARS}\s+ago)"
    rf"|(?:{_BUILDING}\s+age|age\s+of\s+(?:the\s+)?{_BUILDING})\s*(?:is\s+|[:-]\s*)?"
    rf"|{_BUILDING}(?:\s+is|\s*[:,-])\s+{_AGE_QUALIFIER}(?={_YEARS_OLD})"
    rf"|(?<![0-9]\.)(?={_YEARS_OLD}\s+(?:residential\s+)?{_BUILDING}))"
    r"([0-9]{1,3})(?![0-9])"
)
_NEW_BUILDING = r"newly\s+(?:built|constructed)|new\s+construction|brand[- ]new\s+(?:building|tower|block)"


def has_amenity(text: Column, amenity: str) -> Column:
    """Return true if the amenity is mentioned, false if any mention is negated, and null if it is unmentioned."""
    target_pattern = _non_label_pattern(amenity)
    item_pattern = _non_label_pattern(f"{amenity}|{_KNOWN_AMENITIES}")
    # Match each negated list once, regardless of its length, then split it on "or".
    list_pattern = rf"(?iU)\b(?:{_NEGATION_PREFIX})\s+({item_pattern}(?:(?:{_OR}|,\s*){item_pattern})*+{_OR}?)"

    def is_negated_in_part(part: Column, index: Column, n_parts: Column) -> Column:
        return part.rlike(rf"(?iU)\A{target_pattern}") | (
            (index == 0) & (n_parts > 1) & part.rlike(rf"(?iU),\s*{target_pattern}")
        )

    def is_negated_in_list(parts: Column) -> Column:
        return array_max(
            transform(
                parts, lambda part, index: is_negated_in_part(part, index, size(parts))
            )
        )

    negated_lists = transform(
        regexp_extract_all(text, lit(list_pattern), 1),
        lambda match: split(match, f"(?iU){_OR}"),
    )
    is_negated = exists(negated_lists, is_negated_in_list) | text.rlike(
        rf"(?iU)\b(?:{amenity})\s*(?:{_NEGATION_SUFFIX})"
    )
    return when(_contains_words(text, amenity), ~is_negated)


def parse_parking_type(text: Column) -> Column:
    """Return the best parking type offered (covered, unspecified, street, none), or null if it is unmentioned."""

    def classify_parking(off_street_text: Column) -> Column:
        on_site_type = when(
            _contains_words(off_street_text, _COVERED_PARKING), "covered"
        ).otherwise("unspecified")
        fallback_type = when(has_amenity(text, _STREET_PARKING), "street").otherwise(
            "none"
        )
        return when(has_amenity(off_street_text, PARKING), on_site_type).otherwise(
            fallback_type
        )

    return when(
        _contains_words(text, PARKING),
        let(
            regexp_replace(text, rf"(?iU)\b(?:{_STREET_PARKING})\b", "street"),
            classify_parking,
        ),
    )


def parse_building_age_years(text: Column) -> Column:
    """Parse the age from "a 13-year-old tower", "built about 16 years ago" or "building age: 4"; 0 if newly built."""
    explicit_age = regexp_extract(text, rf"(?iU)\b{_AGE}", 1).try_cast("int")
    return coalesce(explicit_age, when(_contains_words(text, _NEW_BUILDING), 0))


def _non_label_pattern(pattern: str) -> str:
    """An amenity that is itself a label, as in "Lift: No Parking: Yes", is not what a "no" before it refers to."""
    return rf"{_FILLER}(?:{pattern})\b(?!\s*[:=])"


def _contains_words(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?iU)\b(?:{pattern})\b")
