"""Extract prices, sizes, floors and amenities from listing text.

Every pattern starts only at the beginning of a number and never backtracks, so the cost is linear
in the length of the text. The leftmost match is used.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from fairlease.functions.binding import let
from fairlease.functions.text import empty_to_null, first_match, strip

THOUSAND = 1_000
LAKH = 100_000
CRORE = 10_000_000

_OPTIONAL_SPACE = r"\p{IsWhite_Space}*+"
_NUMBER = r"([0-9](?<![0-9]{2})[0-9]*+)"
_BEDROOMS = f"{_NUMBER}{_OPTIONAL_SPACE}(?:BHK|bhk|bed)"
_AREA = rf"(?i)(?=[0-9,])(?<![0-9,]),*+([0-9][0-9,]*+){_OPTIONAL_SPACE}(?:sq\.?{_OPTIONAL_SPACE}ft|square feet)"
_FLOOR_OF_TOTAL = f"{_NUMBER}{_OPTIONAL_SPACE}(?:of|/){_OPTIONAL_SPACE}([0-9]++)"
_NTH_FLOOR = f"(?i){_NUMBER}{_OPTIONAL_SPACE}(?:st|nd|rd|th)?{_OPTIONAL_SPACE}floor"
_STOREYS = f"(?i){_NUMBER}-stor"


def price(text: Column | str) -> Column:
    """Parse text such as "₹45,000", "45k", "1.2 Lakh" or "2 Cr" into a struct of ``price`` and ``price_unit``.

    The price is in whole rupees, or null if it cannot be parsed. Prices in crores are treated as sale totals.
    """

    def parse_price(normalized: Column) -> Column:
        in_lakhs = normalized.contains("lakh") | (
            normalized.contains(" l") & ~normalized.contains("floor")
        )
        factor = (
            when(normalized.contains("cr"), CRORE)
            .when(in_lakhs, LAKH)
            .when(normalized.contains("k"), THOUSAND)
            .otherwise(1)
        )
        amount = first_match(normalized, "[0-9.]+", 0).try_cast("double") * factor
        return let(
            amount, lambda rupees: build_price_struct(rupees, normalized.contains("cr"))
        )

    def build_price_struct(rupees: Column, in_crores: Column) -> Column:
        fits_bigint = rupees < 2.0**63
        unit = when(fits_bigint & in_crores, "total").otherwise("per_month")
        return struct(
            when(fits_bigint, rupees).cast("bigint").alias("price"),
            unit.alias("price_unit"),
        )

    return let(lower(strip(translate(text, ",₹", ""))), parse_price)


def bedrooms(text: Column | str) -> Column:
    """Extract the number before "BHK", "bhk" or "bed"."""
    return first_match(text, _BEDROOMS).try_cast("int")


def area_sqft(text: Column | str) -> Column:
    """Extract the number before "sq ft", "sq. ft", "sqft" or "square feet"."""
    digits = replace(first_match(text, _AREA), lit(","))
    return let(digits.try_cast("double"), lambda area: when(area < float("inf"), area))


def floor(text: Column | str) -> Column:
    """Extract the floor number from "5 of 12" or "5/12", falling back to "5th floor"."""
    pattern = rf"(?s)\A(?:.*?{_FLOOR_OF_TOTAL}|.*?{_NTH_FLOOR})?.*+"
    return empty_to_null(regexp_replace(text, pattern, "$1$3")).try_cast("int")


def total_floors(text: Column | str) -> Column:
    """Extract the building's floor count from "5 of 12" or "5/12"."""
    return first_match(text, _FLOOR_OF_TOTAL, 2).try_cast("int")


def parse_storeys(text: Column | str) -> Column:
    """Extract the building's floor count from text such as "a 39-storey tower"."""
    return first_match(text, _STOREYS).try_cast("int")


def furnishing(text: Column) -> Column:
    """semi-furnished, unfurnished or furnished, whichever is hinted at first in that order."""
    return (
        when(text.rlike("(?i)semi"), "semi-furnished")
        .when(text.rlike("(?i)unfurnished"), "unfurnished")
        .when(text.rlike("(?i)furnished"), "furnished")
    )
