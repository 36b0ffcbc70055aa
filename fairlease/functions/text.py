"""Unicode-aware trimming and casing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    col,
    get,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_extract_all,
    substring,
    substring_index,
    transform,
    upper,
    when,
)

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0"
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_AND_SEPARATOR = f"[{_CASED}]++[^{_CASED}]*+|[^{_CASED}]++"
_NORMALIZED_LABEL = r"\A[a-z-]++\z"
_NORMALIZED_NAME = r"\A[A-Z][a-z]*+(?:[ -@]++(?:[A-Z][a-z]*+)?)*+(?<! )\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    # Unlike nullif, this evaluates the input only once, regardless of where the expression is used.
    return get(array_remove(array(text), ""), 0)


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. No match returns null, which is much cheaper to cast than an empty string."""
    return empty_to_null(regexp_extract(text, pattern, group))


def title_case(text: Column | str) -> Column:
    """Uppercase each letter not preceded by a cased letter, and lowercase the rest.

    "d'ab 5a" becomes "D'Ab 5A", whereas ``initcap`` treats only spaces as word boundaries.
    """
    words = regexp_extract_all(lower(text), lit(_WORD_AND_SEPARATOR), 0)
    return array_join(
        transform(
            words, lambda word: overlay(word, upper(substring(word, 1, 1)), 1, 1)
        ),
        "",
    )


def label(text: Column | str) -> Column:
    """Trim and lowercase a category label. Return null if it is blank."""
    return _normalize_if_needed(
        text, _NORMALIZED_LABEL, lower(empty_to_null(strip(text)))
    )


def normalize_place_name(text: Column | str) -> Column:
    """Trim and title-case a place name for use as a join key. Return null if it is blank."""
    return _normalize_if_needed(
        text, _NORMALIZED_NAME, title_case(empty_to_null(strip(text)))
    )


def before_comma(text: Column | str) -> Column:
    """Return the trimmed part of an address before the first comma, or null if it is blank."""
    return empty_to_null(strip(substring_index(text, ",", 1)))


def _normalize_if_needed(
    text: Column | str, normalized_pattern: str, normalized_text: Column
) -> Column:
    """Skip normalization for values that match the pattern. Most do, and the check is much cheaper than normalizing."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(normalized_pattern), text).otherwise(normalized_text)
