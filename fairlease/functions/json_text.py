"""Parse untrusted JSON with ``from_json`` while preserving type information.

Parsing a field as a string never fails, so one unexpected value cannot invalidate other fields, but it
makes the number 5 and the string "5" indistinguishable. ``mark_strings`` therefore prefixes every
string in a document with a marker before parsing. The first character of a field read from marked JSON
then identifies its type: the marker for a string, a brace for an object, a bracket for an array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_size,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from fairlease.functions.binding import let

_STRING_MARKER = "_"
_STRING_REST = r'((?:[^"\\]++|\\.)*+"?)'
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def mark_strings(json: Column | str) -> Column:
    """Prefix every string in the document, including keys, with the marker."""
    return regexp_replace(json, f'"{_STRING_REST}', f'"{_STRING_MARKER}$1')


def unmark_strings(marked: Column | str) -> Column:
    """Remove the markers added by ``mark_strings``."""
    return regexp_replace(marked, f'"{_STRING_MARKER}{_STRING_REST}', '"$1')


def normalize_strict_json(marked: Column) -> Column:
    """Return the document's single value in compact form, or null if the document is not strict JSON."""
    # from_json stops after the first value. To detect trailing content, require an unmarked sentinel,
    # which the document itself cannot contain, immediately after that value.
    values = from_json(
        concat(lit("["), marked, lit(',"end"]')), "array<string>", _STRICT_OPTIONS
    )
    return let(
        values, lambda parsed: when(array_position(parsed, "end") == 2, get(parsed, 0))
    )


def is_single_value(text: Column) -> Column:
    """Return whether unmarked text is exactly one strict JSON value. Assumes no unmatched closing brackets."""
    values = from_json(
        concat(lit("["), text, lit("]")), "array<string>", _STRICT_OPTIONS
    )
    return array_size(values).eqNullSafe(1)


def elements(marked: Column) -> Column:
    """Return an array's elements as marked values, or null if the value is not an array."""
    return when(is_array(marked), from_json(marked, "array<string>"))


def members(marked: Column, *keys: str) -> Column:
    """Extract the given keys of an object as a struct of marked values. Duplicate keys resolve to the last value."""
    parsed = from_json(
        when(is_object(marked), marked),
        ", ".join(f"`{_STRING_MARKER}{key}` string" for key in keys),
    )
    return parsed.cast(f"struct<{', '.join(f'`{key}`: string' for key in keys)}>")


def object_entries(marked: Column) -> Column:
    """Return an object's entries in order, each with an unmarked ``key`` and marked ``value``; empty for non-objects."""
    marked_entries = map_entries(
        from_json(when(is_object(marked), marked), "map<string, string>")
    )
    entries = transform(
        marked_entries,
        lambda entry: struct(
            as_string(entry.key).alias("key"), entry.value.alias("value")
        ),
    )
    return coalesce(entries, array())


def as_json(marked: Column) -> Column:
    """Serialize a marked value as compact, unmarked JSON."""
    return when(is_string(marked), quoted(as_string(marked))).otherwise(
        coalesce(unmark_strings(marked), lit("null"))
    )


def quoted(text: Column) -> Column:
    """Encode plain text as a JSON string, and null as ``null``."""
    return let(
        to_json(array(text)),
        lambda json_array: json_array.substr(lit(2), length(json_array) - 2),
    )


def members_except(marked: Column, *keys: str) -> Column:
    """Serialize an object's members other than ``keys`` as JSON, each with a trailing comma so more can be appended."""
    entries = F.filter(object_entries(marked), lambda entry: ~entry.key.isin(*keys))
    serialized = transform(
        entries,
        lambda entry: format_string("%s:%s,", quoted(entry.key), as_json(entry.value)),
    )
    return array_join(serialized, "")


def type_name(marked: Column) -> Column:
    """Return the value's JSON type: string, number, boolean, array, object or null."""
    return (
        when(marked.isNull(), "null")
        .when(marked.isin("true", "false"), "boolean")
        .when(is_string(marked), "string")
        .when(is_array(marked), "array")
        .when(is_object(marked), "object")
        .otherwise("number")
    )


def has_key(marked: Column, key: str) -> Column:
    """Return whether an object read from marked JSON has the key, even with a null value."""
    return marked.contains(f'"{_STRING_MARKER}{key}"') & array_contains(
        json_object_keys(marked), _STRING_MARKER + key
    )


def is_object(marked: Column) -> Column:
    """Return whether the value is an object."""
    return marked.startswith("{")


def is_array(marked: Column) -> Column:
    """Return whether the value is an array."""
    return marked.startswith("[")


def is_string(marked: Column) -> Column:
    """Return whether the value is a string."""
    return marked.startswith(_STRING_MARKER)


def as_string(marked: Column) -> Column:
    """Return the unmarked value if it is a string, otherwise null."""
    return when(is_string(marked), substr(marked, lit(len(_STRING_MARKER) + 1)))


def object_or_null(json: Column) -> Column:
    """Return unmarked JSON text unchanged if it is exactly one object, otherwise null."""
    return when(is_object(normalize_strict_json(mark_strings(json))), json)
