"""Turning chat records of many layouts into canonical turns, with built-in functions only.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``. Each
fingerprint is matched once against the declared layouts, and then selects the mapping of all the
records that have it. A new dataset needs a ``Layout``, not code.

*Records* are DataFrames of ``conv_id`` and ``record``, a variant; see ``json_records`` and ``typed_records``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    inline,
    lit,
    map_entries,
    monotonically_increasing_id,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql import types

from fairlease.operators.joins import lookup
from fairlease.sources.scratch import materialize

# Records are walked in this many strides of this many levels, which is deeper than a variant can be nested.
_STRIDES = 32
_PLAIN_TYPES = (
    types.StringType,
    types.NumericType,
    types.BooleanType,
    types.BinaryType,
    types.DateType,
    types.VariantType,
)


@dataclass(frozen=True)
class TurnSource:
    """Where a record holds a turn.

    ``text`` is the path of what is said; the non-empty fields ``then`` follow it after blank lines.
    The speaker is the fixed ``role`` or stands at ``role_path``. With ``each``, the path of a list,
    every element gives a turn and the other paths start at the element. An ``optional`` turn is
    left out if it has no text.
    """

    text: str
    role: str = ""
    role_path: str | None = None
    then: tuple[str, ...] = ()
    each: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """The turns of one kind of record, in order.

    ``roles`` renames speakers. ``turn_path`` is for datasets with a record per turn, and holds its number. In
    other datasets, the records of one conversation go by their number at ``record_path``, or else as they are stored.
    """

    name: str
    sources: tuple[TurnSource, ...]
    roles: Mapping[str, str] = field(default_factory=dict)
    turn_path: str | None = None
    record_path: str = "turn"

    @property
    def required_paths(self) -> list[str]:
        """The paths by which the layout is recognised."""
        return [
            f"{source.each}[].{path}" if source.each else path
            for source in self.sources
            for path in (source.text, source.role_path)
            if path and not source.optional
        ]


class CanonicalTurns(NamedTuple):
    """``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The ``unmatched`` records fit no layout.

    Where a record holds several turns, ``turn`` counts within it, and ``of_record`` has the record's ``number`` and
    its stored ``position``, which breaks ties.
    """

    turns: DataFrame
    unmatched: DataFrame


_SYSTEM = TurnSource("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Common dataset layouts. The first one whose paths a record has is its layout.
LAYOUTS = (
    Layout("turn_rows", (TurnSource("text", role_path="role"),), turn_path="turn"),
    Layout(
        "messages",
        (_SYSTEM, TurnSource("content", role_path="role", each="messages")),
        _ROLE_ALIASES,
    ),
    Layout(
        "speaker_list",
        (_SYSTEM, TurnSource("value", role_path="from", each="conversations")),
        _ROLE_ALIASES,
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            TurnSource("instruction", "user", then=("input",)),
            TurnSource("output", "assistant"),
        ),
    ),
    Layout(
        "instruction_context",
        (
            TurnSource("instruction", "user", then=("context",)),
            TurnSource("response", "assistant"),
        ),
    ),
    Layout(
        "prompt_completion",
        (_SYSTEM, TurnSource("prompt", "user"), TurnSource("completion", "assistant")),
    ),
    Layout(
        "prompt_response",
        (_SYSTEM, TurnSource("prompt", "user"), TurnSource("response", "assistant")),
    ),
    Layout(
        "question_answer",
        (TurnSource("question", "user"), TurnSource("answer", "assistant")),
    ),
    Layout(
        "message_rows",
        (TurnSource("content", role_path="role"),),
        _ROLE_ALIASES,
        turn_path="turn",
    ),
    Layout(
        "speaker_rows",
        (TurnSource("value", role_path="from"),),
        _ROLE_ALIASES,
        turn_path="turn",
    ),
)


def records_from_json(rows: DataFrame, column: str) -> DataFrame:
    """Records from ``conv_id`` and a column of JSON text. Null or broken JSON gives a record without fields."""
    return rows.select("conv_id", try_parse_json(column).alias("record"))


def records_from_table(rows: DataFrame) -> DataFrame:
    """Records from a table with ``conv_id`` whose columns, nested or not, are the fields. Null fields are present.

    Map keys, and values of a type that a variant cannot hold, become text.
    """
    return rows.select(
        "conv_id",
        to_variant_object(
            struct("*").cast(_variant_compatible_type(rows.schema))
        ).alias("record"),
    )


def layout_catalogue(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """One row per ``fingerprint``, with its ``paths``, ``n_records`` and ``layout``, which is null if none fits."""
    fits = [
        when(size(array_except(lit(layout.required_paths), "paths")) == 0, layout.name)
        for layout in layouts
    ]
    shapes = (
        _with_fingerprint(records)
        .groupBy("fingerprint", "paths")
        .agg(count("*").alias("n_records"))
    )
    return shapes.withColumn("layout", coalesce(*fits))


def match_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> tuple[DataFrame, DataFrame]:
    """The records that have a ``layout``, and the others, which are the ones to quarantine, with ``fingerprint``."""
    chosen = materialize(
        layout_catalogue(records, layouts).select("fingerprint", "layout"), "layouts"
    )
    placed = (
        _with_fingerprint(records)
        .drop("paths")
        .withColumn("position", monotonically_increasing_id())
    )
    known = chosen.filter("layout is not null")
    unknown = chosen.filter("layout is null")
    unmatched = (
        placed.limit(0)
        if unknown.isEmpty()
        else lookup(placed, unknown, ["fingerprint"], "left_semi")
    )
    return lookup(placed, known, ["fingerprint"], "inner"), unmatched.drop("position")


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> CanonicalTurns:
    """The turns of every record that has a layout, and the records that have none.

    Null roles and texts become empty. Fields that the layout does not name are ignored, and repeated
    records give repeated turns. A text given as a list of parts is the parts' ``text`` fields in a row.
    """
    matched, unmatched = match_layouts(records, layouts)
    turns = coalesce(
        *[
            when(col("layout") == layout.name, _extract_layout_turns(layout))
            for layout in layouts
        ]
    )
    return CanonicalTurns(matched.select("conv_id", inline(turns)), unmatched)


def _variant_compatible_type(kind: types.DataType) -> types.DataType:
    if isinstance(kind, types.StructType):
        return types.StructType(
            [
                types.StructField(part.name, _variant_compatible_type(part.dataType))
                for part in kind
            ]
        )
    if isinstance(kind, types.ArrayType):
        return types.ArrayType(_variant_compatible_type(kind.elementType))
    if isinstance(kind, types.MapType):
        return types.MapType(
            types.StringType(), _variant_compatible_type(kind.valueType)
        )
    return kind if isinstance(kind, _PLAIN_TYPES) else types.StringType()


def _with_fingerprint(records: DataFrame) -> DataFrame:
    listed = records.select(
        "conv_id", "record", sort_array(_field_paths(col("record"))).alias("paths")
    )
    return listed.withColumn("fingerprint", sha2(to_json("paths"), 256))


def _field_paths(record: Column) -> Column:
    """The distinct paths of all fields and list elements. Expressions cannot recurse, so this goes level by level."""

    def node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def children(parent: Column) -> Column:
        fields = map_entries(try_variant_get(parent.value, "$", "map<string, variant>"))
        elements = try_variant_get(parent.value, "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: node(concat_ws(".", parent.path, entry.key), entry.value),
            ),
            transform(
                elements,
                lambda element: node(concat_ws("", parent.path, lit("[]")), element),
            ),
            array(),
        )

    def descend(walk: Column) -> Column:
        level = flatten(transform(walk.level, children))
        return struct(
            array_union(walk.paths, walk.level.path).alias("paths"),
            level.alias("level"),
        )

    def repeated(step: Callable[[Column], Column], walk: Column) -> Column:
        def go_on(so_far: Column, _: Column) -> Column:
            return when(size(so_far.level) > 0, step(so_far)).otherwise(so_far)

        return aggregate(array_repeat(lit(0), _STRIDES), walk, go_on)

    start = struct(array(), array(node(lit(None), record)))
    start = start.cast(
        "struct<paths: array<string>, level: array<struct<path: string, value: variant>>>"
    )
    return array_compact(repeated(partial(repeated, descend), start).paths)


def _extract_layout_turns(layout: Layout) -> Column:
    record = col("record")
    position = col("position")
    origin = struct(
        coalesce(_get_field(record, layout.record_path, "bigint"), position).alias(
            "number"
        ),
        position,
    )

    def numbered(turn: Column, index: Column) -> Column:
        number = (
            _get_field(record, layout.turn_path, "bigint")
            if layout.turn_path
            else index.cast("bigint")
        )
        of_record = when(lit(not layout.turn_path), origin).alias("of_record")
        return struct(
            number.alias("turn"),
            turn.role.alias("role"),
            turn.text.alias("text"),
            of_record,
        )

    return transform(
        concat(
            *[
                _extract_source_turns(record, source, layout.roles)
                for source in layout.sources
            ]
        ),
        numbered,
    )


def _extract_source_turns(
    record: Column, source: TurnSource, roles: Mapping[str, str]
) -> Column:
    def turn(holder: Column) -> Column:
        role = (
            _get_field(holder, source.role_path, "string")
            if source.role_path
            else lit(source.role)
        )
        renamed = [when(role == old, new) for old, new in roles.items()]
        texts = [
            nullif(_extract_text(holder, path), lit(""))
            for path in (source.text, *source.then)
        ]
        return struct(
            coalesce(*renamed, role, lit("")).alias("role"),
            concat_ws("\n\n", *texts).alias("text"),
        )

    holders = (
        coalesce(_get_field(record, source.each, "array<variant>"), array())
        if source.each
        else array(record)
    )
    turns = transform(holders, turn)
    return (
        F.filter(turns, lambda spoken: spoken.text != "") if source.optional else turns
    )


def _extract_text(holder: Column, path: str) -> Column:
    parts = transform(
        _get_field(holder, path, "array<variant>"),
        lambda part: _get_field(part, "text", "string"),
    )
    return coalesce(array_join(parts, ""), _get_field(holder, path, "string"))


def _get_field(holder: Column, path: str, kind: str) -> Column:
    return try_variant_get(holder, f"$.{path}", kind)
