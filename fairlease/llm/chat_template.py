"""Format canonical turns as training text with a loss mask, and parse them back, using only built-in functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    transform,
)

_RECORD_TURN_TYPE = "struct<number:bigint,position:bigint>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, the role, ``divider``, the text, ``closing`` and a line feed.

    A marker inside a role or text is escaped by inserting a backslash after its first character, in addition
    to any backslashes already there. Escaping is reversible and leaves all other text unchanged.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_char = self.opening[:1]
        for index, marker in enumerate(self._markers):
            others = self._markers[:index] + self._markers[index + 1 :]
            if (
                len(marker) < 2
                or marker.rfind(first_char) != 0
                or {"\\", "\n"} & set(marker)
                or marker.startswith(others)
            ):
                raise ValueError(
                    "Markers must share a first character that they hold nowhere else, must not begin "
                    "with one another, and cannot hold backslashes or line feeds."
                )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def escape(self, text: Column) -> Column:
        """Escape every template marker in the text."""
        return regexp_replace(text, self._marker_start(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, self._marker_start(r"\\"), "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(content: Column) -> Column:
            role, text = (
                self.unescape(substring_index(content, self.divider, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        turn_pattern = f"(?s){re.escape(self.opening)}(.*?){re.escape(self.closing)}"
        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 1), parse_turn
        )

    def masked_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""
        return transform(
            loss_mask,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )

    def _marker_start(self, escape_pattern: str) -> str:
        suffixes = "|".join(re.escape(marker[1:]) for marker in self._markers)
        return rf"({re.escape(self.opening[0])}){escape_pattern}(?=\\*+(?:{suffixes}))"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Build ``conv_id``, ``part``, ``formatted`` and ``loss_mask`` from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each part covers ``turns_per_part`` turn numbers, so a very long conversation is split across many rows
    and tasks; concatenating its parts in order gives the full text. The loss mask lists the ``start`` and exclusive
    ``end`` of each text from a trained role, as code point offsets within the part.

    Null roles and texts are treated as empty. Turns without a number sort last, ties are broken by role and text, and
    duplicate rows become repeated turns. Rows with a null ``conv_id`` form one conversation. If the input has the
    ``of_record`` column from ``extract_canonical_turns``, turns are ordered by record first, and each part covers
    ``turns_per_part`` records.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    has_records = ("of_record", _RECORD_TURN_TYPE) in turns.dtypes
    record = col("of_record") if has_records else lit(None).cast(_RECORD_TURN_TYPE)
    sequence_number = coalesce(
        record.number, col("turn").cast("bigint"), lit(2**63 - 1)
    )
    escaped_turns = turns.select(
        "conv_id",
        call_function("div", sequence_number, lit(turns_per_part)).alias("part"),
        struct(sequence_number, record.position, col("turn").cast("bigint")).alias(
            "turn"
        ),
        role.alias("role"),
        template.escape(text).alias("body"),
    )
    prefix = concat(
        lit(template.opening), template.escape(col("role")), lit(template.divider)
    )
    suffix = template.closing + "\n"
    rendered = concat(prefix, "body", lit(suffix))
    window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "body")
    end = F.sum(length(rendered)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ).cast("int") - len(suffix)
    turn_with_offsets = struct(
        "end",
        (col("end") - length("body")).alias("start"),
        col("role").isin(*template.trained_roles).alias("trained"),
        rendered.alias("written"),
    )
    parts = (
        escaped_turns.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(turn_with_offsets)).alias("turns"))
    )
    trained_turns = F.filter("turns", lambda turn: turn.trained)
    mask = transform(
        trained_turns,
        lambda turn: struct(turn.start.alias("start"), turn.end.alias("end")),
    )
    formatted = array_join("turns.written", "")
    return parts.select(
        "conv_id", "part", formatted.alias("formatted"), mask.alias("loss_mask")
    )
