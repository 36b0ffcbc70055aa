"""Read array items from JSON documents that are too large for a single task, regardless of formatting.

``splits`` tokenizes a document into the entries of its members and the surrounding *frame*. Spark's JSON parser then
validates each entry separately, and the frame with a placeholder for each member's entries. This is equivalent to
validating the whole document, but no task holds more than the frame or one batch of entries.
"""

import json
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrow_udf,
    col,
    collect_list,
    concat,
    every,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from fairlease.functions import json_text
from fairlease.functions.delimiters import JSON_LIST, JSON_OBJECT, json_delimiters
from fairlease.operators.joins import lookup
from fairlease.sources.scratch import materialize
from fairlease.sources.splits import tokenize_files

_IS_ENTRY = "closed_by in (',', ']', '}')"
_IS_BLANK = r"text rlike r'\A[ \t\r\n]*+\z'"


class JsonDocuments(NamedTuple):
    """JSON documents decomposed into three tables, with the path hash ``file`` as the join key.

    ``files`` has ``uri``, ``is_object`` (the file is a single, strictly valid JSON object) and ``has_array`` (the
    requested key holds an array). ``items`` has each item's zero-based index ``place`` and raw ``text``.
    ``remainders`` has the ``text`` of each valid document with that array emptied.
    """

    files: DataFrame
    items: DataFrame
    remainders: DataFrame


class JsonArrays(NamedTuple):
    """Top-level JSON arrays: ``files`` has ``uri`` and ``is_array``; ``items`` is as in ``JsonDocuments``."""

    files: DataFrame
    items: DataFrame


def read_documents(
    spark: SparkSession, folder: str, key: str, file_filter: Column | None = None
) -> JsonDocuments:
    """Read the JSON documents in a directory and extract the items of the array under ``key``.

    If the key is duplicated, its last occurrence is used. A file that is not a single complete JSON object
    yields no items. ``file_filter`` is a predicate on the ``_metadata`` column.
    """
    files, tokens = tokenize_files(spark, folder, JSON_OBJECT, file_filter)
    documents = materialize(
        files.join(_locate_arrays(tokens, key), "file", "left"), "documents"
    )
    valid_tokens = lookup(
        tokens,
        documents.filter("is_object").select("file", "array_no", "first_item"),
        ["file"],
        "inner",
    )
    is_item = expr(f"{_IS_ENTRY} and opened <=> array_no")
    remainder_token = struct(
        "number",
        when(is_item, "]").otherwise(concat("text", "closed_by")).alias("text"),
    )
    remainder = array_join(sort_array(collect_list(remainder_token)).text, "").alias(
        "text"
    )
    return JsonDocuments(
        documents.selectExpr(
            "file",
            "uri",
            "is_object is true as is_object",
            "is_object is true and array_no is not null as has_array",
        ),
        valid_tokens.filter(is_item & ~expr(_IS_BLANK)).selectExpr(
            "file", "number - first_item as place", "text"
        ),
        valid_tokens.filter(~is_item | (col("closed_by") == "]"))
        .groupBy("file")
        .agg(remainder),
    )


def read_arrays(spark: SparkSession, folder: str) -> JsonArrays:
    """Read the files in a directory and extract the items of each that is a single, strictly valid JSON array."""
    files, tokens = tokenize_files(spark, folder, JSON_LIST)
    is_item = expr(f"closed_by in (',', ']') and not {_IS_BLANK}")
    # Whitespace is allowed around the array and inside an empty array.
    is_padding = expr(
        f"{_IS_BLANK} and (closed_by in ('[', '') or closed_by = ']' and number = 1)"
    )
    is_valid = when(is_item, json_text.is_single_value(col("text"))).otherwise(
        is_padding
    )
    file_validity = tokens.groupBy("file").agg(every(is_valid).alias("is_array"))
    arrays = files.join(file_validity, "file", "left").selectExpr(
        "file", "uri", "is_array is true as is_array"
    )
    arrays = materialize(arrays, "arrays")
    items = lookup(
        tokens.filter(is_item),
        arrays.filter("is_array").select("file"),
        ["file"],
        "inner",
    )
    return JsonArrays(arrays, items.selectExpr("file", "number - 1 as place", "text"))


def extract_raw_member(json_col: str, key: str) -> Column:
    """Extract the raw value of ``key`` from a column of valid JSON objects, or null if it is missing.

    The original text is preserved exactly, whereas parsing would normalize it.
    """

    def extract_member(text: bytes) -> bytes | None:
        if not text.lstrip().startswith(b"{"):
            return None
        positions, depth_deltas, _ = json_delimiters(
            np.frombuffer(text, np.uint8), False
        )
        for start, stop in reversed(
            list(pairwise(positions[np.cumsum(depth_deltas) + (depth_deltas < 0) == 1]))
        ):
            if entry := text[start + 1 : stop].strip().decode(errors="replace"):
                name, end = json.JSONDecoder().raw_decode(entry)
                if name == key:
                    return entry[end:].lstrip()[1:].lstrip().encode()
        return None

    @arrow_udf("binary")
    def extract_member_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_member(text.as_py() or b"") for text in texts], pa.binary()
        )

    return extract_member_udf(col(json_col).cast("binary")).cast("string")


def _locate_arrays(tokens: DataFrame, key: str) -> DataFrame:
    """Validate each file (``is_object``) and find the bracket and token numbers where the ``key`` array starts."""
    shape = (
        when(~expr(_IS_ENTRY), None)
        .when(expr(_IS_BLANK), "blank")
        .when(json_text.is_single_value(col("text")), "]")
        .when(json_text.is_single_value(concat(lit("{"), "text", lit("}"))), "}")
        .otherwise("broken")
    )
    # A section holds one opening bracket's entries plus the text up to the next opening bracket.
    # A valid entry's shape is the closing bracket it requires: "]" for an array item, "}" for an object member.
    sections = (
        tokens.withColumn("shape", shape)
        .groupBy("file", "opened")
        .agg(
            expr("min(number) as first"),
            expr("count(shape) as n_entries"),
            expr("collect_set(shape) as shapes"),
            expr("max(if(closed_by in (']', '}'), closed_by, '')) as closer"),
            expr(f"max(if({_IS_ENTRY}, null, text || closed_by)) as after"),
        )
    )
    # Use the section number as the placeholder. It is unmarked, so it cannot collide with the document's strings.
    placeholder = expr("""if(closer = ']', format_string('"%d"]', opened), closer)""")
    section = struct(
        "opened",
        "first",
        expr(
            "n_entries = 0 or shapes = array(closer) or shapes = array('blank') and n_entries = 1 as is_sound"
        ),
        concat(placeholder, json_text.mark_strings("after")).alias("text"),
    )
    frames = sections.groupBy("file").agg(
        sort_array(collect_list(section)).alias("sections")
    )
    frames = frames.withColumn(
        "frame", json_text.normalize_strict_json(array_join("sections.text", ""))
    )
    array_no = get(
        json_text.elements(json_text.members(col("frame"), key)[key]), 0
    ).cast("int")
    return frames.withColumn("array_no", array_no).select(
        "file",
        (json_text.is_object(col("frame")) & array_min("sections.is_sound")).alias(
            "is_object"
        ),
        "array_no",
        expr("get(sections, array_no).first as first_item"),
    )
