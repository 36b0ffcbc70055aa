"""Removing boilerplate lines that many documents share, with built-in functions only.

Only line hashes are sorted. The verdict is a compressed bitmap per document, which can be stored
and applied to the texts later.

Texts are split at line feeds; a null or empty text is one empty line. Rows that share a ``doc_id``
count as one document, and a null ``doc_id`` is the lowest. Repeated rows get the same result. Very long
texts and lines are taken whole.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    length,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from fairlease.llm import bitmaps
from fairlease.llm.corpus import WHITE_SPACE, ascii_lower, doc_key, wrap_with_doc_key
from fairlease.operators.joins import get_shuffle_partitions

_HASH_BYTES = 16
_DECISION_SALT = -1


@dataclass(frozen=True)
class LineRules:
    """A line is boilerplate if its key has ``min_chars`` code points and occurs in ``min_documents`` documents.

    The key is the line without white space at its ends and with A to Z lower-cased. The document
    with the largest id keeps all its lines of that key, and the others lose theirs.
    """

    min_chars: int = 40
    min_documents: int = 5


def build_keep_bitmaps(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``doc`` and the bitmap ``keep`` over its lines, for every document that loses a line."""
    order = [desc("doc_id"), "position"]
    in_order = (
        _salt_line_hashes(_line_hashes(docs, rules), rules)
        .repartitionByRange("hash", "lane")
        .sortWithinPartitions("hash", "lane", *order)
    )
    same_line = Window.partitionBy("hash", "lane")
    placed = in_order.withColumn(
        "place", dense_rank().over(same_line.orderBy(order[0]))
    )
    counted = placed.withColumn("n_documents", F.max("place").over(same_line))
    follows_first = (col("place") > 1) & (col("n_documents") >= rules.min_documents)
    return (
        counted.filter(follows_first | (col("lane") != _DECISION_SALT))
        .groupBy(struct("doc_id", "text_hash").alias("doc"))
        .agg(bitmaps.from_dropped_positions(collect_set("position")).alias("keep"))
    )


def apply_bitmaps(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped``, ``keep`` and the remaining ``text``, given the ``keep_bitmaps``."""
    return _with_bitmaps(docs.select("doc_id", "text"), verdicts).select(
        "row.doc_id",
        size(_split_lines("row.text")).cast("long").alias("n_lines"),
        bitmaps.count_dropped(col("keep")).alias("n_dropped"),
        "keep",
        coalesce(_remaining_text(), lit("")).alias("text"),
    )


def drop_boilerplate_lines(
    docs: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """All documents, without their boilerplate lines. A text may become empty; a null text stays null."""
    judged = _with_bitmaps(docs, build_keep_bitmaps(docs, rules))
    return judged.select(
        col("row").withField("text", _remaining_text()).alias("row")
    ).select("row.*")


def _split_lines(column: str) -> Column:
    return split(coalesce(column, lit("")), "\n")


def _line_hashes(docs: DataFrame, rules: LineRules) -> DataFrame:
    trimmed = transform(
        _split_lines("text"), lambda line: btrim(line, lit(WHITE_SPACE))
    )
    lines = docs.select(doc_key(), "text").select(
        "doc.*", posexplode(trimmed).alias("position", "line")
    )
    digest = substring(unhex(sha2(ascii_lower(col("line")), 256)), 1, _HASH_BYTES)
    return (
        lines.filter(length("line") >= rules.min_chars)
        .withColumn("hash", digest)
        .drop("line")
    )


def _salt_line_hashes(hashes: DataFrame, rules: LineRules) -> DataFrame:
    """Split the occurrences of a line, so that one found in every document never meets in one task.

    Documents are dealt into lanes. The first few of each lane move to the deciding lane, where they
    are enough to show which document comes first and whether there are enough. Whatever stays
    behind has that many documents ahead of it, and is dropped for certain.
    """
    dealt = hashes.withColumn(
        "lane", pmod(F.hash("doc_id"), lit(get_shuffle_partitions(hashes)))
    )
    place = dense_rank().over(
        Window.partitionBy("hash", "lane").orderBy(desc("doc_id"))
    )
    leads = place <= max(rules.min_documents, 1)
    return dealt.withColumn("lane", when(leads, _DECISION_SALT).otherwise(col("lane")))


def _with_bitmaps(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    return (
        wrap_with_doc_key(docs)
        .join(verdicts, "doc", "left")
        .select("row", coalesce("keep", bitmaps.keep_all()).alias("keep"))
    )


def _remaining_text() -> Column:
    remaining = array_join(bitmaps.kept(_split_lines("row.text"), col("keep")), "\n")
    return when(size("keep") > 0, remaining).otherwise(col("row.text"))
