"""Detect and remove benchmark text in training documents, using only built-in functions.

Hashes of the benchmark's word windows (n-grams) are broadcast, and every word position of every document is
probed map-side. Only hash matches leave the task, to be verified against the actual window text.

Words are runs of characters other than ASCII punctuation, spaces and control characters, with A to Z lower-cased. A
null text has no words. Benchmark rows that share an ``item_id`` are one item; a null ``item_id`` still
matches words but is not listed. Each document is evaluated independently, regardless of its ``doc_id``, and
long documents are not truncated.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fairlease.llm import bitmaps
from fairlease.llm.corpus import ascii_lower, doc_key, wrap_with_doc_key, text_or_empty
from fairlease.sources.scratch import materialize

# ASCII characters other than letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Each position is first probed with a prefix of this many words, which cheaply filters out nearly all positions.
_PREFIX_WORDS = 4


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for flagging a document as contaminated by benchmark text.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document
    is contaminated if matching windows cover at least ``min_percent`` of its words, and at least one word.
    ``windows_per_scan`` limits the broadcast size: a larger benchmark is split into blocks, with one scan per block.
    """

    window_words: int = 13
    min_percent: int = 5
    windows_per_scan: int = 2_000_000


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Report each document's overlap with the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` as strings, the word bitmap ``keep`` and
    ``contaminated``.
    """
    n_words = size(_split(text_or_empty())).cast("long")
    overlaps = _find_overlaps(docs, benchmark, rules)
    return (
        docs.select(doc_key(), n_words.alias("n_words"))
        .join(overlaps, "doc", "left")
        .select(
            "doc.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("keep", bitmaps.keep_all()).alias("keep"),
            coalesce("contaminated", lit(False)).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop contaminated documents and return the rest unchanged."""
    contaminated = materialize(
        _find_overlaps(docs, benchmark, rules).filter("contaminated").select("doc"),
        "contaminated",
    )
    return (
        wrap_with_doc_key(docs).join(contaminated, "doc", "left_anti").select("row.*")
    )


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return all documents with the matched words and their trailing separators removed."""
    text = col("row.text")
    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    words = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    cleaned_text = concat(
        leading_separators, array_join(bitmaps.kept(words, col("keep")), "")
    )
    cleaned_row = col("row").withField(
        "text", when(col("keep").isNull(), text).otherwise(cleaned_text)
    )
    docs_with_overlaps = wrap_with_doc_key(docs).join(
        _find_overlaps(docs, benchmark, rules), "doc", "left"
    )
    return docs_with_overlaps.select(cleaned_row.alias("row")).select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return one row per document that contains a benchmark window."""
    windows = materialize(_benchmark_windows(benchmark, rules.window_words), "windows")
    n_windows, min_length = windows.agg(count("*"), F.min("length")).first()
    n_blocks = max(math.ceil(n_windows / rules.windows_per_scan), 1)
    prefix_len = min(min_length or 1, _PREFIX_WORDS)
    blocks = [
        windows.filter(pmod(F.hash("window"), lit(n_blocks)) == block)
        for block in range(n_blocks)
    ]
    hits = reduce(
        DataFrame.union,
        [
            materialize(_find_hash_matches(docs, block, prefix_len), "hits")
            for block in blocks
        ],
    )

    # Both sides are materialized, so Spark can split skewed partitions when a window occurs in very many documents.
    verified = hits.join(windows, "window")
    occurrences = collect_set(struct("start", "length"))
    positions = flatten(
        transform(
            occurrences, lambda hit: sequence(hit.start, hit.start + hit.length - 1)
        )
    )
    overlaps = verified.groupBy("doc", "n_words").agg(
        bitmaps.from_dropped_positions(array_distinct(positions)).alias("keep"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return (
        overlaps.withColumn("n_hit", bitmaps.count_dropped(col("keep")))
        .withColumn(
            "contaminated", 100 * col("n_hit") >= rules.min_percent * col("n_words")
        )
        .drop("n_words")
    )


def _words() -> Column:
    return _split(ascii_lower(text_or_empty())).alias("words")


def _split(text: Column) -> Column:
    return array_remove(split(text, f"[{_SEPARATORS}]+"), "")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` (an array of words) with its ``length`` and ``item_ids``."""
    items = benchmark.select(col("item_id").cast("string"), _words()).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        items.withColumn("start", explode(starts))
        .groupBy(F.slice("words", "start", window_words).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("length", size("window"))
    )


def _find_hash_matches(
    docs: DataFrame, windows: DataFrame, prefix_len: int
) -> DataFrame:
    """Find document spans whose hash matches a benchmark window. The scan runs in one stage, without a shuffle."""

    def prefix_hash(words_column: str, start: Column) -> Column:
        return xxhash64(
            *[get(words_column, start + offset) for offset in range(prefix_len)]
        ).alias("lead")

    lengths_by_prefix = windows.select(
        prefix_hash("window", lit(0)), "length"
    ).distinct()
    window_hashes = windows.select(xxhash64("window").alias("hash"))
    # A non-outer explode would make Spark tokenize every text a second time, to filter out those without words.
    positions = docs.select(doc_key(), _words()).select(
        "*", posexplode_outer("words").alias("start", "word")
    )
    return (
        positions.select("doc", "words", "start", prefix_hash("words", col("start")))
        .join(broadcast(lengths_by_prefix), "lead")
        .withColumn("window", F.slice("words", col("start") + 1, col("length")))
        .join(broadcast(window_hashes), xxhash64("window") == col("hash"), "left_semi")
        .select("doc", size("words").cast("long").alias("n_words"), "start", "window")
    )
