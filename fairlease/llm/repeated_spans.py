"""Remove long byte strings that occur more than once in the corpus, using a distributed sparse suffix sort.

A *window* is a substring of ``min_bytes`` bytes. Sorting the suffix at every byte would shuffle hundreds of
times the corpus size, so each window selects a content-defined anchor, and only the suffixes at anchors
are sorted. Anchors with a unique prefix are discarded. The rest are shuffled by prefix,
with the *context* that their windows cover, and sorted within each bucket by hash comparison
(``suffix_sort``). The result is exact: every match is verified byte for byte.

A bucket that is too large for one task is salted into parts. Each part resolves its own duplicate
windows and forwards one occurrence of each window to the next pass, whose longer anchors distinguish
more windows. Anchors eventually span the whole window, which guarantees termination.

Windows never cross documents, but may repeat within one and may overlap. All occurrences are removed, including the
first. Null text is treated as empty, text shorter than a window is unchanged, and duplicate rows count as repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from fairlease.functions.binding import let
from fairlease.llm.batches import (
    flatten_binary,
    apply_text_udf,
    slice_batches,
    find_runs,
)
from fairlease.llm.corpus import doc_key, wrap_with_doc_key, text_bytes
from fairlease.llm.suffix_sort import (
    Contexts,
    choose_anchors,
    flag_periodic_repeats,
    find_matches,
)
from fairlease.operators.joins import salted_join
from fairlease.sources.scratch import materialize, materialize_steps

_SLICE_BYTES = 1024 * 1024
_CODE_BYTES = 2


@dataclass(frozen=True)
class RepeatRules:
    """Minimum repeat length (``min_bytes``) and approximate limit on suffixes sorted together (``part_size``)."""

    min_bytes: int = 400
    part_size: int = 512

    def __post_init__(self) -> None:
        if self.min_bytes < 2 or self.part_size < 2:
            raise ValueError("min_bytes and part_size must be at least 2.")

    def anchor_bytes(self, pass_number: int) -> int:
        """Return the anchor length for a pass.

        The length grows with each pass: short anchors produce fewer rows, while long ones rarely match by chance.
        """
        slack = (self.min_bytes * 3 // 4, self.min_bytes // 16, 0)
        return self.min_bytes - slack[min(pass_number, 2)]


def repeated_span_report(
    docs: DataFrame,
    rules: RepeatRules = RepeatRules(),
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, maximal removed ``spans`` (``start``, exclusive ``end``) and ``kept`` bytes.

    If ``passage_words`` is set, ``n_passage_words`` counts the words in repeated passages of at least that many words,
    regardless of byte length and whitespace. This requires a second sort over short word
    hashes; a hash collision extends a passage by one word with a probability of about 1 in 65,000.
    """
    annotated = _with_spans(docs.select("doc_id", "text"), rules)
    extra_cols = []
    if passage_words:
        passages = materialize_steps(
            docs.sparkSession,
            "passages",
            lambda: _find_repeated_passages(docs, passage_words, rules),
        )
        annotated = annotated.join(passages.hint("merge"), "doc", "left")
        extra_cols.append(zeroifnull("n_passage_words").alias("n_passage_words"))
    return annotated.select(
        "row.doc_id",
        coalesce(octet_length("row.text"), lit(0)).cast("long").alias("n_bytes"),
        "spans",
        array_join(_retained_segments(), "").cast("binary").alias("kept"),
        *extra_cols,
    )


def remove_repeated_spans(
    docs: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Return all documents with repeated spans removed. Truncated UTF-8 sequences are replaced with U+FFFD."""
    retained_text = array_join(
        transform(_retained_segments(), lambda segment: make_valid_utf8(segment)), ""
    )
    updated_row = col("row").withField(
        "text", when(size("spans") > 0, retained_text).otherwise(col("row.text"))
    )
    return _with_spans(docs, rules).select(updated_row.alias("row")).select("row.*")


def _with_spans(docs: DataFrame, rules: RepeatRules) -> DataFrame:
    spans = materialize_steps(
        docs.sparkSession,
        "spans",
        lambda: _merged(
            _find_repeated_spans(_as_single_segment(docs, text_bytes()), rules)
        ),
    )
    # The spans table grows with the corpus, so always use a sort-merge join and never broadcast it.
    joined = wrap_with_doc_key(docs).join(spans.hint("merge"), "doc", "left")
    return joined.select("doc", "row", coalesce("spans", array()).alias("spans"))


def _find_repeated_passages(
    docs: DataFrame, min_words: int, rules: RepeatRules
) -> DataFrame:
    """Count words in repeated passages, hashing each word to a fixed-width code so that passages are byte windows."""

    def encode_words(text: bytes) -> bytes:
        return (
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            .astype(f"<u{_CODE_BYTES}")
            .tobytes()
        )

    encoded = materialize(
        _as_single_segment(docs, apply_text_udf(encode_words, pa.binary())), "coded"
    )
    spans = _merged(
        _find_repeated_spans(encoded, replace(rules, min_bytes=min_words * _CODE_BYTES))
    )
    word_count_sql = f"span.end div {_CODE_BYTES} - ceil(span.start / {_CODE_BYTES})"
    return spans.selectExpr(
        "doc",
        f"aggregate(spans, 0L, (n, span) -> n + {word_count_sql}) as n_passage_words",
    )


def _as_single_segment(docs: DataFrame, content: Column) -> DataFrame:
    return docs.select(doc_key(), lit(0).alias("offset"), content.alias("bytes"))


def _retained_segments() -> Column:
    starts = array_prepend("spans.end", 0)

    def split_around_spans(text: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            return text.substr(start + 1, coalesce(end, length(text)) - start).cast(
                "string"
            )

        return zip_with(starts, "spans.start", extract_segment)

    return let(coalesce("row.text", lit("")).cast("binary"), split_around_spans)


def _find_repeated_spans(segments: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` of possibly overlapping spans that cover all repeated windows."""
    spans_by_pass = []
    while not spans_by_pass or not segments.isEmpty():
        anchor_fn = partial(
            _extract_context_batches,
            rules.min_bytes,
            rules.anchor_bytes(len(spans_by_pass)),
        )
        columns_ddl = "offset int, start int, anchor int, end int, key bigint"
        anchors = materialize(
            segments.mapInArrow(anchor_fn, _schema_with_doc_key(segments, columns_ddl)),
            "anchors",
        )
        partitioned = (
            _shared_contexts(segments, anchors.filter("key is not null"), rules)
            .repartition("key", "part")
            .sortWithinPartitions("key", "part")
        )
        match_fn = partial(_match_batches, rules.min_bytes)
        columns_ddl = "start int, end int, bytes binary"
        results = materialize(
            partitioned.mapInArrow(
                match_fn, _schema_with_doc_key(segments, columns_ddl)
            ),
            "matches",
        )
        periodic = anchors.filter("key is null")
        matched = results.filter("bytes is null")
        spans_by_pass.append(
            periodic.select("doc", "start", "end").union(
                matched.select("doc", "start", "end")
            )
        )
        segments = results.filter("bytes is not null").select(
            "doc", col("start").alias("offset"), "bytes"
        )
    return reduce(DataFrame.union, spans_by_pass)


def _schema_with_doc_key(segments: DataFrame, columns_ddl: str) -> StructType:
    return StructType.fromDDL(
        f"doc {segments.schema['doc'].dataType.simpleString()}, {columns_ddl}"
    )


def _shared_contexts(
    segments: DataFrame, anchors: DataFrame, rules: RepeatRules
) -> DataFrame:
    """Return the contexts of anchors whose key occurs more than once. ``part`` is -1 for unsplit buckets."""
    buckets = anchors.groupBy("key").agg(count("*").alias("n")).filter("n > 1")
    n_parts = ceil(col("n") / rules.part_size)
    part = (
        when(n_parts > 1, pmod(xxhash64("doc", "anchor"), n_parts))
        .otherwise(-1)
        .alias("part")
    )
    context_bounds = (
        salted_join(anchors, buckets, ["key"], "inner")
        .groupBy("doc", "offset")
        .agg(
            collect_set(struct("key", part, "start", "anchor", "end")).alias("contexts")
        )
    )
    context_bytes = col("bytes").substr(
        col("start") - col("offset") + 1, col("end") - col("start")
    )
    return (
        segments.join(materialize(context_bounds, "wanted"), ["doc", "offset"])
        .select("doc", "offset", "bytes", inline("contexts"))
        .select("key", "part", "doc", "start", "anchor", context_bytes.alias("bytes"))
    )


def _merged(spans: DataFrame) -> DataFrame:
    preceding_rows = (
        Window.partitionBy("doc")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("start") > F.max("end").over(preceding_rows), lit(True))
    return (
        spans.withColumn("opens", when(is_new_span, col("start")))
        .withColumn(
            "start",
            F.max("opens").over(Window.partitionBy("doc").orderBy("start", "end")),
        )
        .groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _extract_context_batches(
    width: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per context. A periodic run emits its first context and a null-key row that marks it as repeated."""
    for segments in slice_batches(batches, "bytes", _SLICE_BYTES):
        data, offsets = flatten_binary(segments["bytes"])
        contexts, keys = choose_anchors(data, offsets, width, gram)
        is_periodic = flag_periodic_repeats(data, contexts, keys, width)
        non_periodic, (run_start, run_stop) = np.flatnonzero(~is_periodic), find_runs(
            is_periodic
        )
        first = np.append(non_periodic, run_start - 1)
        last = np.append(non_periodic, run_stop - 1)
        segment_idx = np.searchsorted(offsets, contexts.begin[first], "right") - 1
        shift = segments["offset"].to_numpy()[segment_idx] - offsets[segment_idx]
        yield pa.record_batch(
            {
                "doc": segments["doc"].take(segment_idx),
                "offset": segments["offset"].take(segment_idx),
                "start": pa.array(contexts.begin[first] + shift, pa.int32()),
                "anchor": pa.array(contexts.anchor[first] + shift, pa.int32()),
                "end": pa.array(contexts.end[last] + shift, pa.int32()),
                "key": pa.array(keys[first], mask=first != last),
            }
        )


def _match_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort and match a task's contexts in slices that contain only complete (key, part) groups."""
    pending = []
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        batch = pa.concat_batches([*pending, batch])
        group_ids = _partition_ids(batch)
        if n_complete_rows := int(np.searchsorted(group_ids, group_ids[-1])):
            yield _match_contexts(batch.slice(0, n_complete_rows), width)
        pending = [batch.slice(n_complete_rows)]
    for batch in pending:
        yield _match_contexts(batch, width)


def _partition_ids(batch: pa.RecordBatch) -> np.ndarray:
    key = batch["key"].to_numpy()
    part = batch["part"].to_numpy()
    return np.cumsum(np.append(False, (key[1:] != key[:-1]) | (part[1:] != part[:-1])))


def _match_contexts(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return repeated spans (null ``bytes``) and segments still to be compared across parts (non-null ``bytes``)."""
    data, offsets = flatten_binary(batch["bytes"])
    shift = batch["start"].to_numpy() - offsets[:-1]
    contexts = Contexts(offsets[:-1], batch["anchor"].to_numpy() - shift, offsets[1:])
    anchor = contexts.anchor
    # Every match in a context contains its anchor, so the matches merge into one contiguous span.
    match_start = anchor.copy()
    match_end = anchor.copy()
    # Difference array: its cumulative sum is positive at the start of each window in a split bucket
    # that no earlier context contains.
    deltas = np.zeros(len(data) + 1, np.int64)
    is_split = batch["part"].to_numpy() >= 0
    deltas[contexts.begin[is_split]] = 1
    deltas[contexts.end[is_split] - width + 1] = -1
    for earlier, later, left, right in find_matches(
        data, contexts, _partition_ids(batch), width
    ):
        for context_idx in (earlier, later):
            match_start[context_idx] = np.minimum(
                match_start[context_idx], anchor[context_idx] - left
            )
            match_end[context_idx] = np.maximum(
                match_end[context_idx], anchor[context_idx] + right
            )
        deltas[anchor[later] - left] -= 1
        deltas[anchor[later] + right - width + 1] += 1

    matched = match_start < match_end
    pending_start, pending_stop = find_runs(np.cumsum(deltas) > 0)
    segments = [
        data[first : stop + width - 1].tobytes()
        for first, stop in zip(pending_start, pending_stop)
    ]
    start = np.append(match_start[matched], pending_start)
    end = np.append(match_end[matched], pending_stop + width - 1)
    row_idx = np.searchsorted(offsets, start, "right") - 1
    return pa.record_batch(
        {
            "doc": batch["doc"].take(row_idx),
            "start": pa.array(start + shift[row_idx], pa.int32()),
            "end": pa.array(end + shift[row_idx], pa.int32()),
            "bytes": pa.array([None] * int(matched.sum()) + segments, pa.binary()),
        }
    )
