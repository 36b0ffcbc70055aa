"""Ranked lexical search: exact top-k BM25 retrieval with integer scores.

The index is partitioned by document, so even the most frequent term is spread across all tasks and postings are
never shuffled. A single pass over the texts materializes *segments* with the posting lists of the query terms.
Corpus statistics are aggregated from the segments' counts. Each task then searches its segments (see
``posting_lists``) and emits only its local top k per query.

Queries are processed in blocks of bounded size. With multiple blocks, the texts are tokenized only once: a full
index is built, and each block reads its posting lists from it. ``build_index`` and ``search_index`` allow the same
reuse across separate searches, and ``remove_documents`` deletes documents from such an index.

Terms are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased. A null or empty text
has no terms: such a document is not counted and such a query returns nothing. Very long texts are not truncated.
Every row is a document, so a duplicate row can be returned twice; a row with a null ``doc_id`` counts in the
statistics but is never returned. Queries are deduplicated, and different texts with the same ``item_id`` are
ranked separately. Other columns are ignored, and the result is empty if either input is.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    desc,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fairlease.llm.batches import slice_batches
from fairlease.llm.posting_lists import PostingList, top_k_documents
from fairlease.llm.ranking import top_n_per_group
from fairlease.llm.words import newline_terminated_text, split_words
from fairlease.operators.joins import lookup
from fairlease.operators.ordering import with_running_total
from fairlease.sources.scratch import materialize, materialize_steps

_SEPARATORS = bytes(value for value in range(128) if not bytes([value]).isalnum())
# Estimated overhead per query, in addition to its text, when sizing blocks.
_QUERY_BYTES = 256
_SEGMENT_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "terms": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "postings": pa.binary(),
    }
)
# Index segments store the terms themselves rather than ids into one block's vocabulary.
_INDEX_SCHEMA = _SEGMENT_SCHEMA.set(
    _SEGMENT_SCHEMA.get_field_index("terms"), pa.field("terms", pa.list_(pa.binary()))
)
_HIT_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)
# Takes a vocabulary and returns segments with the posting lists of its terms.
_SegmentSource = Callable[[pa.Array], DataFrame]


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent. Scores are about 1e9 times the standard BM25 score."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, n_docs: int, doc_freq: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_percent(self, length: int, n_docs: int, total_length: int) -> int:
        """Return the length normalization factor in percent; 100 for a document of average length."""
        return 100 - self.b_percent + self.b_percent * length * n_docs // total_length

    def saturation(
        self, term_freqs: np.ndarray, length_percent: np.ndarray
    ) -> np.ndarray:
        """Return the term frequency saturation factor that scales a term's weight, in millionths."""
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_percent)
        )


@dataclass(frozen=True)
class SearchTuning:
    """Performance settings that do not affect the result.

    ``segment_bytes`` and ``block_bytes`` are the bytes of text per segment and per query block. A posting list is
    treated as short if it covers at most ``short_share`` of a segment's documents.
    """

    segment_bytes: int = 16 * 1024 * 1024
    block_bytes: int = 4 * 1024 * 1024
    short_share: float = 0.25


class _CorpusStats(NamedTuple):
    n_docs: int
    total_length: int
    weights: np.ndarray


def search(
    docs: DataFrame,
    items: DataFrame,
    count: int = 20,
    scoring: Bm25 = Bm25(),
    layout: SearchTuning = SearchTuning(),
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of the top ``count`` documents for each item's ``text``.

    Terms are weighted by their frequency in the query. Only positive scores are returned, and ties are broken by
    ascending ``doc_id``.
    """
    queries, block_ids = _assign_query_blocks(items, count, layout)

    def run_search() -> DataFrame:
        if len(block_ids) == 1:
            return _search_and_rank(
                partial(_segments_from_texts, docs, layout),
                queries,
                block_ids,
                count,
                scoring,
                layout,
            )
        index = materialize(build_index(docs, layout), "index")
        return _search_and_rank(
            partial(_segments_from_index, index),
            queries,
            block_ids,
            count,
            scoring,
            layout,
        )

    return materialize_steps(docs.sparkSession, "ranked", run_search)


def build_index(docs: DataFrame, layout: SearchTuning = SearchTuning()) -> DataFrame:
    """Build an inverted index of all terms, one row per segment, to be stored as a table for ``search_index``.

    Requires no shuffle. Segments store counts rather than scores, so an index of new documents can be appended
    to an existing one, and the same index works with any ``Bm25`` parameters.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_segment(batch, None)
            for batch in slice_batches(batches, "text", layout.segment_bytes)
        )

    return _texts(docs).mapInArrow(build_segments, from_arrow_schema(_INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    items: DataFrame,
    count: int = 20,
    scoring: Bm25 = Bm25(),
    layout: SearchTuning = SearchTuning(),
) -> DataFrame:
    """Search a stored ``build_index`` table. Returns the same results as ``search`` without reading the texts."""
    return _search_and_rank(
        partial(_segments_from_index, index),
        *_assign_query_blocks(items, count, layout),
        count,
        scoring,
        layout,
    )


def remove_documents(index: DataFrame, docs_to_remove: DataFrame) -> DataFrame:
    """Return the index without documents whose ``doc_id`` is in ``docs_to_remove``. Write it to a new location.

    Removes their postings, their contribution to the statistics and any terms unique to them, as if they had never
    been indexed. No text is read, and only affected segments are decoded. Null, duplicate and unknown ids have
    no effect.
    """

    def prune_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _prune_segment(segment)
            for batch in batches
            for segment in batch.to_struct_array()
        )

    ids = materialize(
        docs_to_remove.select(col("doc_id").cast("long")).distinct(), "removed"
    )
    # Hash collisions are harmless: a segment just receives some ids that it does not contain.
    keyed = index.select(*_INDEX_SCHEMA.names, xxhash64("doc_ids").alias("segment"))
    matched = lookup(
        keyed.select("segment", explode("doc_ids").alias("doc_id")),
        ids,
        ["doc_id"],
        "left_semi",
    )
    deletes = materialize(
        matched.groupBy("segment").agg(collect_set("doc_id").alias("gone")), "gone"
    )
    pruned = lookup(keyed, deletes, ["segment"], "inner").mapInArrow(
        prune_segments, from_arrow_schema(_INDEX_SCHEMA)
    )
    unchanged = lookup(
        keyed, deletes.select("segment"), ["segment"], "left_anti"
    ).select(_INDEX_SCHEMA.names)
    return unchanged.union(pruned.where(size("doc_ids") > 0))


def _assign_query_blocks(
    items: DataFrame, count: int, layout: SearchTuning
) -> tuple[DataFrame, list[int]]:
    """Return the distinct items with a ``query`` id and ``block``, and the list of block ids, which is never empty."""
    if count < 1:
        raise ValueError("Ask for at least one document per query.")
    distinct_items = items.select("item_id", newline_terminated_text()).distinct()
    with_ids = materialize(
        distinct_items.withColumn("query", monotonically_increasing_id()), "queries"
    )
    with_offsets = with_running_total(
        with_ids, "query", f"length(text) + {_QUERY_BYTES}", "end"
    )
    queries = materialize(
        with_offsets.withColumn("block", expr(f"end div {layout.block_bytes}")),
        "queries",
    )
    return queries, sorted(
        row.block for row in queries.select("block").distinct().collect()
    ) or [0]


def _search_and_rank(
    source: _SegmentSource,
    queries: DataFrame,
    block_ids: list[int],
    count: int,
    scoring: Bm25,
    layout: SearchTuning,
) -> DataFrame:
    def search_block(block_id: int) -> DataFrame:
        block = (
            queries.where(col("block") == block_id).select("query", "text").toArrow()
        )
        run_search = partial(_search_block, source, block, count, scoring, layout)
        return materialize_steps(queries.sparkSession, "hits", run_search)

    hits = reduce(DataFrame.union, map(search_block, block_ids))
    with_item_ids = lookup(hits, queries.select("query", "item_id"), ["query"], "inner")
    return with_item_ids.select("item_id", "rank", "doc_id", "score")


def _search_block(
    source: _SegmentSource,
    block: pa.Table,
    count: int,
    scoring: Bm25,
    layout: SearchTuning,
) -> DataFrame:
    words = split_words(block["text"].combine_chunks(), _SEPARATORS)
    vocabulary = words.distinct
    query_terms = np.split(words.occurrences, np.cumsum(words.per_text)[:-1])
    queries = {
        query: Counter(terms.tolist())
        for query, terms in zip(block["query"].to_pylist(), query_terms)
    }
    segments = materialize(source(vocabulary), "segments")
    statistics = _compute_corpus_stats(segments, len(vocabulary), scoring)

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits: dict[int, list[tuple[int, int]]] = {query: [] for query in queries}
        for segment in (
            segment for batch in batches for segment in batch.to_struct_array()
        ):
            doc_ids, postings = segment["doc_ids"].as_py(), _posting_lists(
                segment, statistics, scoring
            )
            for query, terms in queries.items():
                query_postings = [
                    (postings[term], freq)
                    for term, freq in terms.items()
                    if term in postings
                ]
                # Segments are not ordered by id, so a score equal to the current k-th may still win the tie-break.
                threshold = (
                    -top_hits[query][-1][0] - 1 if len(top_hits[query]) == count else 0
                )
                new_hits = top_k_documents(
                    query_postings,
                    len(doc_ids),
                    count,
                    layout.short_share * len(doc_ids),
                    threshold,
                )
                top_hits[query] = sorted(
                    [
                        *top_hits[query],
                        *((-score, doc_ids[doc]) for score, doc in new_hits),
                    ]
                )[:count]
        hits = [
            (query, doc_id, -neg_score)
            for query, ranked in top_hits.items()
            for neg_score, doc_id in ranked
        ]
        yield pa.record_batch(
            list(np.array(hits, np.int64).reshape(-1, 3).T), _HIT_SCHEMA
        )

    hits = segments.mapInArrow(search_segments, from_arrow_schema(_HIT_SCHEMA))
    return top_n_per_group(hits, "query", [desc("score"), "doc_id"], count)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), newline_terminated_text())


def _segments_from_texts(
    docs: DataFrame, layout: SearchTuning, vocabulary: pa.Array
) -> DataFrame:
    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_segment(batch, vocabulary)
            for batch in slice_batches(batches, "text", layout.segment_bytes)
        )

    return _texts(docs).mapInArrow(build_segments, from_arrow_schema(_SEGMENT_SCHEMA))


def _segments_from_index(index: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def filter_to_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment in (
            segment for batch in batches for segment in batch.to_struct_array()
        ):
            terms = _lookup_term_ids(segment["terms"].values, vocabulary)
            sizes = segment["sizes"].values.to_numpy()
            selected = np.flatnonzero(np.repeat(terms >= 0, sizes))
            encoded = _encode_postings(
                *(values[selected] for values in _decode_postings(segment))
            )
            row = (
                segment["doc_ids"].as_py(),
                segment["lengths"].as_py(),
                terms[terms >= 0],
                sizes[terms >= 0],
                encoded,
            )
            yield pa.record_batch([[value] for value in row], _SEGMENT_SCHEMA)

    return index.select(_INDEX_SCHEMA.names).mapInArrow(
        filter_to_vocabulary, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def _build_segment(
    batch: pa.RecordBatch, vocabulary: pa.Array | None
) -> pa.RecordBatch:
    """Build one segment row with the batch's document ids and lengths, sorted by id, and its posting lists.

    Only terms in ``vocabulary`` are indexed, or all terms if it is None.
    """
    batch = batch.sort_by("doc_id")
    words = split_words(batch["text"], _SEPARATORS)
    term = (
        words.occurrences
        if vocabulary is None
        else _lookup_term_ids(words.distinct, vocabulary)[words.occurrences]
    )
    doc = np.repeat(np.arange(len(batch), dtype=np.int32), words.per_text)
    selected = np.flatnonzero(term >= 0)
    postings, term_freqs = np.unique(
        term[selected].astype(np.int64) * len(batch) + doc[selected], return_counts=True
    )
    term, doc = np.divmod(postings, len(batch))
    terms, sizes = np.unique(term, return_counts=True)
    term_list = pa.ListArray.from_arrays(
        [0, len(terms)],
        words.distinct.cast(pa.binary()) if vocabulary is None else terms,
    )
    columns = [
        [batch["doc_id"].to_pylist()],
        [words.per_text],
        term_list,
        [sizes],
        [_encode_postings(doc, term_freqs)],
    ]
    return pa.record_batch(
        columns, _INDEX_SCHEMA if vocabulary is None else _SEGMENT_SCHEMA
    )


def _prune_segment(segment: pa.StructScalar) -> pa.RecordBatch:
    """Remove the documents listed in ``gone`` from an index segment and renumber the rest."""
    doc_ids, lengths, terms, sizes = (
        segment[name].values for name in ("doc_ids", "lengths", "terms", "sizes")
    )
    doc_mask = ~pc.is_in(doc_ids, segment["gone"].values).to_numpy(zero_copy_only=False)
    docs, term_freqs = _decode_postings(segment)
    posting_mask = doc_mask[docs]
    sizes = np.bincount(
        np.repeat(np.arange(len(terms)), sizes.to_numpy())[posting_mask],
        minlength=len(terms),
    )
    arrays = (
        doc_ids.filter(doc_mask),
        lengths.filter(doc_mask),
        terms.filter(sizes > 0),
        pa.array(sizes[sizes > 0]),
    )
    postings = _encode_postings(
        (np.cumsum(doc_mask) - 1)[docs[posting_mask]], term_freqs[posting_mask]
    )
    return pa.record_batch(
        [*(pa.ListArray.from_arrays([0, len(arr)], arr) for arr in arrays), [postings]],
        _INDEX_SCHEMA,
    )


def _lookup_term_ids(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each term's index in the vocabulary, or -1 if it is missing."""
    return pc.index_in(terms.cast(vocabulary.type), vocabulary).fill_null(-1).to_numpy()


def _encode_postings(docs: np.ndarray, term_freqs: np.ndarray) -> bytes:
    return pa.compress(
        np.concatenate([np.diff(docs, prepend=0), term_freqs]).astype(np.int32),
        "zstd",
        asbytes=True,
    )


def _decode_postings(segment: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Decode a segment's posting lists into concatenated arrays of document indexes and term frequencies."""
    n_bytes = 8 * int(segment["sizes"].values.to_numpy().sum())
    decompressed = (
        pa.decompress(segment["postings"].as_buffer(), n_bytes, "zstd")
        if n_bytes
        else b""
    )
    deltas, term_freqs = np.split(
        np.frombuffer(decompressed, np.int32).astype(np.int64), 2
    )
    return np.cumsum(deltas), term_freqs


def _compute_corpus_stats(
    segments: DataFrame, n_terms: int, scoring: Bm25
) -> _CorpusStats:
    lengths = segments.select(explode("lengths").alias("length")).where("length > 0")
    n_docs, total_length = lengths.agg(F.count("*"), F.sum("length")).first()
    doc_freqs = (
        segments.select(inline(arrays_zip("terms", "sizes")))
        .groupBy("terms")
        .sum("sizes")
        .toArrow()
    )
    weights = np.zeros(n_terms, np.int64)
    weights[doc_freqs[0].to_numpy()] = [
        scoring.weight(n_docs, doc_freq) for doc_freq in doc_freqs[1].to_pylist()
    ]
    return _CorpusStats(n_docs, total_length or 1, weights)


def _posting_lists(
    segment: pa.StructScalar, statistics: _CorpusStats, scoring: Bm25
) -> dict[int, PostingList]:
    """Return a stored segment's posting lists by term id, omitting those that contribute nothing to any score."""
    lengths, terms, sizes = (
        segment[name].values.to_numpy() for name in ("lengths", "terms", "sizes")
    )
    if not len(terms):
        return {}
    (docs, term_freqs), offsets = _decode_postings(segment), np.cumsum(sizes) - sizes
    length_norms = np.array(
        [scoring.length_percent(length, *statistics[:2]) for length in lengths.tolist()]
    )
    impacts = np.repeat(statistics.weights[terms], sizes) * scoring.saturation(
        term_freqs, length_norms[docs]
    )
    impacts *= segment["doc_ids"].values.is_valid().to_numpy(zero_copy_only=False)[docs]
    max_impacts = np.maximum.reduceat(impacts, offsets).tolist()
    per_term = zip(
        terms.tolist(),
        np.split(docs, offsets[1:]),
        np.split(impacts, offsets[1:]),
        max_impacts,
    )
    return {
        term: PostingList(*postings) for term, *postings in per_term if postings[-1]
    }
