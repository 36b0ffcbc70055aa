"""Compute exact counts of all frequent phrases in a corpus, per language and one phrase length at a time.

An n-gram can be frequent only if its (n-1)-word prefix and suffix are both frequent (Agrawal and Srikant's Apriori
property). Self-joining all shorter phrases would generate too many candidates, so the text is used as a prefilter:
each window is keyed by the fingerprints of its prefix and suffix, and only pairs with minimum support are kept.
Fingerprint collisions can add candidates but never drop one.

Candidates are partitioned into shards, with one double-array trie per shard. Each task looks up all its windows
in the tries and counts the accepting states, and the partial counts are summed per shard. The tries are broadcast
if they fit within a size limit. Otherwise they remain distributed and the windows are shuffled by shard.

Each word is identified by its *symbol*, a 64-bit hash of the word and its language.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, row_number, substring_index
from xxhash import xxh64_intdigest

from fairlease.llm.batches import slice_batches
from fairlease.llm.double_array import DoubleArray
from fairlease.llm.words import TokenizedTexts, split_words
from fairlease.operators.joins import salted_join, get_shuffle_partitions
from fairlease.sources.scratch import materialize, materialize_steps

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_SEPARATORS = _PHRASE_DELIMITERS + b" \t"
# Use Spark's xxhash64 seed so that symbols match between Python and SQL.
_SEED = 42
_MARK_BITS = 32
_MARK_SHIFT = 3
_SLICE_BYTES = 4 * 1024 * 1024
_WITNESSES_PER_BUCKET = 2_000_000
_TRIE_SCHEMA = "shard long, base binary, check binary, phrases binary"
_SHARD_COUNTS_SCHEMA = "shard long, numbers binary, counts binary"


@dataclass(frozen=True)
class TrieLimits:
    """Average phrases per trie and broadcast threshold for their total size. Neither affects the counts."""

    phrases_per_trie: int = 100_000
    broadcast_bytes: int = 128 * 1024 * 1024


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` per ``lang``, given rows of ``lang`` and delimiter-terminated ``text``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _iter_word_chunks(batches):
            columns = [
                pa.repeat(lang, len(words.distinct)),
                words.distinct.cast(pa.binary()),
            ]
            yield pa.record_batch(
                [*columns, np.bincount(words.occurrences)], ["lang", "word", "count"]
            )

    partial_counts = texts.mapInArrow(
        count_partition, "lang string, word binary, count long"
    )
    return partial_counts.groupBy("lang", col("word").cast("string").alias("word")).agg(
        F.sum("count").alias("count")
    )


def frequent_words(counts: DataFrame, min_count: int) -> DataFrame:
    """Return frequent words from ``count_words`` as one-word phrases in the ``count_frequent_phrases`` schema."""
    return counts.filter(col("count") >= min_count).selectExpr(
        "lang",
        "word as phrase",
        "array(xxhash64(lang, word)) as symbols",
        "count",
        "array(count) as heads",
        "array(count) as tails",
    )


def count_frequent_phrases(
    texts: DataFrame,
    shorter_phrases: DataFrame,
    n_words: int,
    min_count: int,
    corpus_words: int,
    limits: TrieLimits,
) -> DataFrame:
    """Count frequent phrases of length ``n_words``, given materialized ``shorter_phrases`` of length ``n_words - 1``.

    Each row has ``lang``, ``phrase``, ``symbols`` and ``count``. ``heads`` holds the prefix counts, from the first
    word up to the full phrase; ``tails`` holds the suffix counts, from the full phrase down to the last word.
    """

    def compute_phrases() -> DataFrame:
        frequent_pairs = materialize(
            _find_frequent_fingerprint_pairs(texts, n_words, min_count, corpus_words),
            "nominated",
        )
        n_shards = max(math.ceil(frequent_pairs.count() / limits.phrases_per_trie), 1)
        sharded = _apriori_join(frequent_pairs, shorter_phrases, n_words).withColumn(
            "shard", _fingerprint_column() % n_shards
        )
        phrase_id = (
            row_number().over(Window.partitionBy("shard").orderBy("phrase", "lang")) - 1
        )
        candidates = materialize(sharded.withColumn("number", phrase_id), "candidates")
        counts = _count_candidates(
            texts, _build_tries(candidates), n_words, n_shards, limits
        ).filter(col("count") >= min_count)
        return candidates.join(counts.hint("merge"), ["shard", "number"]).selectExpr(
            "lang",
            "phrase",
            "symbols",
            "count",
            "heads || array(count) as heads",
            "array(count) || tails as tails",
        )

    return materialize_steps(texts.sparkSession, "phrases", compute_phrases)


def _iter_word_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, TokenizedTexts]]:
    """Tokenize a partition's texts in single-language chunks of a few megabytes."""
    for chunk in slice_batches(batches, "text", _SLICE_BYTES):
        for lang in pc.unique(chunk["lang"]):
            words = split_words(
                chunk["text"].filter(pc.equal(chunk["lang"], lang)),
                _SEPARATORS,
                _PHRASE_DELIMITERS,
            )
            if len(words.occurrences):
                yield lang.as_py(), words


def _iter_ngram_windows(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[np.ndarray]:
    """Yield a symbol matrix per chunk, with a row for each ``n_words`` window that spans no phrase delimiter."""
    for lang, words in _iter_word_chunks(batches):
        hash_word = partial(xxh64_intdigest, seed=xxh64_intdigest(lang.encode(), _SEED))
        symbols = np.fromiter(
            map(hash_word, words.distinct.to_numpy(zero_copy_only=False)), np.uint64
        )
        symbols = symbols[words.occurrences]
        is_valid_start = np.ones(len(symbols), bool)
        for offset in range(1, n_words):
            is_valid_start[words.breaks[words.breaks >= offset] - offset] = False
        if len(starts := np.flatnonzero(is_valid_start)):
            yield np.column_stack(
                [symbols[starts + position] for position in range(n_words)]
            )


def _fingerprint_phrases(phrases: np.ndarray) -> np.ndarray:
    """Compute a 32-bit fingerprint for each row of symbols."""
    hashes = np.zeros(len(phrases), np.uint64)
    for position, symbols in enumerate(phrases.T):
        hashes ^= symbols >> (_MARK_SHIFT * position % _MARK_BITS)
    return hashes & (2**_MARK_BITS - 1)


def _fingerprint_column() -> Column:
    """Return the Spark SQL equivalent of ``_fingerprint_phrases`` for the ``symbols`` column."""
    shifted = f"transform(symbols, (symbol, place) -> shiftrightunsigned(symbol, {_MARK_SHIFT} * place % {_MARK_BITS}))"
    return expr(
        f"aggregate({shifted}, 0L, (mixed, part) -> mixed ^ part) & {2**_MARK_BITS - 1}"
    )


def _find_frequent_fingerprint_pairs(
    texts: DataFrame, n_words: int, min_count: int, corpus_words: int
) -> DataFrame:
    """Return the (``head``, ``tail``) fingerprint pairs that occur in at least ``min_count`` windows."""
    n_buckets = max(
        math.ceil(corpus_words / _WITNESSES_PER_BUCKET), get_shuffle_partitions(texts)
    )

    def emit_pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _iter_ngram_windows(batches, n_words):
            head = _fingerprint_phrases(windows[:, :-1])
            tail = _fingerprint_phrases(windows[:, 1:])
            # The upper bits select the bucket, so mix in both fingerprints to avoid skew from common words.
            keys = np.sort((head ^ tail) << _MARK_BITS | tail)
            keys = np.concatenate(
                [
                    keys[:min_count],
                    keys[min_count:][keys[min_count:] != keys[:-min_count]],
                ]
            )
            buckets = ((keys >> _MARK_BITS) * n_buckets >> _MARK_BITS).astype(np.int64)
            bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            offsets = pa.py_buffer(
                (8 * np.append(bucket_starts, len(keys))).astype(np.int32)
            )
            packed = pa.Array.from_buffers(
                pa.binary(), len(bucket_starts), [None, offsets, pa.py_buffer(keys)]
            )
            yield pa.record_batch({"bucket": buckets[bucket_starts], "keys": packed})

    def filter_frequent_pairs(bucket: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(bucket["keys"].to_pylist()), np.uint64))
        shifted_keys = keys[min_count - 1 :]
        keys = np.unique(shifted_keys[shifted_keys == keys[: len(shifted_keys)]])
        tail = keys & (2**_MARK_BITS - 1)
        return pa.table(
            {
                "head": ((keys >> _MARK_BITS) ^ tail).view(np.int64),
                "tail": tail.view(np.int64),
            }
        )

    pair_keys = texts.mapInArrow(emit_pair_keys, "bucket long, keys binary")
    return pair_keys.groupBy("bucket").applyInArrow(
        filter_frequent_pairs, "head long, tail long"
    )


def _apriori_join(
    frequent_pairs: DataFrame, shorter_phrases: DataFrame, n_words: int
) -> DataFrame:
    """Build candidates by joining frequent phrases that match a fingerprint pair and overlap by ``n_words - 2``."""
    heads = shorter_phrases.select(
        _fingerprint_column().alias("head"), "lang", "phrase", "symbols", "heads"
    )
    last_word = substring_index("phrase", " ", -1).alias("last_word")
    tails = shorter_phrases.select(
        _fingerprint_column().alias("tail"),
        "lang",
        last_word,
        col("symbols").alias("rest"),
        "tails",
    )
    head_matches = materialize(
        salted_join(frequent_pairs, heads.hint("merge"), ["head"], "inner"), "begun"
    )
    joined = salted_join(head_matches, tails.hint("merge"), ["tail", "lang"], "inner")
    return joined.filter(
        f"slice(symbols, 2, {n_words - 2}) = slice(rest, 1, {n_words - 2})"
    ).selectExpr(
        "lang",
        "phrase || ' ' || last_word as phrase",
        "slice(symbols, 1, 1) || rest as symbols",
        "heads",
        "tails",
    )


def _build_tries(candidates: DataFrame) -> DataFrame:
    def build_trie(shard: pa.Table) -> pa.Table:
        symbols = (
            shard.sort_by("number")["symbols"].combine_chunks().flatten().to_numpy()
        )
        trie = DoubleArray.of(symbols.view(np.uint64).reshape(len(shard), -1))
        return pa.table(
            [shard["shard"][:1], *([part.tobytes()] for part in trie)],
            ["shard", *trie._fields],
        )

    partitioned = candidates.select("shard", "number", "symbols").repartition(
        get_shuffle_partitions(candidates), "shard"
    )
    tries = partitioned.groupBy("shard").applyInArrow(build_trie, _TRIE_SCHEMA)
    return materialize(
        tries.selectExpr("*", "2 * length(base) + length(phrases) as n_bytes"), "tries"
    )


def _count_candidates(
    texts: DataFrame, tries: DataFrame, n_words: int, n_shards: int, limits: TrieLimits
) -> DataFrame:
    """Return the materialized ``count`` of each candidate that occurs, keyed by ``shard`` and ``number``."""
    if (tries.agg(F.sum("n_bytes")).first()[0] or 0) > limits.broadcast_bytes:
        return _sum_shard_counts(_count_with_shuffle(texts, tries, n_words, n_shards))
    sc = texts.sparkSession.sparkContext
    broadcasts = {}
    try:
        for trie in tries.toLocalIterator():
            broadcasts[trie.shard] = sc.broadcast((trie.base, trie.check, trie.phrases))

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(int)
            for shard, windows in _group_windows_by_shard(batches, n_words, n_shards):
                if shard in broadcasts:
                    totals[shard] += DoubleArray.from_bytes(
                        *broadcasts[shard].value, n_words
                    ).count(windows)
            return (
                _serialize_shard_counts(shard, counts)
                for shard, counts in totals.items()
            )

        return _sum_shard_counts(
            texts.mapInArrow(count_partition, _SHARD_COUNTS_SCHEMA)
        )
    finally:
        for trie in broadcasts.values():
            trie.destroy()


def _count_with_shuffle(
    texts: DataFrame, tries: DataFrame, n_words: int, n_shards: int
) -> DataFrame:
    """Shuffle each chunk's distinct windows by shard and count them by streaming through that shard's trie."""

    def preaggregate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in _iter_ngram_windows(batches, n_words):
            shards = (_fingerprint_phrases(windows) % n_shards).astype(np.int64)
            order = np.lexsort([*windows.T, shards])
            windows, shards = windows[order], shards[order]
            run_starts = np.flatnonzero(
                np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
            )
            weighted = np.column_stack(
                [
                    windows[run_starts],
                    np.diff(run_starts, append=len(windows)).astype(np.uint64),
                ]
            )
            unique_shards, shard_starts = np.unique(
                shards[run_starts], return_index=True
            )
            packed = [part.tobytes() for part in np.split(weighted, shard_starts[1:])]
            yield pa.record_batch({"shard": unique_shards, "windows": packed})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, trie = None, None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(shards, prepend=-1)), len(batch)]
            ):
                if batch["base"][start].is_valid:
                    buffers = (
                        batch[name][start].as_py() for name in DoubleArray._fields
                    )
                    shard = int(shards[start])
                    trie = DoubleArray.from_bytes(*buffers, n_words)
                if shards[start] == shard:
                    packed = b"".join(
                        batch["windows"][start:stop].drop_null().to_pylist()
                    )
                    weighted = np.frombuffer(packed, np.uint64).reshape(-1, n_words + 1)
                    yield _serialize_shard_counts(
                        shard, trie.count(weighted[:, :-1], weighted[:, -1])
                    )

    rows = tries.unionByName(
        texts.mapInArrow(preaggregate_windows, "shard long, windows binary"),
        allowMissingColumns=True,
    )
    return (
        rows.repartition("shard")
        .sortWithinPartitions("shard", isnull("base"))
        .mapInArrow(count_partition, _SHARD_COUNTS_SCHEMA)
    )


def _group_windows_by_shard(
    batches: Iterable[pa.RecordBatch], n_words: int, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's windows, grouped by the shard they hash to."""
    for windows in _iter_ngram_windows(batches, n_words):
        shards = (_fingerprint_phrases(windows) % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        sorted_windows = windows.take(np.argsort(shards, kind="stable"), axis=0)
        for shard, shard_windows in enumerate(
            np.split(sorted_windows, np.cumsum(np.bincount(shards))[:-1])
        ):
            if len(shard_windows):
                yield shard, shard_windows


def _serialize_shard_counts(shard: int, counts: np.ndarray) -> pa.RecordBatch:
    phrase_ids = np.flatnonzero(counts).astype(np.int32)
    return pa.record_batch(
        {
            "shard": [shard],
            "numbers": [phrase_ids.tobytes()],
            "counts": [counts[phrase_ids].tobytes()],
        }
    )


def _sum_shard_counts(shard_counts: DataFrame) -> DataFrame:
    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for phrase_ids, counts in zip(batch["numbers"], batch["counts"]):
                phrase_ids = np.frombuffer(phrase_ids.as_py(), np.int32)
                if (pad_length := phrase_ids.max(initial=-1) + 1 - len(totals)) > 0:
                    totals = np.pad(totals, (0, pad_length))
                totals[phrase_ids] += np.frombuffer(counts.as_py(), np.int64)
        matched_ids = np.flatnonzero(totals).astype(np.int32)
        yield pa.record_batch(
            {
                "shard": pa.repeat(key[0], len(matched_ids)),
                "number": matched_ids,
                "count": totals[matched_ids],
            }
        )

    total_counts = shard_counts.groupBy("shard").applyInArrow(
        merge_counts, "shard long, number int, count long"
    )
    return materialize(total_counts, "counts")
