"""Byte-level BPE encoding and decoding, with merges applied to many documents at once.

Encoding word by word repeats the same merges millions of times. Instead, each task splits a slice of its
partition into words, deduplicates them, and builds an inverted index from token pair to positions.
Every merge is then applied once, in rank order, to all its positions, and only the adjacent pairs
are reindexed. The slice size is bounded, and words are never shuffled: joining ids back to every
word of the corpus would cost far more than re-encoding the common words in each task.

Pre-tokenisation is deduplicated too. Texts are first split into *chunks* at boundaries that no word can span, and the
split pattern runs once per distinct chunk.

Null or empty text produces no token ids. Special-token strings are treated as ordinary text. Rows are encoded
independently, so null document ids and duplicate rows need no special handling.
"""

import base64
import os
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fairlease.llm.batches import flatten_binary, slice_batches, find_runs
from fairlease.llm.corpus import text_bytes

# Pre-tokenisation pattern of the 50k vocabularies: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DOCUMENTS_PER_BATCH = 256
# Sentinel token ids that never take part in a merge.
_WORD_END, _MERGED_AWAY = -1, -2
# A code point that no version of Unicode will ever assign.
_UNASSIGNED = "\uffff"


class Vocabulary:
    """A BPE vocabulary: tokens by rank, the pre-tokenisation pattern, and the merge pair for each token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        self.pattern = pattern
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.whole_words: dict[bytes, int] = {}
        merges = []
        for token, rank in ranks.items():
            parts = _recover_merge_pair(token, ranks)
            if len(parts) > 2:
                # No merge produces this token, so it is only emitted for an exact whole-word match.
                self.whole_words[token] = rank
            elif any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"The ranks are no order of merges: {token!r} comes before one of its parts."
                )
            elif len(parts) == 2:
                merges.append((ranks[parts[0]], ranks[parts[1]], rank))
        left, right, self._merged = np.array(sorted(merges), np.int32).reshape(-1, 3).T
        self._pairs = _pair_codes(left, right)
        self.pair_of = np.zeros((len(self.tokens), 2), np.int32)
        self.pair_of[self._merged] = np.column_stack([left, right])

    def merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the mergeable token pairs and the rank of each merge."""
        codes = _pair_codes(left, right)
        slots = np.searchsorted(self._pairs, codes)
        in_bounds = np.flatnonzero(slots < len(self._pairs))
        mergeable = in_bounds[self._pairs[slots[in_bounds]] == codes[in_bounds]]
        return mergeable, self._merged[slots[mergeable]]


def load_vocabulary(
    filename: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a rank file, with a base64 token and its rank on each line. ``directory`` defaults to ``TOKENIZER_DIR``."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    entries = (line.split() for line in lines if line.strip())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    replay_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Tokenise documents into ``doc_id`` and ``ids``. With ``round_trip``, also return the ``decoded`` bytes.

    Merges are applied to about ``replay_bytes`` of text at a time, which determines memory usage per task.
    """
    split_words = make_word_splitter(vocabulary.pattern)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", replay_bytes):
            chunks, chunk_indices = distinct_chunks(batch["text"], vocabulary.pattern)
            words, word_indices = _distinct_words(chunks, split_words)
            encoded_chunks = _concat_token_ids(
                apply_merges(words, vocabulary), word_indices
            )
            for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                ids = _concat_token_ids(
                    encoded_chunks, chunk_indices.slice(start, _DOCUMENTS_PER_BATCH)
                )
                columns = {"doc_id": batch["doc_id"].slice(start, len(ids)), "ids": ids}
                yield pa.record_batch(
                    columns
                    | (
                        {"decoded": _decode_tokens(ids, vocabulary.tokens)}
                        if round_trip
                        else {}
                    )
                )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
        + ", decoded binary" * round_trip
    )
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        encode_partition, schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null if any id is null or unknown."""
    tokens = vocabulary.tokens

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_tokens(ids, tokens)

    return encoded.withColumn("decoded", decode_udf("ids"))


def distinct_chunks(texts: pa.Array, pattern: str) -> tuple[pa.Array, pa.ListArray]:
    """Split UTF-8 texts into chunks and return the distinct chunks and each text's indices into them.

    ``SPLIT_PATTERN`` has no lookbehind and never matches across a transition from non-whitespace to whitespace, so
    texts can safely be split there. Other patterns give no such guarantee, so each text is then a single chunk.
    """
    data, text_offsets = flatten_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if pattern == SPLIT_PATTERN:
        # Visible ASCII characters and the two-byte characters U+00C0 to U+07FF are never whitespace.
        lead_byte = data[:-2]
        prev_byte = data[1:-1]
        next_byte = data[2:]
        is_boundary[2:-1] = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
            (prev_byte >= 0x80) & (lead_byte >= 0xC3) & (lead_byte < 0xE0)
        )
        is_boundary[2:-1] &= (next_byte == ord(" ")) | (next_byte == ord("\n"))
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    dict_encoded = chunks.dictionary_encode()
    return dict_encoded.dictionary, pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets), dict_encoded.indices
    )


def make_word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits text into matches of ``pattern`` the same way tiktoken does.

    The ``regex`` module adopts new Unicode versions long before tiktoken and Arrow do. Letters and digits that
    Arrow does not support yet are matched as unassigned code points, as they would otherwise join adjacent words.
    """
    word_re = regex.compile(pattern)
    unsupported_re = _unsupported_char_pattern()

    def split_words(text: str) -> list[str]:
        if text.isascii() or unsupported_re is None or not unsupported_re.search(text):
            return word_re.findall(text)
        return [
            text[slice(*match.span())]
            for match in word_re.finditer(unsupported_re.sub(_UNASSIGNED, text))
        ]

    return split_words


def apply_merges(words: Sequence[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Apply the BPE merges in rank order and return the token ids of each word."""
    # Store all words in one doubly linked list of tokens, with a sentinel before and after each word.
    starts = np.cumsum([0, *map(len, words)])
    tokens = np.insert(
        vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)], starts, _WORD_END
    )
    boundaries = starts + np.arange(len(starts))
    for word_index in (
        word_index
        for word_index, word in enumerate(words)
        if word in vocabulary.whole_words
    ):
        tokens[boundaries[word_index] + 1 : boundaries[word_index + 1]] = _MERGED_AWAY
        tokens[boundaries[word_index] + 1] = vocabulary.whole_words[words[word_index]]
    prev_pos = np.arange(-1, len(tokens) - 1, dtype=np.int32)
    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    positions_by_rank = defaultdict(list)

    def index_pairs(positions: np.ndarray) -> None:
        mergeable, ranks = vocabulary.merges(
            tokens[positions], tokens[next_pos[positions]]
        )
        order = np.argsort(ranks)
        positions = positions[mergeable[order]]
        ranks = ranks[order]
        group_starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, (start, stop) in zip(
            ranks[group_starts].tolist(), pairwise([*group_starts.tolist(), len(ranks)])
        ):
            positions_by_rank[rank].append(positions[start:stop])

    index_pairs(prev_pos[1:].copy())
    for rank in range(len(vocabulary.tokens)):
        if rank not in positions_by_rank:
            continue
        left, right = vocabulary.pair_of[rank]
        left_pos = np.concatenate(positions_by_rank.pop(rank))
        # Lazy deletion: drop entries invalidated by earlier merges here, instead of searching for them on each merge.
        left_pos = left_pos[
            (tokens[left_pos] == left) & (tokens[next_pos[left_pos]] == right)
        ]
        if not len(left_pos):
            continue
        if left == right:
            left_pos = _select_non_overlapping(np.unique(left_pos), next_pos)
        right_pos = next_pos[left_pos]
        tokens[left_pos], tokens[right_pos] = rank, _MERGED_AWAY
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[left_pos]] = left_pos
        index_pairs(np.concatenate([prev_pos[left_pos], left_pos]))

    is_token = tokens >= 0
    return pa.ListArray.from_arrays(
        np.cumsum(is_token, dtype=np.int32)[boundaries], tokens[is_token]
    )


@cache
def _unsupported_char_pattern() -> re.Pattern | None:
    """Return a pattern for letters and digits that ``regex`` supports but Arrow does not, or None if there are none."""
    alphanumerics = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    code_points = [
        ord(char)
        for char in alphanumerics.filter(
            pc.invert(pc.utf8_is_printable(alphanumerics))
        ).to_pylist()
    ]
    if not code_points:
        return None
    ranges = "".join(
        f"{chr(start)}-{chr(end - 1)}"
        for start, end in zip(*find_runs(np.bincount(code_points) > 0))
    )
    # Check a single wide range first: it rejects ordinary text many times faster than the full list of ranges.
    return re.compile(f"[{chr(code_points[0])}-{chr(code_points[-1])}](?<=[{ranges}])")


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Select every other pair in a run of overlapping pairs such as "aaaa", to match left-to-right merging."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _recover_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes by rank, stopping before the final merge. In any word, the token can only form this way."""
    parts = [bytes([value]) for value in token]
    while len(parts) > 2:
        candidates = [
            (ranks[left + right], pos)
            for pos, (left, right) in enumerate(pairwise(parts))
            if left + right in ranks
        ]
        if not candidates:
            break
        _, pos = min(candidates)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def _distinct_words(
    chunks: pa.Array, split_words: Callable[[str], list[str]]
) -> tuple[list[bytes], pa.ListArray]:
    """Split chunks into words and return the distinct words and each chunk's indices into them."""
    word_to_index = defaultdict(count().__next__)
    indices = array("i")
    offsets = array("i", [0])
    for chunk in chunks.to_numpy(zero_copy_only=False):
        indices.extend(
            map(word_to_index.__getitem__, split_words(chunk.decode(errors="replace")))
        )
        offsets.append(len(indices))
    return [word.encode() for word in word_to_index], pa.ListArray.from_arrays(
        np.asarray(offsets), np.asarray(indices)
    )


def _concat_token_ids(
    encoded_parts: pa.ListArray, part_indices: pa.ListArray
) -> pa.ListArray:
    """For each row of ``part_indices``, concatenate the token ids of the ``encoded_parts`` it references."""
    gathered = encoded_parts.take(part_indices.flatten())
    offsets = part_indices.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        gathered.offsets.take(offsets - offsets[0]), gathered.values
    )


def _decode_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    in_bounds = pc.and_(
        pc.greater_equal(ids.values, 0), pc.less(ids.values, len(tokens))
    )
    token_bytes = pa.ListArray.from_arrays(
        ids.offsets, tokens.take(pc.if_else(in_bounds, ids.values, None))
    )
    return pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)
