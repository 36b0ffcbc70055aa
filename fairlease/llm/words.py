"""Vectorized word tokenization that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from fairlease.llm.batches import flatten_binary, find_runs
from fairlease.llm.corpus import text_or_empty


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``distinct`` is the vocabulary and ``occurrences`` holds each token's index into it.

    ``per_text`` holds each text's token count. ``breaks`` lists, in ascending order, the token positions
    that follow a break character.
    """

    distinct: pa.Array
    occurrences: np.ndarray
    per_text: np.ndarray
    breaks: np.ndarray


def newline_terminated_text() -> Column:
    """Return the text as UTF-8 with a trailing newline, so that words cannot span adjacent texts."""
    return concat(text_or_empty(), lit("\n")).cast("binary").alias("text")


def split_words(
    texts: pa.Array, separators: bytes, break_chars: bytes = b""
) -> TokenizedTexts:
    """Split newline-terminated texts on the ASCII ``separators``, lowercasing A-Z.

    Separators that are also in ``break_chars`` are recorded in ``breaks``.
    """
    data, text_offsets = flatten_binary(texts)
    raw = data.tobytes()
    starts, ends = find_runs(~_byte_mask(raw, separators))
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    word_bytes = raw.translate(bytes(range(256)).lower(), separators)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)],
    )
    encoded = words.dictionary_encode()
    breaks = np.searchsorted(
        starts, np.flatnonzero(_byte_mask(raw, break_chars)) if break_chars else []
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(starts, text_offsets)),
        breaks[np.diff(breaks, prepend=-1) > 0],
    )


def _byte_mask(raw: bytes, characters: bytes) -> np.ndarray:
    return np.frombuffer(
        raw.translate(bytes(value in characters for value in range(256))), bool
    )
