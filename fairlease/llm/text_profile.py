"""Per-document counts and histograms used by the quality rules."""

import string
import unicodedata
from collections import Counter
from itertools import repeat

import numpy as np

CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol")
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Common words are binned by frequency rank (1, 2, 3-4, 5-8 and so on), because per-document counts of the
# rarer ones are too sparse to compare. The last bin holds all other words.
COMMON_WORDS = 64
WORD_BINS = COMMON_WORDS.bit_length() + 1
# Without a common-word list, a word counts as common if it recurs within a window of this many words.
RECURRENCE_WINDOW_WORDS = 30
RECURRENCE_BINS = 3

_PROSE_PUNCTUATION = ".,;:?!'\"()-"
_SYMBOLS = list(b"#*$%&|<>")
_REPEAT_WINDOW = 5
_ASCII = bytes(range(128))
_NOT_LETTERS = (string.punctuation + string.digits).encode()
_WORD_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _NOT_LETTERS,
    string.ascii_lowercase.encode() + b" " * len(_NOT_LETTERS),
)
_RANK_TO_BIN = [rank.bit_length() for rank in range(COMMON_WORDS)]


def base_counts(text: bytes) -> dict[str, int]:
    """Compute the ``BASE_COUNTS`` of a UTF-8 text, splitting words on ASCII whitespace."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    # Bytes 128 to 191 are UTF-8 continuation bytes.
    word_chars = (
        len(text)
        - byte_counts[128:192].sum()
        - byte_counts[9:14].sum()
        - byte_counts[32]
    )
    counts = (
        len(words),
        word_chars,
        byte_counts[_SYMBOLS].sum(),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )
    return dict(zip(BASE_COUNTS, counts))


def class_histogram(text: bytes) -> list[int]:
    """Count the code points in each of the ``CHARACTER_CLASSES``."""
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=128)[:128] @ _ASCII_CLASSES
    )
    for character, count in Counter(
        text.translate(None, _ASCII).decode(errors="replace")
    ).items():
        class_counts[_character_class(character)] += count
    return class_counts.tolist()


def tokenize_words(text: bytes) -> list[bytes]:
    """Split a text on ASCII whitespace, punctuation and digits, lowercasing A-Z."""
    return text.translate(_WORD_NORMALIZATION_TABLE).split()


def word_histogram(words: list[bytes], common_words: bytes) -> list[int]:
    """Count the words in each of the ``WORD_BINS``, given a language's space-separated common words in rank order."""
    word_to_bin = dict(zip(common_words.split(), _RANK_TO_BIN))
    bins = bytes(map(word_to_bin.get, words, repeat(WORD_BINS - 1)))
    return np.bincount(np.frombuffer(bins, np.uint8), minlength=WORD_BINS).tolist()


def recurrence_histogram(words: list[bytes]) -> list[int]:
    """Count the words that occur once, twice and more than twice within their window.

    The last window overlaps the previous one if needed to reach full size. Prose in any language repeats
    a few words frequently, whereas a keyword list does not.
    """
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    if len(words) < RECURRENCE_WINDOW_WORDS:
        return [0] * RECURRENCE_BINS
    windows = np.append(
        hashes[: (len(words) - 1) // RECURRENCE_WINDOW_WORDS * RECURRENCE_WINDOW_WORDS],
        hashes[-RECURRENCE_WINDOW_WORDS:],
    )
    windows = windows.reshape(-1, RECURRENCE_WINDOW_WORDS)
    windows.sort()
    is_first = np.ones(windows.shape, bool)
    is_first[:, 1:] = windows[:, 1:] != windows[:, :-1]
    counts = np.diff(np.flatnonzero(is_first), append=windows.size)
    return (
        np.bincount(np.minimum(counts, RECURRENCE_BINS) - 1, counts, RECURRENCE_BINS)
        .astype(int)
        .tolist()
    )


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        name = "capital" if character.isupper() else "letter"
    elif category[0] == "P" and (
        character in _PROSE_PUNCTUATION or not character.isascii()
    ):
        name = "punctuation"
    else:
        name = (
            "digit"
            if category[0] == "N"
            else "space" if character.isspace() else "symbol"
        )
    return CHARACTER_CLASSES.index(name)


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(zip(*[words[offset:] for offset in range(_REPEAT_WINDOW)]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    is_repeated = np.fromiter(map(counts.get, windows), np.int64) > 1
    return int(
        np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW, np.int8)))
    )


_ASCII_CLASSES = np.eye(len(CHARACTER_CLASSES), dtype=np.int64)[
    [_character_class(chr(code)) for code in _ASCII]
]
