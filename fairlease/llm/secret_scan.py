"""Detect credentials using regex patterns and a randomness score.

The base kinds are ``assign`` (a name such as "password" and its value of six or more characters; the span
covers both), ``access`` (a cloud access key id) and ``hex`` (24 or more lowercase hex digits). Matches of
each kind are leftmost and non-overlapping. All other long tokens are scored by two character-level Markov
models, one for random strings and one for ordinary identifiers. If the log-likelihood ratio favours the
first, the token is reported as a ``random`` span. This catches key formats that no pattern covers.

Rows are scanned independently, so null ids and duplicate rows need no special handling. Null or empty texts
have no spans, and very long texts are scanned in full, in linear time.
"""

import re
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    right,
    sha2,
    translate,
    unhex,
    upper,
    xxhash64,
)

from fairlease.llm.corpus import training_sample, text_or_empty
from fairlease.llm.spans import Span, redact, span_report

BASE_KINDS = ("assign", "access", "hex")

_KINDS = (*BASE_KINDS, "random")
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MIN_ASSIGNED_LENGTH = 6

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_STATE_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES)), [len(chars) for chars in _CHAR_CLASSES]
)
_TO_STATES = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))
_TOKEN = re.compile(f"[{_ALPHABET}]{{16,}}")
# Interpolation weight of the character-class transition probabilities. This smoothing keeps bigrams
# unseen in training, such as those from another language, from being scored as random.
_CLASS_WEIGHT = 0.4
# Tokens with fewer distinct characters are treated as separator lines or placeholders.
_MIN_DISTINCT = 6
# Words common in source code identifiers, regardless of the corpus language.
_CODE_WORDS = (
    "get set read write open close create update delete find load save parse build check send with from "
    "string number value object array list table index buffer stream file path name type size count length "
    "user account client server service request response message error event handler manager factory "
    "config default option result query input output source target window button color image format"
).split()


@dataclass(frozen=True)
class RandomnessModel:
    """Character bigram model that distinguishes random strings from identifiers.

    ``log_ratios[a, b]`` is the log-likelihood ratio (random vs. identifier), in bits, of character b following a.
    A token of 16 or more characters is a secret if it scores at least ``min_bits`` in total and
    ``min_bits_per_step`` per transition on average.
    """

    log_ratios: np.ndarray
    min_bits: float = 12.0
    min_bits_per_step: float = 0.4

    def bits(self, token: str) -> float:
        """Return the log-likelihood ratio of a string of letters, digits and ``+/_-``."""
        states = np.frombuffer(token.encode().translate(_TO_STATES), np.uint8)
        return float(self.log_ratios[states[:-1], states[1:]].sum())

    def looks_random(self, token: str) -> bool:
        """Return whether the token has enough distinct characters and meets both score thresholds."""
        threshold = max(self.min_bits, self.min_bits_per_step * (len(token) - 1))
        return len(set(token)) >= _MIN_DISTINCT and self.bits(token) >= threshold


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on rows of ``token`` and the boolean ``is_random``.

    Rows with nulls and transitions involving characters outside the alphabet are ignored. If either class has
    no samples, the model flags nothing as random. Only the transition counts are collected to the driver.
    """
    bigrams = explode(
        regexp_extract_all("token", lit(f"(?=([{_ALPHABET}]{{2}}))"), 1)
    ).alias("step")
    counts_df = (
        samples.filter("is_random is not null")
        .select("is_random", bigrams)
        .groupBy("is_random", "step")
        .count()
    )
    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for is_random, (first, second), count in counts_df.collect():
        counts[int(is_random), _ALPHABET.index(first), _ALPHABET.index(second)] = count
    identifier_counts, random_counts = counts
    if not identifier_counts.any() or not random_counts.any():
        return RandomnessModel(np.zeros_like(random_counts))
    return RandomnessModel(
        np.log2(
            _transition_probabilities(random_counts)
            / _transition_probabilities(identifier_counts)
        )
    )


def generate_labelled_tokens(
    docs: DataFrame, sample_documents: int = 2000, n_synthetic: int = 20_000
) -> DataFrame:
    """Generate ``token`` and ``is_random`` training samples for an unlabelled corpus.

    Negatives are phrases formatted in common identifier styles: those from about ``sample_documents`` documents,
    plus ``n_synthetic`` built from programming words. Positives are ``n_synthetic`` digests in common key encodings.
    """
    phrases = regexp_extract_all(
        text_or_empty(), lit(r"\b[a-z]{1,30}+(?: [a-z]{1,30}+){2}\b"), 0
    )
    sampled_texts = (
        training_sample(docs, sample_documents, "text").select("text").distinct()
    )
    synthetic_ids = docs.sparkSession.range(n_synthetic)
    code_words = [
        lit(_CODE_WORDS)[pmod(F.hash("id", lit(i)), lit(len(_CODE_WORDS)))]
        for i in range(3)
    ]
    negatives = sampled_texts.select(explode(phrases).alias("phrase")).union(
        synthetic_ids.select(concat_ws(" ", *code_words))
    )

    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/=", "")
    encodings = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        upper(base62),
        lower(base62),
    ]
    positives = synthetic_ids.select(
        array(*encodings, base62)[col("id") % (len(encodings) + 1)], lit(True)
    )
    return (
        negatives.select(_format_as_identifier(col("phrase")), lit(False))
        .union(positives)
        .toDF("token", "is_random")
    )


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return ``doc_id`` and ``spans``, with spans sorted by start and then by kind in ``_KINDS`` order."""
    return span_report(docs, partial(scan_for_secrets, model=model))


def redact_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return all documents with each secret replaced by a placeholder such as ``[ACCESS]``."""
    return redact(docs, partial(scan_for_secrets, model=model))


def scan_for_secrets(text: str, model: RandomnessModel) -> list[Span]:
    """Return the secret spans in a text. Tokens fully covered by base spans are not reported again."""
    spans = []
    if "=" in text or ":" in text:
        assignments = _ASSIGNMENT.finditer(text)
        spans += [
            Span("assign", *match.span())
            for match in assignments
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH
        ]
    tokens = list(_TOKEN.finditer(text))
    # Both patterns match only token characters, so it is enough to search within tokens.
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        spans += [
            Span(kind, *match.span())
            for token in tokens
            for match in pattern.finditer(text, *token.span())
        ]
    if tokens:
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        candidates = (
            token for token in tokens if not covered[slice(*token.span())].all()
        )
        spans += [
            Span("random", *token.span())
            for token in candidates
            if model.looks_random(token[0])
        ]
    return sorted(spans, key=lambda span: (span.start, _KINDS.index(span.kind)))


def _format_as_identifier(phrase: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    number = pmod(F.hash(phrase), lit(2100)).cast("string")
    styles = [
        *[join_words(phrase, separator) for separator in ("", "_", "-", "/")],
        *[join_words(initcap(phrase), separator) for separator in ("", "_", "-")],
        join_words(upper(phrase), "_"),
        concat(join_words(initcap(phrase), ""), right(number, lit(1))),
        concat_ws("-", number, join_words(phrase, "-")),
        concat_ws("_", join_words(phrase, "_"), number),
    ]
    return elt(pmod(xxhash64(phrase), lit(len(styles))).cast("int") + 1, *styles)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the character transition matrix, smoothed towards the character-class transition probabilities."""
    membership = np.eye(len(_CHAR_CLASSES))[_STATE_TO_CLASS]
    class_counts = membership.T @ counts @ membership + 1
    member_probs = (
        class_counts / class_counts.sum(axis=1, keepdims=True) / membership.sum(axis=0)
    )
    class_probs = member_probs[np.ix_(_STATE_TO_CLASS, _STATE_TO_CLASS)]
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return _CLASS_WEIGHT * class_probs + (1 - _CLASS_WEIGHT) * char_probs
