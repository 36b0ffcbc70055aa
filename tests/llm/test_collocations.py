"""Test collocation extraction against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fairlease.llm import collocations, phrase_counts, queries
from fairlease.llm.collocations import PhraseRules
from fairlease.llm.double_array import DoubleArray
from fairlease.llm.phrase_counts import TrieLimits
from fairlease.llm.queries_sql import STRONGEST_COLLOCATIONS_SQL
from tests.llm.support import (
    assert_rows,
    make_documents_df,
    edge_case_rows,
    sql_rows,
    random_words,
)


def expected_collocations(
    rows: list[tuple], rules: PhraseRules = PhraseRules()
) -> list[tuple]:
    counts, words_per_lang = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", clause)
            words_per_lang[lang] += len(words)
            for size in range(1, rules.max_words + 1):
                counts.update(
                    (lang, *words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    candidates = {
        phrase: freq
        for phrase, freq in counts.items()
        if len(phrase) > 2 and freq >= rules.min_count
    }
    subsumed_phrases = {
        (lang, *phrase[start:stop])
        for (lang, *phrase), freq in candidates.items()
        for start in range(len(phrase))
        for stop in range(start + 2, len(phrase) + (start > 0))
        if 100 * freq >= rules.covered_percent * counts[lang, *phrase[start:stop]]
    }
    expected = []
    for lang, *phrase in candidates.keys() - subsumed_phrases:
        freq = counts[lang, *phrase]
        split_counts = [
            (counts[lang, *phrase[:k]], counts[lang, *phrase[k:]])
            for k in range(1, len(phrase))
        ]
        left, right = min(
            split_counts, key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1])
        )
        expected.append(
            (
                lang,
                " ".join(phrase),
                freq,
                left,
                right,
                words_per_lang[lang],
                10**6 * freq * freq // (left * right),
            )
        )
    return expected


def make_corpus() -> list[tuple]:
    rng = random.Random(5)
    injected_phrases = (
        "New York",
        "new york City",
        "NEW\tyork  times",
        "É é",
        "a b c",
        "ha ha ha ha",
        "x. y",
        "🙂 \x00 z",
    )
    rows = []
    for doc_id in range(120):
        parts = random_words(rng, 40) + rng.choices(injected_phrases, k=6)
        rng.shuffle(parts)
        text = "".join(
            part + rng.choice([" "] * 9 + [", ", "\r", "?!", "\x0b", "\t"])
            for part in parts
        )
        rows.append((doc_id, text, rng.choice(["en", "en", "EN", "", "und", None])))
    rows += [(200, "first", "en"), (201, "second", "en")] * 12 + [
        (202, "one two " * 4000, "fr"),
        (203, "lone", "de"),
    ]
    return rows + [(*row, "en") for row in edge_case_rows()]


@pytest.mark.parametrize(
    ("rules", "limits"),
    [
        (PhraseRules(), TrieLimits()),
        (PhraseRules(4, 3, 80), TrieLimits(phrases_per_trie=150)),
        (PhraseRules(), TrieLimits(phrases_per_trie=3, broadcast_bytes=0)),
    ],
    ids=["one trie", "many tries and other rules", "tries too large to broadcast"],
)
def test_collocations_match_brute_force(spark, settings, rules, limits):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})
    rows = make_corpus()
    assert_rows(
        collocations.find_collocations(make_documents_df(spark, rows), rules, limits),
        expected_collocations(rows, rules),
    )


def test_hash_collisions_do_not_affect_counts(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_MARK_BITS", 8)
    rows = make_corpus()
    assert_rows(
        collocations.find_collocations(make_documents_df(spark, rows)),
        expected_collocations(rows),
    )


def test_breaks_ties_by_frequency_then_byte_order(spark):
    texts = (
        ["b c"] * 10
        + ["\U0001f642 d"] * 10
        + ["～ e"] * 10
        + ["y z"] * 11
        + ["nine times"] * 9
    )
    docs = make_documents_df(spark, list(enumerate(texts))).drop("lang")
    top_phrases = collocations.top_collocations(collocations.find_collocations(docs), 3)
    assert_rows(
        top_phrases.select("lang", "rank", "phrase"),
        [("und", 1, "y z"), ("und", 2, "b c"), ("und", 3, "～ e")],
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    freq, left, right = 10**14 - 1, 10**14, 10**14 - 1
    phrase_df = spark.sql(
        f"select array(1, 2) symbols, {freq} count, array({left}, {freq}) heads, array({freq}, {right}) tails"
    )
    assert (
        collocations._with_weakest_split(phrase_df).first().cut.score
        == 10**6 * freq * freq // (left * right)
        == 999_999
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, "one")]], ids=["no rows", "no phrases"]
)
def test_corpus_without_phrases_returns_no_rows(spark, rows):
    assert (
        collocations.top_collocations(
            collocations.find_collocations(make_documents_df(spark, rows)), 5
        ).collect()
        == []
    )


@pytest.mark.parametrize("n_phrases", [1, 2, 30_000])
def test_trie_has_exact_counts_and_bounded_size(n_phrases):
    rng = np.random.default_rng(n_phrases)
    symbols = rng.integers(0, 2**64, 5000, np.uint64)
    # Two symbols differ only in the byte that the trie reads last.
    symbols[1] = symbols[2] ^ np.uint64(1 << 63)
    ngrams = symbols[rng.zipf(1.2, (120_000, 3)) % len(symbols)]
    distinct, counts = np.unique(ngrams, axis=0, return_counts=True)
    indices = rng.permutation(len(distinct))[:n_phrases]
    trie = DoubleArray.of(distinct[indices])
    assert (trie.count(ngrams) == counts[indices]).all() and (
        trie.count(distinct, counts) == counts[indices]
    ).all()
    assert len(trie.base) < 4 * n_phrases + 600


def test_query_matches_reference_sql(spark, typical_dir):
    result = queries.phrase_collocations(spark, typical_dir)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert_rows(
        result,
        [row.values() for row in sql_rows(typical_dir, STRONGEST_COLLOCATIONS_SQL)],
    )
