"""Tests for the base quality rules and distances to language references. The junk texts are synthetic."""

import codecs
import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import explode, isnull, lit, sequence

from fairlease.llm import quality, queries
from fairlease.llm.text_profile import class_histogram
from tests.llm import by_hand
from tests.llm.support import (
    assert_documents,
    assert_rows,
    make_documents_df,
    edge_case_rows,
    random_text,
    read_parquet_rows,
    random_words,
)
from tests.support import LARGE_DATA_CONF

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
RNG = random.Random(2)
CLEAN_DOCS = [(doc_id, random_text(RNG, RNG.randint(12, 400))) for doc_id in range(120)]
JUNK_DOCS = [
    (200, " ".join(f"{word.upper()}!!" for word in random_words(RNG, 60))),
    (201, " ".join(f"{word}###" for word in random_words(RNG, 120))),
    (202, " ".join(word for word in random_words(RNG, 600) if len(word) > 6)),
    (203, " ".join(str(RNG.randrange(10**6)) for _ in range(80))),
]


def collect_languages(references) -> list[str]:
    return sorted(row.lang for row in references.dropna().collect())


def expected_distances(text: str, reference) -> tuple[float | None, float | None, bool]:
    """Return the character-class and word distances to a reference, and whether both are within their thresholds."""

    def js_distance(counts: list[int], shares: list[float]) -> float:
        def entropy(values: list[float]) -> float:
            return -sum(
                value / sum(values) * math.log2(value / sum(values))
                for value in values
                if value
            )

        mixture = [
            count / sum(counts) + share / sum(shares)
            for count, share in zip(counts, shares, strict=True)
        ]
        return math.sqrt(
            abs(entropy(mixture) - (entropy(counts) + entropy(shares)) / 2)
        )

    words = re.findall(r"[^\t-\r -@\[-`{-~]+", by_hand.lower(text))
    if reference.lang:
        ranks = {
            word: rank for rank, word in enumerate(reference.common_words.split(" "), 1)
        }
        bins = Counter(math.ceil(math.log2(ranks.get(word, 65))) for word in words)
    else:
        windows = [words[: offset + 30][-30:] for offset in range(0, len(words), 30)]
        bins = Counter(
            min(window.count(word), 3) - 1 for window in windows for word in window
        )
    counts = [bins[i] for i in range(len(reference.word_shares))]
    class_distance = (
        js_distance(class_histogram(text.encode()), reference.class_shares)
        if len(text) >= 80
        else None
    )
    word_distance = (
        js_distance(counts, reference.word_shares) if len(words) >= 30 else None
    )
    checks = (class_distance, 0.25, len(by_hand.split(text))), (
        word_distance,
        0.2,
        sum(counts),
    )
    return (
        class_distance,
        word_distance,
        all(dist is None or dist**2 <= limit**2 + 4 / n for dist, limit, n in checks),
    )


def expected_verdict(text: str, lang: str | None, references: dict) -> tuple:
    """Return whether the text is kept, the reference language used, and the distances to that reference."""
    reference = references.get(lang, references[None])
    *distances, is_match = expected_distances(text, reference)
    if is_match or by_hand.base_quality_counts(text)[-1]:
        return not by_hand.base_quality_counts(text)[-1], reference.lang, *distances
    by_lang = {
        name: expected_distances(text, candidate)
        for name, candidate in references.items()
        if name
    }
    matches = sorted((result[1], name) for name, result in by_lang.items() if result[2])
    return (
        (True, matches[0][1], *by_lang[matches[0][1]][:2])
        if matches
        else (False, reference.lang, *distances)
    )


@pytest.fixture(scope="module")
def references(spark):
    return quality.fit_references(
        make_documents_df(spark, CLEAN_DOCS + JUNK_DOCS + edge_case_rows())
    )


def test_base_counts_on_edge_cases(spark, references):
    rows = edge_case_rows() + [
        (1, "a a a a a a b"),
        (2, "x <y>\n \n \nx <y>\nx <y> \n#"),
        (3, "1 2 3 4 5 " * 2),
    ]
    rows += [
        (10 + extra, "a b c d e a b c d e " + " ".join(map(str, range(39 + extra))))
        for extra in (0, 1)
    ]
    report = quality.quality_report(
        make_documents_df(spark, rows, lang=None), references
    )
    assert_rows(
        report.select(*BASE_COLUMNS),
        [(doc_id, *by_hand.base_quality_counts(text)) for doc_id, text in rows],
    )
    assert report.filter("kept is null or base_failed and kept").isEmpty()


def test_drops_junk_and_keeps_prose_with_or_without_language_label(spark, references):
    assert not any(by_hand.base_quality_counts(text)[-1] for _, text in JUNK_DOCS)
    for lang in ("en", None):
        assert_documents(
            quality.drop_low_quality(
                make_documents_df(spark, CLEAN_DOCS + JUNK_DOCS, lang), references
            ),
            CLEAN_DOCS,
        )


def test_distance_checks_skip_short_texts_but_apply_to_unknown_languages(
    spark, references
):
    rows = [(1, "A B C D E F G H I J K", "en"), (2, JUNK_DOCS[0][1], "xx")]
    report = quality.quality_report(make_documents_df(spark, rows), references)
    assert_rows(
        report.select("doc_id", "kept", isnull("class_distance")),
        [(1, True, True), (2, False, False)],
    )


def test_keeps_prose_in_unknown_language(spark, references):
    unknown_lang_rows = [
        (1, codecs.encode(random_text(random.Random(3), 400), "rot13"))
    ]
    docs = make_documents_df(spark, [*unknown_lang_rows, *JUNK_DOCS], "xx")
    assert_documents(quality.drop_low_quality(docs, references), unknown_lang_rows)


def test_rare_language_gets_reference_in_large_corpus(spark):
    rare_lang_rows = [
        (300 + doc_id, codecs.encode(text, "rot13")) for doc_id, text in CLEAN_DOCS[:20]
    ]
    blank_docs = make_documents_df(spark, [(0, "")]).withColumn(
        "doc_id", explode(sequence(lit(1_000), lit(31_000)))
    )
    references = quality.fit_references(
        make_documents_df(spark, CLEAN_DOCS)
        .union(blank_docs)
        .union(make_documents_df(spark, rare_lang_rows, "xx"))
    )
    assert collect_languages(references) == ["en", "xx"]
    mislabelled_rows = CLEAN_DOCS[:20]
    docs = make_documents_df(spark, rare_lang_rows + mislabelled_rows + JUNK_DOCS, "xx")
    assert_documents(
        quality.drop_low_quality(docs, references), rare_lang_rows + mislabelled_rows
    )


def test_fits_references_for_many_languages(spark):
    rng = random.Random(4)
    languages = ["".join(letters) for letters in product("bcdfghjklmn", repeat=3)]
    rows = [
        (doc_id, " ".join(language + word for word in random_words(rng, 60)), language)
        for doc_id, language in enumerate(languages * 12)
    ]
    references = quality.fit_references(make_documents_df(spark, rows))
    assert collect_languages(references) == languages
    report = quality.quality_report(
        make_documents_df(spark, rows[::50] + [(-1, JUNK_DOCS[0][1], languages[-1])]),
        references,
    )
    assert_rows(
        report.filter("kept").select("doc_id", "nearest_lang"),
        [(row[0], row[2]) for row in rows[::50]],
    )


def test_near_duplicates_do_not_dominate_reference(spark):
    near_duplicates = [(1000 + i, f"{JUNK_DOCS[1][1]} x{i}") for i in range(400)]
    docs = make_documents_df(spark, CLEAN_DOCS + near_duplicates)
    assert_documents(
        quality.drop_low_quality(docs, quality.fit_references(docs)), CLEAN_DOCS
    )


def test_clean_duplicates_do_not_change_references_or_verdicts(spark, references):
    duplicates = [
        (1000 + i, max((text for _, text in CLEAN_DOCS), key=len)) for i in range(150)
    ]
    docs = make_documents_df(spark, CLEAN_DOCS + JUNK_DOCS + duplicates)
    refitted_references = quality.fit_references(
        docs.union(make_documents_df(spark, edge_case_rows()))
    )
    assert_rows(refitted_references, references.collect())
    assert_documents(
        quality.drop_low_quality(docs, refitted_references), CLEAN_DOCS + duplicates
    )


def test_junk_only_language_labels_get_no_reference(spark, settings):
    settings(LARGE_DATA_CONF)
    rng = random.Random(5)
    all_caps_texts = [
        " ".join(f"{word.upper()}!!" for word in random_words(rng, 90))
        for _ in range(36)
    ]
    keyword_texts = [
        " ".join(word for word in random_words(rng, 400) if len(word) > 6)
        for _ in range(24)
    ]
    labels = ["en", "und", "zz"] * 12 + ["kw"] * 12 + ["EN", " en", "rare", None] * 3
    docs = make_documents_df(
        spark,
        CLEAN_DOCS + list(zip(range(300, 400), all_caps_texts + keyword_texts, labels)),
    )
    references = quality.fit_references(docs)
    assert collect_languages(references) == ["en"]
    assert_documents(quality.drop_low_quality(docs, references), CLEAN_DOCS)


def test_uses_pooled_reference_without_lang_column(spark):
    docs = make_documents_df(spark, CLEAN_DOCS + JUNK_DOCS).select("doc_id", "text")
    assert_rows(
        quality.drop_low_quality(docs, quality.fit_references(docs)), CLEAN_DOCS
    )


def test_class_histogram_counts_characters_by_class():
    assert class_histogram("aéनि ÉZ\t7٣.«#€🙂".encode()) == [4, 2, 2, 2, 2, 3]


def test_jensen_shannon_distance_of_known_histograms(spark):
    pairs = [([1, 1], [5, 5]), ([3, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    actual = (
        spark.range(1)
        .select(*[quality.jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs])
        .first()
    )
    assert list(actual) == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_falls_back_to_base_rules_without_references(spark):
    empty_references = quality.fit_references(make_documents_df(spark, []))
    assert (
        empty_references.count()
        == quality.quality_report(
            make_documents_df(spark, []), empty_references
        ).count()
        == 0
    )
    assert_documents(
        quality.drop_low_quality(
            make_documents_df(spark, [*JUNK_DOCS, (9, "too short")]), empty_references
        ),
        JUNK_DOCS,
    )


def test_verdicts_and_distances_match_reference_implementation(spark, typical_dir):
    rows = read_parquet_rows(typical_dir, "documents", "doc_id", "text", "lang")
    references = quality.fit_references(make_documents_df(spark, rows))
    references_by_lang = {row.lang: row for row in references.collect()}
    # Inject label noise: overwrite a fifth of the language labels with "fr" and set another fifth to null.
    rows = [
        (doc_id, text, ["fr", None, lang, lang, lang][doc_id % 5])
        for doc_id, text, lang in rows
    ]
    actual = {
        row.doc_id: row[-4:]
        for row in quality.quality_report(
            make_documents_df(spark, rows), references
        ).collect()
    }
    for doc_id, text, lang in rows:
        assert actual[doc_id] == pytest.approx(
            expected_verdict(text, lang, references_by_lang), abs=1e-7
        )


def test_verdicts_match_labels_on_generated_documents(spark, typical_dir):
    report_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, typical_dir).collect()
    }
    for doc_id, text in read_parquet_rows(typical_dir, "documents", "doc_id", "text"):
        assert report_by_id[doc_id][1:7] == by_hand.base_quality_counts(text)
    labelled_rows = [
        (is_prose, report_by_id[doc_id])
        for doc_id, is_prose in read_parquet_rows(
            typical_dir, "labels", "doc_id", "quality"
        )
    ]
    assert all(
        row.kept for is_prose, row in labelled_rows if is_prose and not row.base_failed
    )
    junk_kept = [row.kept for is_prose, row in labelled_rows if not is_prose]
    assert sum(junk_kept) <= 0.1 * len(junk_kept)
    # Shorter junk is often half prose and may pass within the tolerance for sampling error.
    long_junk_kept = [
        row.kept
        for is_prose, row in labelled_rows
        if not is_prose and not row.base_failed and row.n_words >= 150
    ]
    assert len(long_junk_kept) > 15
    assert not any(long_junk_kept)
