"""Tests for the secret and personal data (PII) scanners. All keys, addresses and numbers are synthetic."""

import math
import random
import re
import string
import time
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from fairlease.llm import personal_data, queries, secret_scan
from tests.llm import by_hand
from tests.llm.support import (
    assert_documents,
    assert_rows,
    make_documents_df,
    edge_case_rows,
    random_text,
    sha256_hex,
    read_parquet_rows,
    table,
    random_words,
)

SAMPLES_SCHEMA = pa.schema({"token": pa.string(), "is_random": pa.bool_()})
ANCHOR_SCANNER = personal_data.make_anchor_scanner()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    docs = make_documents_df(
        spark,
        [(doc_id, random_text(rng, 300)) for doc_id in range(60)] + edge_case_rows(),
    )
    return secret_scan.train_randomness_model(
        secret_scan.generate_labelled_tokens(docs)
    )


def random_strings(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(10)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def test_base_secrets_match_reference_regexes(model):
    fragments = [
        "password",
        "TOKEN",
        "api_key",
        "ApiKey",
        "ſecret",
        "AKIA",
        "0123456789ab",
        "ABCDEFGH",
        *"=:  \"'.f\né🙂",
    ]
    for text in random_strings(fragments, 20_000):
        actual = [
            span
            for span in secret_scan.scan_for_secrets(text, model)
            if span.kind != "random"
        ]
        assert actual == by_hand.base_secrets(text), text


def test_anchor_expansion_matches_reference_regexes():
    fragments = [
        "4111 1111-1111",
        "1111",
        "255",
        "256",
        "0007",
        "1.2",
        ".3.",
        "a@b",
        "x.y",
        "+1",
        *"@@..+- ()_19é🙂٣",
    ]
    seen_kinds = set()
    for text in random_strings(fragments, 40_000) + ["4111 1111-1111 1111"]:
        actual = [
            span
            for span in ANCHOR_SCANNER(text)
            if span.kind in personal_data.BASE_KINDS
        ]
        assert actual == by_hand.base_personal_data(text), text
        seen_kinds |= {span.kind for span in actual}
    assert seen_kinds == set(personal_data.BASE_KINDS)


def test_model_flags_held_out_keys_but_not_identifiers(model):
    rng = random.Random(11)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(28, 48)))
        for alphabet in alphabets
        for _ in range(300)
    ]
    assert sum(map(model.looks_random, keys)) >= 0.95 * len(keys)
    identifiers = (
        "internationalization AbstractSingletonProxyFactoryBean get_user_account_settings MAX_CONNECTION_RETRIES "
        "usr/local/share/applications 2024-annual-report-summary Donaudampfschifffahrtsgesellschaft "
        "readUtf8StringFromBuffer XMLHttpRequestUpload --------------------"
    )
    assert not [name for name in identifiers.split() if model.looks_random(name)]


def test_likelihood_ratios_and_random_spans_match_reference_markov_chains(spark):
    rng = random.Random(12)
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
    ]
    class_by_char = {
        char: char_class for char_class in char_classes for char in char_class
    }

    def make_token(is_random: bool) -> str:
        size = rng.randint(12, 30)
        identifier = "_".join(random_words(rng, 9)).replace("é", "e")[:size]
        return (
            "".join(rng.choices(list(class_by_char), k=size))
            if is_random
            else identifier
        )

    samples = [
        (make_token(label), label) for label in (True, False) for _ in range(400)
    ]
    transitions = Counter(
        (label, *bigram) for text, label in samples for bigram in pairwise(text)
    )
    class_transitions = Counter(
        (label, class_by_char[prev], class_by_char[curr])
        for label, prev, curr in transitions.elements()
    )

    def transition_prob(label: bool, prev: str, curr: str) -> float:
        smoothed_counts = {
            char_class: class_transitions[label, class_by_char[prev], char_class] + 1
            for char_class in char_classes
        }
        class_prob = (
            smoothed_counts[class_by_char[curr]]
            / sum(smoothed_counts.values())
            / len(class_by_char[curr])
        )
        char_prob = (transitions[label, prev, curr] + class_prob) / (
            sum(transitions[label, prev, char] for char in class_by_char) + 1
        )
        return 0.4 * class_prob + 0.6 * char_prob

    def log_likelihood_ratio(text: str) -> float:
        return sum(
            math.log2(transition_prob(True, *bigram) / transition_prob(False, *bigram))
            for bigram in pairwise(text)
        )

    model = secret_scan.train_randomness_model(table(spark, SAMPLES_SCHEMA, samples))
    text = " ".join(
        make_token(i % 2 == 0) + make_token(False)[: i % 20] for i in range(200)
    )
    assert [*map(model.bits, text.split())] == pytest.approx(
        [*map(log_likelihood_ratio, text.split())]
    )
    candidates = [
        match for match in re.finditer("[^ ]{16,}", text) if len(set(match[0])) >= 6
    ]
    expected = [
        ("random", *match.span())
        for match in candidates
        if log_likelihood_ratio(match[0]) >= max(12, 0.4 * (len(match[0]) - 1))
    ]
    assert 20 < len(expected) < 100
    assert secret_scan.scan_for_secrets(text, model) == expected


def test_secrets_are_reported_once_and_redacted(spark, model):
    text = "🙂 token: 0123456789abcdef01234567 and q7Zp0XvB3kLm9TfW2yHs8RcJ end"
    docs = make_documents_df(spark, [(1, text), *edge_case_rows()])
    spans = [("assign", 2, 33), ("hex", 9, 33), ("random", 38, 62)]
    expected = [(1, [dict(zip(("kind", "start", "end"), span)) for span in spans])]
    assert_rows(
        secret_scan.find_secrets(docs, model),
        expected + [(doc_id, []) for doc_id, _ in edge_case_rows()],
    )
    assert_documents(
        secret_scan.redact_secrets(docs, model),
        [(1, "🙂 [ASSIGN] and [RANDOM] end"), *edge_case_rows()],
    )


def test_model_trained_on_single_class_detects_nothing(spark):
    model = secret_scan.train_randomness_model(
        table(spark, SAMPLES_SCHEMA, [("q7Zp", True), (None, False), ("word", None)])
    )
    assert not model.looks_random("q7Zp0XvB3kLm9TfW2yHs8RcJ")
    assert secret_scan.find_secrets(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("see ftp://ann:pa55@host/x", [("login", "ann:pa55")]),
        ("see https://example.org:8080/a", []),
        (
            "from 2001:db8::ff00:42:8329, at 12:30:45 in std::abs",
            [("ipv6", "2001:db8::ff00:42:8329")],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 PLEASE",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay DE89370400440532013000 now", [("iban", "DE89370400440532013000")]),
        (
            "to jürgen@example.org.",
            [("email", "rgen@example.org"), ("unicode_email", "jürgen@example.org")],
        ),
        ("(राम@उदाहरण.भारत)", [("unicode_email", "राम@उदाहरण.भारत")]),
        ("ping fe80::1 or face::1", [("ipv6", "fe80::1")]),
        ("IBAN GB83WEST12345698765432", []),
        ("Account no.: 1234-5678, thanks", [("account", "1234-5678")]),
        ("accounting 12345678, account 12, hotel 12345678", []),
        (
            "SSN is 000-12-3456; passport X1234567",
            [("government_id", "000-12-3456"), ("government_id", "X1234567")],
        ),
        ("Tel: (020) 5550 1234.", [("local_phone", "(020) 5550 1234")]),
    ],
)
def test_detects_personal_data_by_format_and_context_keyword(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in ANCHOR_SCANNER(text)
    ] == expected


@pytest.mark.parametrize(
    "unit", "a,a@,é@,1,1.,1 ,+1,+1 ,a:,://,SSN 1 ,iban ,AB12,token".split(",")
)
def test_scans_run_in_linear_time_on_adversarial_input(model, unit):
    text = unit * 60_000 + "@="
    start_time = time.process_time()
    ANCHOR_SCANNER(text)
    secret_scan.scan_for_secrets(text, model)
    assert time.process_time() - start_time < 10


def test_redacts_personal_data_and_preserves_edge_case_rows(spark):
    docs = make_documents_df(
        spark, [(1, "é ann@1.2.3.4 or +1 (555) 010-0199."), *edge_case_rows()]
    )
    assert_documents(
        personal_data.redact_personal_data(docs),
        [(1, "é [EMAIL] or [PHONE]."), *edge_case_rows()],
    )
    assert personal_data.find_personal_data(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("query", "kinds", "find"),
    [
        (queries.secret_spans, secret_scan.BASE_KINDS, by_hand.base_secrets),
        (
            queries.personal_data_spans,
            personal_data.BASE_KINDS,
            by_hand.base_personal_data,
        ),
    ],
)
def test_generated_documents_contain_only_base_spans(
    spark, typical_dir, query, kinds, find
):
    expected = []
    for doc_id, text in read_parquet_rows(typical_dir, "documents", "doc_id", "text"):
        spans = find(text)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        expected.append(
            (
                doc_id,
                *counts,
                sha256_hex(by_hand.format_spans(spans)),
                by_hand.format_spans(spans),
            )
        )
    assert_rows(query(spark, typical_dir), expected)
