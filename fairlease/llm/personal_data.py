"""Detect personal data by matching anchors and parsing the surrounding text.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digits, URL schemes and keywords such
as "passport". For each match, a small parser scans outwards to the candidate's boundaries and validates it.
Each parser resumes at its previous end offset, so runtime is linear even on input that makes regexes backtrack.

Base kinds are matched leftmost first, without overlaps within a kind; invalid candidates are discarded entirely:

- ``email``: a local part, an at-sign and two or more domain labels;
- ``ip``: four dot-separated octets of at most 255;
- ``card``: 16 to 19 digits that pass the Luhn check, optionally separated by single spaces or hyphens;
- ``phone``: a plus sign and 8 to 15 digits, optionally separated by spaces, dots, hyphens or parentheses.

Additional kinds: ``unicode_email`` (a full address with non-ASCII letters, which ``email`` may match
partially), ``login`` (URL username and password), ``ipv6``, ``iban`` (validated by mod-97 checksum), and
``account``, ``government_id`` and ``local_phone``, which require a preceding keyword.

Rows are scanned independently, so null ids and duplicate rows need no special handling. Null or empty texts
produce no spans. Very long texts are scanned in linear time without truncation.
"""

import ipaddress
import string
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Container
from functools import partial

import ahocorasick
from pyspark.sql import DataFrame

from fairlease.llm.spans import Scanner, Span, redact, span_report

BASE_KINDS = ("email", "ip", "card", "phone")

# A parser takes the text, the anchor's start and end offsets, and its previous end offset. It returns
# its new end offset and the start of the valid span ending there, or None if there is no match.
ParseResult = tuple[int, int | None]

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters) | _DIGITS
_CODE = frozenset(string.ascii_uppercase) | _DIGITS
_LABEL = _ALPHANUMERIC | {"-"}
_LOCAL_PART = _ALPHANUMERIC | set("._%+-")
_USER_INFO = _ALPHANUMERIC | set("-._~%!$&'()*+,;=:")
_PHONE = _DIGITS | set(" ().-")
_IPV6 = frozenset(string.hexdigits + ":")
_MAX_IPV6_LENGTH = 39
# Prefixes of global, private, link-local and multicast addresses.
_IPV6_PREFIXES = ("2", "3", "fc", "fd", "fe8", "ff0")
_MAX_LOCAL_PART_LENGTH = 64
_MAX_IBAN_LENGTH = 34
# Characters and words allowed between a keyword and its value, as in "account no.: 12345678".
_FILLER = frozenset(" \t:#=.-")
_FILLER_WORDS = ("number", "num", "no", "nr", "id", "is")


class _UnicodeCharSet(frozenset):
    """An ASCII character set that also matches any non-ASCII letter, mark or number."""

    def __contains__(self, character: str) -> bool:
        if character.isascii():
            return frozenset.__contains__(self, character)
        return unicodedata.category(character)[0] in "LMN"


_WIDE_LOCAL_PART = _UnicodeCharSet(_LOCAL_PART)
_WIDE_LABEL = _UnicodeCharSet(_LABEL)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans``, with spans ordered by kind (as listed above) and then by start offset."""
    return span_report(docs, make_anchor_scanner())


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Return all documents with each detected span replaced by a placeholder such as ``[EMAIL]``."""
    return redact(docs, make_anchor_scanner())


def make_anchor_scanner() -> Scanner:
    """Build a scanner that returns the personal data spans in a text."""
    kinds: dict[str, tuple[Callable[[str, int, int, int], ParseResult], list[str]]] = {
        "email": (_parse_email, ["@"]),
        "ip": (_parse_ipv4, [f"{digit}." for digit in string.digits]),
        "card": (_parse_card, list(string.digits)),
        "phone": (_parse_phone, [f"+{digit}" for digit in string.digits]),
        "unicode_email": (_parse_unicode_email, ["@"]),
        "login": (_parse_url_credentials, ["://"]),
        "ipv6": (
            _parse_ipv6,
            [
                "::",
                *(
                    f"{left}:{right}"
                    for left in string.hexdigits
                    for right in string.hexdigits
                ),
            ],
        ),
        "iban": (
            _parse_iban,
            [
                letter + digit
                for letter in string.ascii_uppercase
                for digit in string.digits
            ],
        ),
        "account": (
            partial(_parse_keyword_number, _DIGITS | set(" -"), 6, 20),
            _case_variants("account", "acct", "a/c", "routing"),
        ),
        "government_id": (
            partial(_parse_keyword_number, _CODE | set(" -"), 6, 16),
            _case_variants(
                "ssn", "social security", "passport", "tax id", "national id", "aadhaar"
            ),
        ),
        "local_phone": (
            partial(_parse_keyword_number, _PHONE, 7, 15),
            _case_variants("tel", "telephone", "phone", "mobile", "fax"),
        ),
    }
    kinds_by_anchor = defaultdict(list)
    for kind, (_, anchors) in kinds.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, anchor_kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), anchor_kinds))
    automaton.make_automaton()

    def scan(text: str) -> list[Span]:
        end_offsets = dict.fromkeys(kinds, 0)
        spans_by_kind = defaultdict(list)
        for last, (length, anchor_kinds) in automaton.iter(text):
            for kind in anchor_kinds:
                if last + 1 - length >= end_offsets[kind]:
                    end_offsets[kind], start = kinds[kind][0](
                        text, last + 1 - length, last + 1, end_offsets[kind]
                    )
                    if start is not None:
                        spans_by_kind[kind].append(Span(kind, start, end_offsets[kind]))
        return [span for kind in kinds for span in spans_by_kind.get(kind, ())]

    return scan


def _case_variants(*keywords: str) -> list[str]:
    return sorted(
        {
            convert(keyword)
            for keyword in keywords
            for convert in (str.lower, str.upper, str.title, str.capitalize)
        }
    )


def _scan_right(text: str, position: int, allowed: Container[str]) -> int:
    """Return the end offset of the run of allowed characters starting at ``position``."""
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_left(text: str, position: int, allowed: Container[str], floor: int) -> int:
    """Return the start offset of the run of allowed characters ending at ``position``, no lower than ``floor``."""
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _scan_delimited_runs(
    text: str,
    start: int,
    allowed: Container[str],
    delimiters: str,
    most: float = float("inf"),
) -> list[str]:
    """Return up to ``most`` runs of allowed characters from ``start``, separated by single ``delimiters``."""
    runs = []
    while len(runs) < most and (end := _scan_right(text, start, allowed)) > start:
        runs.append(text[start:end])
        if end == len(text) or text[end] not in delimiters:
            break
        start = end + 1
    return runs


def _joined_length(runs: list[str]) -> int:
    return sum(map(len, runs)) + len(runs) - 1


def _parse_email(text: str, anchor: int, after: int, floor: int) -> ParseResult:
    start = _scan_left(text, anchor, _LOCAL_PART, floor)
    labels = _scan_delimited_runs(text, after, _LABEL, ".")
    return (
        (after + _joined_length(labels), start)
        if start < anchor and len(labels) > 1
        else (after, None)
    )


def _parse_unicode_email(text: str, anchor: int, after: int, floor: int) -> ParseResult:
    # Some scripts have no spaces between words, so only the length limit bounds the local part.
    start = _scan_left(
        text, anchor, _WIDE_LOCAL_PART, max(floor, anchor - _MAX_LOCAL_PART_LENGTH)
    )
    labels = _scan_delimited_runs(text, after, _WIDE_LABEL, ".")
    end = after + _joined_length(labels)
    return (
        (end, start)
        if start < anchor and len(labels) > 1 and not text[start:end].isascii()
        else (after, None)
    )


def _parse_ipv4(text: str, anchor: int, after: int, floor: int) -> ParseResult:
    start = _scan_left(text, anchor, _DIGITS, floor)
    octets = _scan_delimited_runs(text, start, _DIGITS, ".", most=4)
    if len(octets) < 4:
        return after, None
    in_range = all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in octets
    )
    return start + _joined_length(octets), start if in_range else None


def _parse_card(text: str, anchor: int, after: int, floor: int) -> ParseResult:
    groups = _scan_delimited_runs(text, anchor, _DIGITS, " -")
    digits = "".join(groups)
    return anchor + _joined_length(groups), (
        anchor if 16 <= len(digits) <= 19 and _passes_luhn(digits) else None
    )


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _parse_phone(text: str, anchor: int, after: int, floor: int) -> ParseResult:
    end, n_digits = _scan_to_last_digit(text, anchor + 1, _PHONE)
    return end, anchor if 8 <= n_digits <= 15 else None


def _scan_to_last_digit(
    text: str, start: int, allowed: frozenset[str]
) -> tuple[int, int]:
    """Scan allowed characters from ``start`` and return the offset after the last digit and the digit count."""
    end = _scan_left(text, _scan_right(text, start, allowed), allowed - _DIGITS, start)
    return end, sum(character in _DIGITS for character in text[start:end])


def _parse_url_credentials(
    text: str, anchor: int, after: int, floor: int
) -> ParseResult:
    end = _scan_right(text, after, _USER_INFO)
    has_scheme = text[anchor - 1 : anchor] in _ALPHANUMERIC
    has_password = ":" in text[after : end - 1]
    return end, (
        after if has_scheme and has_password and text.startswith("@", end) else None
    )


def _parse_ipv6(text: str, anchor: int, after: int, floor: int) -> ParseResult:
    start = _scan_left(text, anchor, _IPV6, floor)
    end = _scan_right(text, after, _IPV6)
    if text.startswith(":", start) and not text.startswith("::", start):
        start += 1
    address = text[start:end]
    # Short forms without a known prefix, and forms without digits, are usually scoped names in source code.
    is_assigned = address.find(":") == 4 and address.lower().startswith(_IPV6_PREFIXES)
    is_plausible = (
        len(address) <= _MAX_IPV6_LENGTH
        and (address.count(":") >= 3 or is_assigned)
        and _DIGITS & set(address)
    )
    if (
        not is_plausible
        or text[start - 1 : start].isalnum()
        or text[end : end + 1].isalnum()
    ):
        return end, None
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return end, None
    return end, start


def _find_value_after_keyword(text: str, anchor: int, after: int) -> int | None:
    """Return the start offset of the value after a keyword, or None if the keyword is part of a longer word."""
    if text[anchor - 1 : anchor].isalpha() or text[after : after + 1].isalpha():
        return None
    position = _scan_right(text, after, _FILLER)
    for word in _FILLER_WORDS:
        end = position + len(word)
        if text[position:end].lower() == word and not text[end : end + 1].isalnum():
            position = _scan_right(text, end, _FILLER)
    return position


def _parse_keyword_number(
    allowed: frozenset[str],
    fewest: int,
    most: int,
    text: str,
    anchor: int,
    after: int,
    floor: int,
) -> ParseResult:
    start = _find_value_after_keyword(text, anchor, after)
    if start is None or not _DIGITS & set(text[start : start + 4]):
        return after, None
    end, n_digits = _scan_to_last_digit(text, start, allowed)
    return end, start if fewest <= n_digits <= most else None


def _parse_iban(text: str, anchor: int, after: int, floor: int) -> ParseResult:
    """Parse an IBAN anchored on the second letter of its country code and its first check digit."""
    start = anchor - 1
    if start < 0 or text[start - 1 : start].isalnum():
        return after, None
    groups = _scan_delimited_runs(
        text[start : start + 2 * _MAX_IBAN_LENGTH], 0, _CODE, " "
    )
    # Uppercase words may follow the IBAN, so take the longest candidate with a valid checksum.
    while len(code := "".join(groups)) >= 15:
        well_formed = (
            len(code) <= _MAX_IBAN_LENGTH and code[:2].isalpha() and code[2:4].isdigit()
        )
        if (
            well_formed
            and int(
                "".join(str(int(character, 36)) for character in code[4:] + code[:4])
            )
            % 97
            == 1
        ):
            return start + _joined_length(groups), start
        groups.pop()
    return after, None
