"""Naive reference implementations of the corpus operators, over lists of (doc_id, text)."""

import re
from collections import Counter, defaultdict
from itertools import groupby

WHITESPACE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_quality_counts(text: str | None) -> tuple:
    words = split(text)
    lines = (text or "").split("\n")
    ngram_counts = Counter(tuple(words[pos : pos + 5]) for pos in range(len(words) - 4))
    repeated_positions = {
        pos + n
        for pos in range(len(words) - 4)
        if ngram_counts[tuple(words[pos : pos + 5])] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(count - 1 for line, count in Counter(lines).items() if split(line)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def repeated_spans(rows: list[tuple], width: int) -> list[tuple]:
    """Remove repeated byte n-grams and return (doc_id, original byte length, removed spans, remaining bytes)."""
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        text[pos : pos + width]
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if ngram_counts[text[pos : pos + width]] > 1:
                removal_mask[pos : pos + width] = b"\x01" * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return result


def count_repeated_passage_words(rows: list[tuple], width: int) -> list[int]:
    """Count the words in each row covered by an n-gram of ``width`` words that is repeated in the corpus."""
    texts = [tuple(split(text)) for _, text in rows]
    ngram_counts = Counter(
        words[pos : pos + width]
        for words in texts
        for pos in range(len(words) - width + 1)
    )
    return [
        len(
            {
                pos + n
                for pos in range(len(words))
                if ngram_counts[words[pos : pos + width]] > 1
                for n in range(width)
            }
        )
        for words in texts
    ]


def remove_repeated_lines(
    rows: list[tuple], min_chars: int = 40, min_documents: int = 5
) -> list[tuple]:
    """Deduplicate lines across documents and return (doc_id, line count, dropped line count, remaining text)."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[lower(line.strip(WHITESPACE))].add(doc_id)
    canonical_doc_by_line = {
        key: max(ids - {None}, default=None)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_chars and len(ids) >= min_documents
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_by_line.get(lower(line.strip(WHITESPACE)), doc_id)
            == doc_id
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return result


def benchmark_overlap(rows: list[tuple], benchmark_items: list[tuple]) -> list[tuple]:
    """Return (doc_id, word count, matched word count, matched benchmark item ids, contamination flag) per row."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or "")))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for pos in range(max(len(words) - 12, 1)):
                item_ids_by_ngram[words[pos : pos + 13]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for pos in range(len(words) - size + 1):
                if words[pos : pos + size] in item_ids_by_ngram:
                    matched_positions.update(range(pos, pos + size))
                    matched_ids |= item_ids_by_ngram[words[pos : pos + size]] - {None}
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids)),
                0 < len(words) <= 20 * len(matched_positions),
            )
        )
    return result


def shingles(text: str | None, width: int) -> frozenset:
    words = tuple(split(lower(text or "")))
    return frozenset(
        words[pos : pos + width]
        for pos in range(max(len(words) - width + 1, 1))
        if words
    )


def links(sets: list[frozenset], threshold_pct: int) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of non-empty sets that meets the threshold, keyed by index pair."""
    indices_by_size = sorted(range(len(sets)), key=lambda index: len(sets[index]))
    similarities = {}
    for rank, left in enumerate(indices_by_size):
        for right in indices_by_size[rank + 1 :]:
            if not sets[left] or 100 * len(sets[left]) < threshold_pct * len(
                sets[right]
            ):
                break
            intersection_size = len(sets[left] & sets[right])
            union_size = len(sets[left]) + len(sets[right]) - intersection_size
            if 100 * intersection_size >= threshold_pct * union_size:
                similarities[min(left, right), max(left, right)] = (
                    intersection_size / union_size
                )
    return similarities


def jaccard_components(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    """Cluster near-duplicates and return (doc_id, shingle count, minimum doc_id in the component, component size)."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for left, right in links(shingle_sets, threshold_pct):
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    return [
        (
            doc_id,
            len(doc_shingles),
            min({rows[index][0] for index in members} - {None}, default=None),
            len(members),
        )
        for (doc_id, _), doc_shingles, members in zip(rows, shingle_sets, components)
    ]


def base_secrets(text: str | None) -> list[tuple]:
    patterns = {
        "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+",
        "hex": "[0-9a-f]+",
    }
    validators = {
        "assign": lambda m: len(m[2]) >= 6,
        "access": lambda m: len(m[0]) >= 20,
        "hex": lambda m: len(m[0]) >= 24,
    }
    return sorted(_find_spans(text, patterns, validators), key=lambda span: span[1])


def base_personal_data(text: str | None) -> list[tuple]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": bool,
        "ip": lambda m: all(float(octet) <= 255 for octet in m[0].split(".")),
        "card": lambda m: 16 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
        "phone": lambda m: 8 <= len(extract_digits(m)) <= 15,
    }
    return _find_spans(text, patterns, validators)


def format_spans(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _find_spans(text: str | None, patterns: dict, validators: dict) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if validators[kind](match)
    ]
