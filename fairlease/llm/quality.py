"""Filter out documents whose character and word distributions match no language in the corpus.

Each language has two reference histograms: character classes and common words. Documents are compared
with them by Jensen-Shannon distance. All-caps text, symbol-heavy text and keyword lists are far from every
reference, regardless of topic. Two base rules on length and repetition are applied first.

References are stored in a table. Each document is joined to the reference for its language, falling back to the
*pooled* corpus-wide reference, whose word histogram needs no vocabulary. Language labels can be wrong, so a document
that exceeds the distance thresholds is also compared with other languages whose common words it contains.

``lang`` is trimmed and lowercased. If it is missing, null, blank or "und", the document contributes only to the pooled
reference. Null or empty text has no words and fails the base rules. Very long text is not truncated.
Duplicate documents and rows are each evaluated, but count only once when fitting a reference.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    log2,
    lower,
    median,
    row_number,
    size,
    split,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from fairlease.functions.binding import let
from fairlease.llm.batches import apply_text_udf
from fairlease.llm.corpus import text_bytes
from fairlease.llm.families import one_per_family
from fairlease.llm.text_profile import (
    BASE_COUNTS,
    CHARACTER_CLASSES,
    COMMON_WORDS,
    RECURRENCE_BINS,
    WORD_BINS,
    tokenize_words,
    base_counts,
    class_histogram,
    recurrence_histogram,
    word_histogram,
)
from fairlease.operators.joins import attach, lookup, materialize_aggregate
from fairlease.sources.scratch import materialize, materialize_steps

_HISTOGRAM = pa.list_(pa.int64())


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    five-word windows. A document must then be within both distance thresholds of some reference. A histogram is only
    checked if it covers at least ``min_class_chars`` characters or ``min_histogram_words`` words. To allow for sampling
    noise, a squared distance may exceed its squared threshold by ``sampling_slack`` divided by the word count.

    A reference requires at least ``min_reference_documents`` distinct documents with a word histogram. A language
    gets a reference only if its median histograms are within both thresholds of the pooled reference, so that a label
    containing mostly junk is not treated as a language.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.25
    max_word_distance: float = 0.2
    min_class_chars: int = 80
    min_histogram_words: int = 30
    sampling_slack: float = 4.0
    min_reference_documents: int = 10


def fit_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit and materialize ``class_shares``, ``word_shares`` and ``common_words`` per ``lang`` (null when pooled).

    Shares are medians across documents, so a minority of junk does not skew them. A language's common
    words are those that appear among the most frequent words of the largest number of its documents.
    """

    def build_references() -> DataFrame:
        profiles = materialize_steps(
            docs.sparkSession,
            "families",
            lambda: _profile_deduplicated_docs(docs, rules),
        )
        medians = struct(
            _median_shares("classes", len(CHARACTER_CLASSES)).alias("class_shares"),
            _median_shares("recurrence", RECURRENCE_BINS).alias("word_shares"),
        )
        medians = when(F.count("*") >= rules.min_reference_documents, medians)
        pooled_ref = materialize_aggregate(
            profiles.agg(medians.alias("pool")).select("pool.*"), ()
        )
        languages = attach(
            profiles.where("lang is not null")
            .groupBy("lang")
            .agg(medians.alias("own")),
            pooled_ref,
            (),
        )
        valid_languages = languages.where(
            (
                jensen_shannon_distance(col("own.class_shares"), col("class_shares"))
                <= rules.max_class_distance
            )
            & (
                jensen_shannon_distance(col("own.word_shares"), col("word_shares"))
                <= rules.max_word_distance
            )
        )
        vocabularies = materialize(
            valid_languages.select("lang", "own.class_shares").join(
                _build_vocabularies(profiles), "lang"
            ),
            "words",
        )
        language_refs = vocabularies.join(
            _median_word_shares(docs, profiles, vocabularies), "lang"
        )
        return language_refs.unionByName(pooled_ref.dropna(), allowMissingColumns=True)

    return materialize_steps(docs.sparkSession, "references", build_references)


def quality_report(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, base counts, ``base_failed``, ``kept``, ``nearest_lang`` and both distances per document.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words``. ``nearest_lang`` is the document's own language (null for the pooled reference), unless only
    another language is within the thresholds. A distance is null if the text is too short or there is no reference.
    """
    evaluated = _evaluate_quality(docs, struct("row.doc_id"), references, rules)
    return evaluated.select(
        "row.doc_id", *BASE_COUNTS, "base_failed", "kept", "nearest.*"
    )


def drop_low_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the quality filter, unchanged."""
    return (
        _evaluate_quality(docs, col("row"), references, rules)
        .where("kept")
        .select("row.*")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the distance (0 to 1) between two arrays of counts or shares, or null if either histogram is empty."""

    def kl_term(share: Column, mean: Column) -> Column:
        return when(share > 0, share * log2(share / mean)).when(share == 0, 0.0)

    terms = zip_with(
        _normalize_counts(left),
        _normalize_counts(right),
        lambda p, q: kl_term(p, (p + q) / 2) + kl_term(q, (p + q) / 2),
    )
    return sqrt(F.abs(_array_sum(terms)) / 2)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )


def _normalize_language(docs: DataFrame) -> Column:
    label = lower(
        trim((col("lang") if "lang" in docs.columns else lit(None)).cast("string"))
    )
    return when(~label.isin("", "und"), label).alias("lang")


def _profile_deduplicated_docs(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute vocabulary-independent features for one document per duplicate group, if it has enough words."""

    def extract_features(text: bytes) -> tuple | None:
        if len(words := tokenize_words(text)) < max(rules.min_histogram_words, 1):
            return None
        top_words = b" ".join(
            [word for word, _ in Counter(words).most_common()[:COMMON_WORDS]]
        )
        return class_histogram(text), recurrence_histogram(words), top_words

    features = apply_text_udf(
        extract_features,
        pa.struct(
            {"classes": _HISTOGRAM, "recurrence": _HISTOGRAM, "commonest": pa.binary()}
        ),
    )
    deduplicated = one_per_family(
        docs,
        _normalize_language(docs),
        xxhash64("text").alias("text_id"),
        features.alias("facts"),
    )
    return deduplicated.where("facts is not null").select("lang", "text_id", "facts.*")


def _median_shares(histogram_col: str, n_bins: int) -> Column:
    total = sum(col(histogram_col)[i] for i in range(n_bins))
    # Rounding limits the number of distinct values that an exact median must hold in memory.
    return array(
        *[
            median(F.round(try_divide(col(histogram_col)[i], total), 4))
            for i in range(n_bins)
        ]
    )


def _build_vocabularies(profiles: DataFrame) -> DataFrame:
    doc_words = profiles.where("lang is not null").selectExpr(
        "lang", "explode(split(string(commonest), ' ')) as word"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    ranked = (
        doc_words.groupBy("lang", "word")
        .count()
        .where("count > 1")
        .withColumn("rank", rank)
    )
    # Spark applies this rank limit within each task before shuffling by language.
    top_words = ranked.where(col("rank") <= COMMON_WORDS).groupBy("lang")
    return top_words.agg(
        expr(
            "array_join(sort_array(collect_list(struct(rank, word))).word, ' ') as common_words"
        )
    )


def _median_word_shares(
    docs: DataFrame, profiles: DataFrame, vocabularies: DataFrame
) -> DataFrame:
    @arrow_udf("array<bigint>")
    def compute_histograms(texts: pa.Array, common_words: pa.Array) -> pa.Array:
        pairs = zip(texts, common_words.to_pylist())
        return pa.array(
            [
                word_histogram(tokenize_words(text.as_py()), vocab)
                for text, vocab in pairs
            ],
            _HISTOGRAM,
        )

    texts = lookup(
        docs.select(_normalize_language(docs), "text"), vocabularies, ["lang"], "inner"
    )
    word_counts = compute_histograms(
        text_bytes(), col("common_words").cast("binary")
    ).alias("words")
    histograms = texts.select(
        "lang", xxhash64("text").alias("text_id"), word_counts
    ).distinct()
    deduplicated = histograms.join(
        profiles.hint("merge"), ["lang", "text_id"], "left_semi"
    )
    return deduplicated.groupBy("lang").agg(
        _median_shares("words", WORD_BINS).alias("word_shares")
    )


def _evaluate_quality(
    docs: DataFrame, projection: Column, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the ``projection`` of ``row``, base counts, ``base_failed``, ``kept`` and ``nearest`` per document."""
    rows = docs.select(struct("*").alias("row"), _normalize_language(docs))
    texts = lookup(rows, references, ["lang"]).select("*", "row.text")
    pooled_ref = references.where("lang is null").first()
    fallback_cols = (
        {
            name: coalesce(name, lit(pooled_ref[name]))
            for name in ("class_shares", "word_shares")
        }
        if pooled_ref
        else {}
    )
    profiled = (
        texts.withColumns(fallback_cols)
        .withColumn("profile", _text_profile_column())
        .select("*", "profile.*")
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    scored = _with_reference_distances(profiled, rules).withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )
    outlier_fields = expr(
        "if(is_near or base_failed, null, struct(xxhash64(text) as text_id, text, classes)) as doubted"
    )
    first_pass = materialize(
        scored.select(
            projection.alias("row"),
            *BASE_COUNTS,
            "base_failed",
            "nearest",
            outlier_fields,
        ),
        "judged",
    )

    outliers = first_pass.where("doubted is not null")
    matches = materialize(
        _match_other_languages(
            outliers.select("doubted.*", "n_words"), references, rules
        ),
        "matches",
    )
    rechecked = lookup(outliers.select("*", "doubted.text_id"), matches, ["text_id"])
    rechecked = rechecked.withColumns(
        {"kept": isnotnull("match"), "nearest": coalesce("match", "nearest")}
    )
    resolved = first_pass.where("doubted is null").withColumn(
        "kept", ~col("base_failed")
    )
    return resolved.union(rechecked.select(resolved.columns))


def _text_profile_column() -> Column:
    """Build a struct of base counts and the histograms ``classes`` and ``words`` (using the row's ``common_words``)."""
    profile_type = pa.struct(
        dict.fromkeys(BASE_COUNTS, pa.int64())
        | {"classes": _HISTOGRAM, "words": _HISTOGRAM}
    )

    def profile_text(text: bytes, common_words: bytes | None) -> dict:
        words = tokenize_words(text)
        histogram = (
            word_histogram(words, common_words)
            if common_words
            else recurrence_histogram(words)
        )
        return base_counts(text) | {
            "classes": class_histogram(text),
            "words": histogram,
        }

    @arrow_udf(from_arrow_type(profile_type))
    def profile_batch(texts: pa.Array, common_words: pa.Array) -> pa.Array:
        return pa.array(
            [
                profile_text(text.as_py(), vocab)
                for text, vocab in zip(texts, common_words.to_pylist())
            ],
            profile_type,
        )

    return profile_batch(text_bytes(), col("common_words").cast("binary"))


def _with_reference_distances(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``nearest`` (histogram distances to the row's reference) and ``is_near`` (both are within thresholds)."""

    def compute_distance(counts_col: str, shares_col: str, min_count: int) -> Column:
        return when(
            _array_sum(col(counts_col)) >= min_count,
            jensen_shannon_distance(col(counts_col), col(shares_col)),
        )

    def is_within_threshold(
        distance_col: str, threshold: float, n_words: Column
    ) -> Column:
        slack = try_divide(lit(rules.sampling_slack), n_words)
        return coalesce(col(distance_col) ** 2 <= threshold**2 + slack, lit(True))

    nearest = struct(
        when(isnotnull("common_words"), col("lang")).alias("nearest_lang"),
        compute_distance("classes", "class_shares", rules.min_class_chars).alias(
            "class_distance"
        ),
        compute_distance("words", "word_shares", rules.min_histogram_words).alias(
            "word_distance"
        ),
    )
    classes_match = is_within_threshold(
        "nearest.class_distance", rules.max_class_distance, col("n_words")
    )
    words_match = is_within_threshold(
        "nearest.word_distance", rules.max_word_distance, _array_sum(col("words"))
    )
    return df.withColumn("nearest", nearest).withColumn(
        "is_near", classes_match & words_match
    )


def _match_other_languages(
    outliers: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the language ``match`` with the smallest word distance for each ``text_id``.

    Only languages that share a word with the text and are within both thresholds are considered.
    """
    normalized_text = (
        apply_text_udf(lambda text: b" ".join(tokenize_words(text)), pa.binary())
        .cast("string")
        .alias("bare")
    )
    texts = materialize(
        outliers.dropDuplicates(["text_id"]).select(
            "text_id", "n_words", "classes", normalized_text
        ),
        "doubtful",
    )
    word_index = references.selectExpr(
        "lang", "posexplode(split(common_words, ' ')) as (rank, word)"
    )
    word_index = word_index.withColumn(
        "bin", expr("if(rank = 0, 0, length(bin(rank)))")
    )
    bin_counts = array(
        *[count_if(col("bin") == i) for i in range(WORD_BINS - 1)]
    ).alias("common")
    overlap = lookup(
        texts.selectExpr("text_id", "explode(split(bare, ' ')) as word"),
        word_index,
        ["word"],
        "inner",
    )
    text_stats = texts.withColumn("n_bare", size(split("bare", " "))).drop("bare")
    overlap = (
        overlap.groupBy("text_id", "lang").agg(bin_counts).join(text_stats, "text_id")
    )
    histograms = overlap.withColumn(
        "words", concat("common", array(col("n_bare") - _array_sum(col("common"))))
    )
    candidates = _with_reference_distances(
        lookup(histograms, references, ["lang"], "inner"), rules
    ).where("is_near")
    return candidates.groupBy("text_id").agg(
        expr("min_by(nearest, struct(nearest.word_distance, lang)) as match")
    )
