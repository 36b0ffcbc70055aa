"""Find collocations per language: frequent phrases whose parts rarely occur separately.

Texts are split into segments at ``.,;:!?`` and line breaks, and segments into words at spaces and tabs; A to Z are
lower-cased. ``phrase_counts`` counts the frequent phrases, including overlapping occurrences. A phrase with count
``a``, split into parts with counts ``l`` and ``r``, scores a million times ``a * a / (l * r)``, rounded down in exact
arithmetic. The lowest-scoring split is used, with ties going to the leftmost.

A null or missing ``lang`` defaults to "und". Null and empty texts have no words, long texts are not truncated,
and duplicate rows are counted each time. ``doc_id`` and all other columns are ignored. A table or language with
no frequent phrases produces no rows.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from fairlease.llm.phrase_counts import (
    TrieLimits,
    frequent_words,
    count_frequent_phrases,
    count_words,
)
from fairlease.llm.ranking import top_n_per_group
from fairlease.llm.words import newline_terminated_text
from fairlease.operators.joins import lookup
from fairlease.sources.scratch import materialize, materialize_steps

UNDETERMINED = "und"

_SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class PhraseRules:
    """Phrase selection thresholds: a phrase has 2 to ``max_words`` words and occurs at least ``min_count`` times.

    It is dropped as a fragment if a longer such phrase contains it and has at least ``covered_percent`` of its count.
    """

    max_words: int = 3
    min_count: int = 10
    covered_percent: int = 50

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "A phrase has at least two words and occurs at least once."
            )


def find_collocations(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    limits: TrieLimits = TrieLimits(),
) -> DataFrame:
    """Score the frequent phrases of each language, excluding fragments.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's total word count) and ``score``.
    """
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    texts = docs.select(
        coalesce(lang, lit(UNDETERMINED)).alias("lang"), newline_terminated_text()
    )

    def score_phrases() -> DataFrame:
        word_counts = materialize(count_words(texts), "words")
        lang_totals = materialize(
            word_counts.groupBy("lang").agg(F.sum("count").alias("n")), "sizes"
        )
        corpus_words = lang_totals.agg(F.sum("n")).first()[0] or 0
        ngrams = [
            materialize(frequent_words(word_counts, rules.min_count), "frequent_words")
        ]
        for n_words in range(2, rules.max_words + 1):
            ngrams.append(
                count_frequent_phrases(
                    texts, ngrams[-1], n_words, rules.min_count, corpus_words, limits
                )
            )
        filtered = [
            _drop_fragments(phrases, longer, rules)
            for phrases, longer in zip_longest(ngrams[1:], ngrams[2:])
        ]
        scored = _with_weakest_split(
            lookup(
                reduce(DataFrame.unionByName, filtered), lang_totals, ["lang"], "inner"
            )
        )
        return scored.selectExpr(
            "lang", "phrase", "count as a", "cut.l", "cut.r", "n", "cut.score"
        )

    return materialize_steps(docs.sparkSession, "collocations", score_phrases)


def top_collocations(phrases: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows of ``find_collocations`` per language by score, with their ``rank``.

    Ties are broken by descending count, then by phrase in byte order.
    """
    ranked = top_n_per_group(
        phrases, "lang", [desc("score"), desc("a"), "phrase"], top_n
    )
    return ranked.select(
        "lang", col("rank").cast("long"), *phrases.drop("lang").columns
    )


def _drop_fragments(
    phrases: DataFrame, longer_phrases: DataFrame | None, rules: PhraseRules
) -> DataFrame:
    """Drop phrases that are fragments of a longer phrase.

    Checking phrases one word longer is enough, because extending a phrase cannot increase its count.
    """
    if longer_phrases is None:
        return phrases
    parts_sql = "array(substring_index(phrase, ' ', size(symbols) - 1), substring_index(phrase, ' ', 1 - size(symbols)))"
    subphrases = longer_phrases.selectExpr(
        "lang", f"explode({parts_sql}) as phrase", "count"
    )
    coverage = subphrases.groupBy("lang", "phrase").agg(F.max("count").alias("covered"))
    joined = phrases.join(coverage.hint("merge"), ["lang", "phrase"], "left")
    return joined.filter(
        f"covered is null or 100 * covered < {rules.covered_percent} * count"
    ).drop("covered")


def _with_weakest_split(phrases: DataFrame) -> DataFrame:
    to_decimal = "cast({} as decimal(19))".format
    score_sql = f"({to_decimal('count')} * count * {_SCORE_SCALE}) div ({to_decimal('heads[k - 1]')} * tails[k])"
    split_sql = f"struct({score_sql} as score, k, heads[k - 1] as l, tails[k] as r)"
    return phrases.withColumn(
        "cut",
        expr(f"array_min(transform(sequence(1, size(symbols) - 1), k -> {split_sql}))"),
    )
