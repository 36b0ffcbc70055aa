"""Test ranked search against brute-force scoring of every document. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fairlease.llm import lexical_search, posting_lists, queries
from fairlease.llm.lexical_search import SearchTuning
from fairlease.llm.posting_lists import PostingList, top_k_documents
from fairlease.llm.queries_sql import BEST_MATCHES_SQL
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    assert_rows,
    make_documents_df,
    edge_case_rows,
    random_text,
    sql_rows,
    table,
)
from tests.support import LARGE_DATA_CONF


def brute_force_search(
    docs: list[tuple], items: list[tuple], k: int = 20
) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(
                r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )

    doc_terms = [(doc_id, count_terms(text)) for doc_id, text in docs]
    n_docs = sum(bool(tf) for _, tf in doc_terms)
    n_tokens = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)

    def score(query_terms: Counter, tf: Counter) -> int:
        length_norm = 100 - 25 + 25 * tf.total() * n_docs // n_tokens
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
            for term in query_terms.elements()
        )

    expected = []
    for item_id, text in set(items):
        top_k = sorted(
            (-score(count_terms(text), tf), doc_id)
            for doc_id, tf in doc_terms
            if doc_id is not None
        )[:k]
        expected += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return expected


def make_corpus_and_items() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(8)
    duplicate_text = random_text(rng, 30)
    texts = (
        [random_text(rng, rng.randint(1, 150)) for _ in range(200)]
        + [duplicate_text] * 100
        + ["Snake_case x9 ÉTÉ"]
    )
    docs = [
        *zip(rng.sample(range(-100, 800), len(texts)), texts),
        *edge_case_rows(),
        (2**63 - 1, duplicate_text),
    ]
    query_texts = [random_text(rng, 25) for _ in range(8)] + [
        duplicate_text,
        "the",
        "of of of THE",
        "snake X9 été Été",
        "unheard",
        "?!",
    ]
    items = [
        *enumerate([*query_texts, "", None, docs[-4][1], random_text(rng, 3000)]),
        (0, query_texts[0]),
        (1, "x"),
        (None, "and"),
    ]
    return docs, items


@pytest.mark.parametrize(
    "layout",
    [
        SearchTuning(),
        SearchTuning(3000, 4000, 0.1),
        SearchTuning(short_share=0),
        SearchTuning(20_000, short_share=1),
    ],
    ids=["default", "many segments and blocks", "only long lists", "only short lists"],
)
def test_search_matches_brute_force(spark, layout):
    docs, items = make_corpus_and_items()
    queries_df = table(spark, BENCHMARK_SCHEMA, items).selectExpr(
        "*", "1 as query", "2 as block", "3 as doc_id"
    )
    assert_rows(
        lexical_search.search(
            make_documents_df(spark, docs), queries_df, layout=layout
        ),
        brute_force_search(docs, items),
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "-")], [(1, "a")])],
)
def test_empty_corpus_or_queries_return_no_rows(spark, docs, items):
    docs = make_documents_df(spark, docs)
    items = table(spark, BENCHMARK_SCHEMA, items)
    assert lexical_search.search(docs, items).collect() == []
    assert (
        lexical_search.search_index(lexical_search.build_index(docs), items).collect()
        == []
    )


def test_appended_index_searches_all_batches(spark, tmp_path):
    docs, items = make_corpus_and_items()
    queries_df = table(spark, BENCHMARK_SCHEMA, items)
    indexed_docs = []
    for batch in (docs[::2], docs[1::2]):
        index = lexical_search.build_index(
            make_documents_df(spark, batch), SearchTuning(segment_bytes=9000)
        )
        index.write.mode("append").parquet(str(tmp_path))
        indexed_docs += batch
        result = lexical_search.search_index(
            spark.read.parquet(str(tmp_path)), queries_df, count=7
        )
        assert_rows(result, brute_force_search(indexed_docs, items, 7))


@pytest.mark.parametrize(
    "changes", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_remove_documents_purges_ids_and_terms_from_index(
    spark, tmp_path, settings, changes
):
    settings(changes)
    docs, items = make_corpus_and_items()
    removed = [
        doc
        for doc in docs
        if doc[0] is None or doc[0] % 3 == 0 or "x9" in (doc[1] or "")
    ]
    removed_ids = {doc_id for doc_id, _ in removed} - {None}
    lexical_search.build_index(
        make_documents_df(spark, docs), SearchTuning(segment_bytes=900)
    ).write.parquet(f"{tmp_path}/all")
    deletes_df = make_documents_df(
        spark, [*removed, *removed, (123_456_789, "never indexed")]
    )
    lexical_search.remove_documents(
        spark.read.parquet(f"{tmp_path}/all"), deletes_df
    ).write.parquet(f"{tmp_path}/rest")

    index = spark.read.parquet(f"{tmp_path}/rest")
    remaining = [doc for doc in docs if doc[0] not in removed_ids]
    assert_rows(
        lexical_search.search_index(index, table(spark, BENCHMARK_SCHEMA, items)),
        brute_force_search(remaining, items),
    )
    segments = index.select("doc_ids", "terms").collect()
    assert Counter(
        doc_id for segment in segments for doc_id in segment.doc_ids
    ) == Counter(doc[0] for doc in remaining)
    assert not any(b"x9" in segment.terms for segment in segments)


def test_removing_zero_or_all_documents(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "a b"), (2, None), (3, "")])
    lexical_search.build_index(docs, SearchTuning(segment_bytes=1)).write.parquet(
        f"{tmp_path}/index"
    )
    index = spark.read.parquet(f"{tmp_path}/index")
    assert sorted(
        lexical_search.remove_documents(index, make_documents_df(spark, [])).collect()
    ) == sorted(index.collect())
    assert lexical_search.remove_documents(index, docs).collect() == []


def test_scans_corpus_once_across_query_blocks(spark):
    docs, items = make_corpus_and_items()
    rows_read = spark.sparkContext.accumulator(0)
    docs_df = make_documents_df(spark, docs).select("doc_id", "text")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    queries_df = table(spark, BENCHMARK_SCHEMA, items[:4])
    tuning = SearchTuning(block_bytes=700)
    result = lexical_search.search(
        docs_df.mapInArrow(count_rows, docs_df.schema), queries_df, layout=tuning
    )
    assert_rows(result, brute_force_search(docs, items[:4]))
    assert rows_read.value == len(docs)


def random_posting_list(
    rng: np.random.Generator, n_docs: int, length: int, max_impact: int
) -> PostingList:
    impacts = rng.integers(1, max_impact + 1, length)
    return PostingList(
        np.sort(rng.choice(n_docs, length, replace=False)), impacts, int(impacts.max())
    )


def test_top_k_pruning_is_exact_with_tied_scores():
    rng = np.random.default_rng(4)
    for _ in range(400):
        n_docs, k, threshold = (
            int(rng.integers(low, high)) for low, high in ((1, 60), (1, 8), (0, 9))
        )
        term_postings = [
            random_posting_list(rng, n_docs, rng.integers(1, n_docs + 1), 3)
            for _ in range(rng.integers(6))
        ]
        terms, scores = [
            (postings, int(rng.integers(1, 3))) for postings in term_postings
        ], np.zeros(n_docs, int)
        for postings, query_tf in terms:
            scores[postings.docs] += query_tf * postings.impacts
        expected = [
            (scores[doc], doc)
            for doc in np.argsort(-scores, kind="stable")[:k]
            if scores[doc] > threshold
        ]
        assert sorted(
            top_k_documents(terms, n_docs, k, rng.integers(n_docs + 1), threshold)
        ) == sorted(expected)


def test_pruning_skips_most_of_long_posting_lists(monkeypatch):
    rng = np.random.default_rng(6)
    visited = set()
    original_take = posting_lists.PostingCursor.take
    monkeypatch.setattr(
        posting_lists.PostingCursor,
        "take",
        lambda cursor, doc: visited.add(doc) or original_take(cursor, doc),
    )
    term_postings = [
        random_posting_list(rng, 50_000, length, max_impact)
        for length, max_impact in [(45_000, 10)] * 5 + [(500, 1000)] * 5
    ]
    assert (
        len(
            top_k_documents(
                [(postings, 1) for postings in term_postings], 50_000, 20, 1000
            )
        )
        == 20
    )
    assert len(visited) < 500


def test_query_matches_reference_sql(spark, typical_dir):
    result = queries.ranked_search(spark, typical_dir)
    assert result.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(
        result, [row.values() for row in sql_rows(typical_dir, BEST_MATCHES_SQL)]
    )
