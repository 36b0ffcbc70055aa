"""Predefined corpus queries, each taking a Spark session and an input directory.

Each query runs one operator over a full table, and most return one row per document. Long outputs are summarized as
counts and lowercase hex SHA-256 digests, so runs can be audited and compared without storing the text twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from fairlease.llm import (
    byte_bpe,
    collocations,
    decontamination,
    embedding_dedup,
    jaccard_join,
    lexical_search,
    line_dedup,
    personal_data,
    quality,
    repeated_spans,
    secret_scan,
    toxicity,
)
from fairlease.llm.chat_layouts import extract_canonical_turns, records_from_table
from fairlease.llm.chat_template import ChatTemplate, format_conversations
from fairlease.llm.corpus import read_corpus_table, read_documents
from fairlease.llm.prefixes import SimilarityRules

RANK_FILE = "byte_bpe_50k.tiktoken"


def chat_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format a table of chat records, then parse the formatted text and summarize each conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. A digest needs all its text in one row, so
    a conversation's parts are formatted and parsed separately, then aggregated at the end.
    ``n_unmatched`` counts the conversation's records that match no layout.
    """
    formatted = col("formatted")
    turns, unmatched = extract_canonical_turns(records_from_table(conversations))
    parts = format_conversations(turns, template).withColumn(
        "turns", template.parse(formatted)
    )
    turn_texts = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed_part = struct(
        "part",
        array_join(turn_texts, "").alias("spoken"),
        array_join(template.masked_texts(formatted, col("loss_mask")), "").alias(
            "trained"
        ),
    )
    aggregated = (
        parts.unionByName(unmatched.select("conv_id"), allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            zeroifnull(F.sum(array_size("turns"))).alias("n_turns"),
            zeroifnull(F.sum(length(formatted))).alias("formatted_chars"),
            count_if(formatted.isNull()).alias("n_unmatched"),
            sort_array(collect_list(when(formatted.isNotNull(), parsed_part))).alias(
                "parts"
            ),
        )
    )
    loss_text = array_join("parts.trained", "")
    return aggregated.select(
        "conv_id",
        "n_turns",
        _sha256_column(array_join("parts.spoken", ""), "turns"),
        length(loss_text).cast("long").alias("loss_chars"),
        _sha256_column(loss_text, "loss"),
        "formatted_chars",
        "n_unmatched",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes the base rules and matches a language in the corpus."""
    docs = read_documents(spark, data_dir)
    return quality.quality_report(docs, quality.fit_references(docs))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing every 400-byte substring that occurs more than once.

    Fifty words are often shorter than 400 bytes, so ``n_passage_words`` also counts the words in repeated
    passages of over 50 words, whether or not they are removed.
    """
    return repeated_spans.repeated_span_report(
        read_documents(spark, data_dir), passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _size_column(col("spans"), "spans"),
        _sha256_column(col("kept"), "kept"),
        "n_passage_words",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document: known credential patterns and random-looking strings."""
    docs = read_documents(spark, data_dir)
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_tokens(docs)
    )
    return _summarize_spans(
        secret_scan.find_secrets(docs, model), secret_scan.BASE_KINDS
    )


def shared_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of keeping long lines shared by five or more documents only in the last one."""
    docs = read_documents(spark, data_dir)
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256_column(col("text"), "kept")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap a benchmark 13-gram, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_column(col("item_ids"), "items"),
        _sha256_column(array_join("item_ids", ","), "items"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a fixed third of the IDs are held out to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, data_dir)
    model = toxicity.train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 90% Jaccard similarity threshold on three-word shingles."""
    return jaccard_join.near_duplicate_classes(
        read_documents(spark, data_dir), SimilarityRules(3, 90)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document: email and network addresses, and card, phone and account numbers."""
    return _summarize_spans(
        personal_data.find_personal_data(read_documents(spark, data_dir)),
        personal_data.BASE_KINDS,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return token_ids(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def token_ids(
    docs: DataFrame, tokenizer_dir: str | None = None, **encode_kwargs: int
) -> DataFrame:
    """Return the ``bpe_round_trip`` columns plus ``ids``. ``encode_kwargs`` are passed to ``byte_bpe.encode``."""
    return byte_bpe.encode(
        docs,
        byte_bpe.load_vocabulary(RANK_FILE, tokenizer_dir),
        round_trip=True,
        **encode_kwargs,
    ).select(
        "doc_id",
        _size_column(col("ids"), "tokens"),
        _sha256_column(array_join(col("ids").cast("array<string>"), " "), "ids"),
        _sha256_column(col("decoded"), "decoded"),
        "ids",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and cluster, linking same-label pairs with cosine similarity >= 0.93."""
    return embedding_dedup.near_duplicate_clusters(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language by association score."""
    return collocations.top_collocations(
        collocations.find_collocations(read_documents(spark, data_dir)), 2000
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    return lexical_search.search(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def _sha256_column(value: Column, name: str) -> Column:
    return sha2(value, 256).alias(f"{name}_sha256")


def _size_column(values: Column, name: str) -> Column:
    return size(values).cast("long").alias(f"n_{name}")


def _summarize_spans(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return a count per base kind, a digest of the base spans, and all spans as comma-separated ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *[_size_column(filter_by_kind(kind), kind) for kind in base_kinds],
        _sha256_column(serialize_spans(filter_by_kind(*base_kinds)), "base"),
        serialize_spans(col("spans")).alias("spans"),
    )
