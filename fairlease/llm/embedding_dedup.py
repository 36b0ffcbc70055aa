"""Deduplicate embeddings with an exact cosine similarity join within each label, followed by connected components.

Exact duplicates are counted and compared only once. A label's distinct vectors are hash-partitioned into blocks of
bounded size, and each task compares two blocks using their int8 codes (see ``int8_tiles``). It emits a link count and
a representative per vector instead of pairs, so a large cluster of near duplicates does not inflate the output.
Block pairs are processed in passes, each of which shuffles a bounded number of copies of the table.

The search is exhaustive, so its cost is quadratic in the number of distinct vectors per label. On a large table, use
labels whose cardinality grows with the table, such as the cells of a coarse clustering. For incremental loads,
``drop_stored_duplicates`` compares only new vectors against stored ones, so no stored pair is recomputed.

The input is any DataFrame with an integer ``vec_id`` and a numeric array ``embedding``; other columns may have
any name. A row has no links if its id or label is null, or if its vector is null, empty, zero or contains a null
or non-finite value. Vectors of different dimensions never link, and a very high dimension only makes blocks smaller.
Identical vectors always link, and the threshold is inclusive. A duplicate row counts as another vector, and
an empty table produces an empty result.
"""

import math
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from fairlease.llm.int8_tiles import link_blocks
from fairlease.operators.components import connected_components
from fairlease.operators.joins import lookup, get_shuffle_partitions
from fairlease.sources.scratch import materialize, materialize_steps

COSINE_THRESHOLD = 0.93
# Upper bound on the average number of vector elements per block. A task holds two blocks.
BLOCK_ELEMENTS = 2**21

_MIN_BLOCK_ROWS = 128
_ROUNDS_PER_PASS = 8
# Lower bound on the computed cosine of two identical vectors, allowing for rounding error.
_IDENTICAL_COSINE = 1 - 2**-50


class _DedupKeys(NamedTuple):
    """Column expressions used for deduplication.

    ``usable`` is whether a row is valid for linking, ``scope`` is its blocking key, and ``content`` is a 128-bit
    hash of the scope and vector.
    """

    usable: Column
    scope: Column
    content: Column


def near_duplicate_clusters(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    within: str | None = "label",
    block_numbers: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` and ``kept`` flag.

    Two rows link if they have the same value in the ``within`` column (if given) and their cosine is at least the
    threshold. ``component_id`` is the smallest id in the connected component, and rows with that id are kept.
    """
    clustered = _assign_clusters(
        embeddings, struct("vec_id"), threshold, within, block_numbers
    )
    return clustered.select("row.vec_id", "n_links", "component_id", "kept")


def drop_near_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    within: str | None = "label",
    block_numbers: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return the rows that ``near_duplicate_clusters`` marks as kept, with all their columns."""
    return (
        _assign_clusters(embeddings, struct("*"), threshold, within, block_numbers)
        .filter("kept")
        .select("row.*")
    )


def count_stored_matches(
    new: DataFrame,
    stored: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    within: str | None = "label",
    block_numbers: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return each ``new`` row's ``vec_id`` and ``n_links`` to ``stored`` rows, whether or not their ids match.

    Rows within the same table are not compared.
    """
    return _with_match_counts(
        new, struct("vec_id"), stored, threshold, within, block_numbers
    ).select("row.vec_id", "n_links")


def drop_stored_duplicates(
    new: DataFrame,
    stored: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    within: str | None = "label",
    block_numbers: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return the ``new`` rows that match no ``stored`` row, with all their columns.

    The remaining rows may still be near duplicates of each other.
    """
    return (
        _with_match_counts(new, struct("*"), stored, threshold, within, block_numbers)
        .filter("n_links = 0")
        .select("row.*")
    )


def _assign_clusters(
    df: DataFrame, row: Column, threshold: float, within: str | None, block_numbers: int
) -> DataFrame:
    _validate_threshold(threshold)
    keys = _build_keys(within)

    def compute_clusters() -> DataFrame:
        vectors = _distinct_vectors(df, keys)
        return _build_clusters(vectors, _find_links(vectors, threshold, block_numbers))

    return _join_stats(
        df, row, keys, materialize_steps(df.sparkSession, "classes", compute_clusters)
    ).selectExpr(
        "row",
        "coalesce(n_links, 0) as n_links",
        "coalesce(least_id, row.vec_id) as component_id",
        "coalesce(least_id = row.vec_id, true) as kept",
    )


def _with_match_counts(
    new: DataFrame,
    row: Column,
    stored: DataFrame,
    threshold: float,
    within: str | None,
    block_numbers: int,
) -> DataFrame:
    _validate_threshold(threshold)
    keys = _build_keys(within)

    def count_matches() -> DataFrame:
        new_vectors = _distinct_vectors(new, keys)
        links = _find_cross_links(
            new_vectors,
            _distinct_vectors(stored, keys),
            min(threshold, _IDENTICAL_COSINE),
            block_numbers,
        )
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        return new_vectors.join(link_counts, "node").select("content", "n_links")

    with_counts = _join_stats(
        new, row, keys, materialize_steps(new.sparkSession, "known", count_matches)
    )
    return with_counts.selectExpr("row", "coalesce(n_links, 0) as n_links")


def _validate_threshold(threshold: float) -> None:
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1.")


def _build_keys(within: str | None) -> _DedupKeys:
    label = col(within) if within else lit(0)
    is_valid = expr(
        "forall(embedding, x -> abs(double(x)) < double('inf')) and exists(embedding, x -> x != 0)"
    )
    scope = struct(label.alias("label"), size("embedding").alias("width"))
    content_hash = struct(
        *[
            xxhash64(lit(seed), scope, "embedding").alias(f"half_{seed}")
            for seed in (1, 2)
        ]
    )
    return _DedupKeys(
        col("vec_id").isNotNull() & label.isNotNull() & is_valid, scope, content_hash
    )


def _distinct_vectors(df: DataFrame, keys: _DedupKeys) -> DataFrame:
    """Materialize the distinct vectors, each with its ``first_id``, ``copies`` count and a non-negative ``node`` id."""
    vectors = (
        df.filter(keys.usable)
        .groupBy(keys.content.alias("content"), keys.scope.alias("scope"), "embedding")
        .agg(
            F.min(col("vec_id").cast("long")).alias("first_id"),
            count("*").alias("copies"),
        )
    )
    return materialize(
        vectors.withColumn("node", monotonically_increasing_id()), "vectors"
    )


def _join_stats(
    df: DataFrame, row: Column, keys: _DedupKeys, stats: DataFrame
) -> DataFrame:
    keyed = df.select(
        when(keys.usable, keys.content).alias("content"), row.alias("row")
    )
    return lookup(keyed, stats, ["content"])


def _find_links(vectors: DataFrame, threshold: float, block_numbers: int) -> DataFrame:
    """Self-join the vectors, returning rows of a linked ``node``, a connected ``root`` and a partial ``n_links``."""
    sizes = materialize(vectors.groupBy("scope").count(), "sizes")
    block_rows = _block_rows(sizes, F.pow("count", 2), block_numbers)
    layout = sizes.selectExpr("scope", f"ceil(count / {block_rows}) as n_blocks")
    blocks = lookup(vectors, layout, ["scope"], "inner").withColumn(
        "block", expr("pmod(content.half_1, n_blocks)")
    )
    pass_starts = range(
        0, (layout.agg(F.max("n_blocks")).first()[0] or 0) // 2 + 1, _ROUNDS_PER_PASS
    )
    return _compare_in_passes(
        (
            _round_robin_block_pairs(blocks, start, start + _ROUNDS_PER_PASS - 1)
            for start in pass_starts
        ),
        threshold,
    )


def _find_cross_links(
    new: DataFrame, stored: DataFrame, threshold: float, block_numbers: int
) -> DataFrame:
    """Compare new vectors with stored ones, returning rows of a new vector's ``node`` and a partial ``n_links``.

    Round ``t`` compares new block ``t`` with every stored block.
    """
    stored = stored.withColumns({"node": lit(-1), "is_guest": lit(False)})
    combined = new.withColumn("is_guest", lit(True)).unionByName(stored)
    sizes = combined.groupBy("scope").agg(
        expr("count_if(is_guest) as guests"), expr("count_if(not is_guest) as hosts")
    )
    sizes = materialize(sizes.filter("guests > 0 and hosts > 0"), "sizes")
    block_rows = _block_rows(sizes, expr("double(guests) * hosts"), block_numbers)
    layout = sizes.selectExpr(
        "scope",
        f"ceil(guests / {block_rows}) as n_turns",
        f"ceil(hosts / {block_rows}) as n_blocks",
    )
    blocks = lookup(combined, layout, ["scope"], "inner")

    def build_block_pairs(start: int) -> DataFrame:
        replicated = blocks.selectExpr(
            "*", f"explode(sequence({start}, {start + _ROUNDS_PER_PASS - 1})) as turn"
        )
        replicated = replicated.filter(
            "if(is_guest, turn = pmod(content.half_1, n_turns) + 1, turn <= n_turns)"
        )
        target_sql = "explode(if(is_guest, sequence(0L, n_blocks - 1), array(pmod(content.half_1, n_blocks)))) as host"
        return replicated.selectExpr(
            "scope", target_sql, "turn", "is_guest", "node", "copies", "embedding"
        )

    pass_starts = range(
        1, (layout.agg(F.max("n_turns")).first()[0] or 1) + 1, _ROUNDS_PER_PASS
    )
    return _compare_in_passes(map(build_block_pairs, pass_starts), threshold).filter(
        "node >= 0"
    )


def _block_rows(sizes: DataFrame, n_pairs: Column, block_numbers: int) -> str:
    """Return a SQL expression for the vectors per block in a ``scope``, given the pair count per row of ``sizes``."""
    total_pairs = sizes.agg(F.sum(n_pairs)).first()[0] or 0
    # Larger blocks mean less replication, so use the largest size that still gives every task a block pair.
    balanced_rows = max(
        math.ceil(math.sqrt(total_pairs / get_shuffle_partitions(sizes))),
        _MIN_BLOCK_ROWS,
    )
    return f"greatest(least({balanced_rows}, {block_numbers} div scope.width), 1)"


def _compare_in_passes(passes: Iterable[DataFrame], threshold: float) -> DataFrame:
    def compare(block_pair: pa.Table) -> pa.Table:
        return _compare_block_pair(block_pair, threshold)

    def run_pass(block_pairs: DataFrame) -> DataFrame:
        shuffled = block_pairs.repartition(
            get_shuffle_partitions(block_pairs), "scope", "host", "turn"
        )
        links = shuffled.groupBy("scope", "host", "turn").applyInArrow(
            compare, "node long, root long, n_links long"
        )
        return materialize(links, "links")

    return reduce(DataFrame.union, map(run_pass, passes))


def _round_robin_block_pairs(
    blocks: DataFrame, first_round: int, last_round: int
) -> DataFrame:
    """Pair block ``b`` with ``(b + t) % n_blocks`` in round ``t``. Rounds 0 to ``n_blocks // 2`` cover each pair once."""
    replicated = blocks.selectExpr(
        "*", f"explode(sequence({first_round}, {last_round})) as turn"
    )
    replicated = replicated.selectExpr(
        "*", "explode(if(turn = 0, array(false), array(false, true))) as is_guest"
    )
    replicated = replicated.withColumn(
        "host", expr("if(is_guest, pmod(block - turn, n_blocks), block)")
    )
    is_unique_pair = "2 * turn < n_blocks or 2 * turn = n_blocks and host < turn"
    return replicated.filter(is_unique_pair).select(
        "scope", "host", "turn", "is_guest", "node", "copies", "embedding"
    )


def _compare_block_pair(block_pair: pa.Table, threshold: float) -> pa.Table:
    block_pair = block_pair.sort_by([("is_guest", "ascending"), ("node", "ascending")])
    nodes = block_pair["node"].to_numpy()
    n_right = int(block_pair["is_guest"].to_numpy().sum())
    if block_pair["turn"][0].as_py() and n_right in (0, len(nodes)):
        return pa.table(dict.fromkeys(("node", "root", "n_links"), nodes[:0]))
    vectors = (
        block_pair["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(nodes), -1)
    )
    n_links, roots = link_blocks(
        vectors, block_pair["copies"].to_numpy(), len(nodes) - n_right, threshold
    )
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "node": nodes[linked],
            "root": nodes[roots[linked]],
            "n_links": n_links[linked],
        }
    )


def _build_clusters(vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``least_id`` for every ``content`` hash that has an exact duplicate or a link."""
    components = connected_components(links.selectExpr("node as a", "root as b"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    joined = vectors.drop("embedding").join(
        link_counts.join(components, "node"), "node", "left"
    )
    members = joined.selectExpr(
        "content",
        "first_id",
        "coalesce(component, node) as component",
        "copies - 1 + coalesce(to_others, 0) as n_links",
    )
    members = materialize(members.filter("n_links > 0"), "members")
    min_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("least_id")), "least"
    )
    return lookup(members, min_ids, ["component"], "inner").select(
        "content", "n_links", "least_id"
    )
