"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis ("Spatio-textual similarity joins", 2012):

1. Documents with identical shingle sets form one *node*, and nodes with the same size and prefix one *group*.
2. Groups are bucketed by prefix token and size band. Pairs within a bucket are filtered by size, by the
   position of the first common token and by the number of common tokens.
3. The remaining groups are expanded to their members, which are verified on their full shingle sets.

A near-duplicate cluster has quadratically many pairs, so member pairs are never materialized as rows.
Candidates are instead collected into *neighbourhoods* (the ``hood`` column), keyed by a representative group;
an oversized bucket is assigned to one as a whole. Neighbourhoods are partitioned into tiles of bounded size.
Each task filters, expands and verifies a tile with matrix operations, and returns only a spanning forest of
the matches. No candidate is skipped.

Shingles are compared by 64-bit hash. A text that is null or has no words has an empty set and matches nothing.
Rows that share a ``doc_id`` are compared by their own texts, and a null ``doc_id`` sorts last.
Very long texts are not truncated; their tiles just hold fewer documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fairlease.functions.kernels import component_roots
from fairlease.llm.batches import slice_batches
from fairlease.llm.corpus import doc_key, wrap_with_doc_key, text_bytes
from fairlease.llm.prefixes import SimilarityRules, estimate_shingle_frequency_levels
from fairlease.llm.shingles import overlap_counts, shingle_set
from fairlease.operators.components import connected_components
from fairlease.operators.joins import salted_join
from fairlease.sources.scratch import materialize, materialize_steps

_SLICE_BYTES = 4 * 1024 * 1024
_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class JoinTuning:
    """Performance settings that control how the join is partitioned. They do not affect the result.

    ``n_counters`` bytes are broadcast to order shingles by frequency; more counters distinguish rarer boilerplate
    from prose. Buckets with more than ``crowded_bucket`` groups skip the self-join. A block holds about
    ``block_bytes`` of text or ``block_nodes`` nodes, and a tile is one or two blocks.
    """

    n_counters: int = 2**22
    crowded_bucket: int = 24
    block_bytes: int = 2 * 1024 * 1024
    block_nodes: int = 512


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityRules = SimilarityRules(),
    tuning: JoinTuning = JoinTuning(),
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``component_size``.
    """
    clusters = materialize_steps(
        docs.sparkSession,
        "classes",
        lambda: _JoinTables(docs, similarity, tuning).classes(),
    )
    return clusters.select(
        "doc.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityRules = SimilarityRules(),
    tuning: JoinTuning = JoinTuning(),
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged copy of the row with the minimum ``doc_id`` per component.

    Only potential duplicates are shuffled; all other rows pass straight through.
    """

    def find_duplicates() -> DataFrame:
        clusters = _JoinTables(docs, similarity, tuning).classes()
        return (
            clusters.groupBy("doc", expr("doc = keeper as stays"))
            .count()
            .filter("not stays or count > 1")
        )

    duplicates = materialize_steps(docs.sparkSession, "contested", find_duplicates)
    flagged = _flag_likely_candidates(wrap_with_doc_key(docs), duplicates)
    retained = flagged.filter("likely").join(
        duplicates.filter("not stays").hint("merge"), "doc", "left_anti"
    )
    numbered = retained.withColumn(
        "repeat", row_number().over(Window.partitionBy("doc").orderBy("doc"))
    )
    return (
        flagged.filter("not likely")
        .select("row.*")
        .union(numbered.filter("repeat = 1").select("row.*"))
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityRules = SimilarityRules(),
    tuning: JoinTuning = JoinTuning(),
) -> DataFrame:
    """Return the matching document pairs as ``doc_id``, ``other_id`` and ``jaccard``.

    Documents with identical shingle sets are represented by their minimum id and paired only with it, at
    similarity 1. Each matching pair of representatives is listed once, so n distinct near duplicates
    produce O(n^2) rows.
    """
    return materialize_steps(
        docs.sparkSession,
        "pairs",
        lambda: _JoinTables(docs, similarity, tuning).pairs(),
    )


class _JoinTables:
    """Materialized intermediate tables of one join, up to the neighbourhood members and their texts."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityRules, tuning: JoinTuning
    ):
        spark = docs.sparkSession
        self._similarity = similarity
        self._tuning = tuning
        self._rarity = spark.sparkContext.broadcast(
            estimate_shingle_frequency_levels(
                docs, similarity.shingle_words, tuning.n_counters
            )
        )
        texts = docs.select(doc_key(), text_bytes().alias("text"))
        columns = "n_bytes bigint, size bigint, digest binary, group bigint, prefix array<bigint>"
        schema = f"doc {texts.schema['doc'].dataType.simpleString()}, {columns}"
        self._profiles = materialize(
            texts.mapInArrow(
                partial(_profile_documents, similarity, self._rarity), schema
            ),
            "profiles",
        )

        non_empty = self._profiles.filter("size > 0")
        weight = greatest(
            F.max("n_bytes") / tuning.block_bytes, lit(1 / tuning.block_nodes)
        )
        distinct_sets = non_empty.groupBy("digest", "group").agg(
            _min_doc_key().alias("doc"),
            count("*").alias("n_docs"),
            weight.alias("weight"),
        )
        # Node ids only need to be unique, and materializing them keeps them stable.
        self._nodes = materialize(
            distinct_sets.withColumn("node", monotonically_increasing_id()), "nodes"
        )

        inter_group = materialize_steps(
            spark, "hoods", lambda: _neighbourhoods(non_empty, similarity, tuning)
        )
        intra_group = (
            self._nodes.groupBy("group")
            .count()
            .filter("count > 1")
            .select(col("group").alias("hood"), "group")
        )
        expanded = salted_join(
            self._nodes, inter_group.union(intra_group).distinct(), ["group"], "inner"
        )
        self._members = materialize(
            expanded.select("hood", "node", "doc", "weight"), "members"
        )
        candidates = self._members.select("doc", "node")
        prefiltered = _flag_likely_candidates(texts, candidates).filter("likely")
        candidate_texts = prefiltered.join(candidates.distinct(), "doc").dropDuplicates(
            ["doc"]
        )
        self._texts = materialize(candidate_texts.select("node", "text"), "texts")

    def classes(self) -> DataFrame:
        """Return ``doc``, ``n_shingles``, the component's representative (``keeper``) and ``component_size``."""
        labelled = materialize(
            _with_component(self._nodes, self._components()), "labelled"
        )
        component_stats = labelled.groupBy("component").agg(
            _min_doc_key().alias("keeper"), F.sum("n_docs").alias("n")
        )
        by_digest = salted_join(
            labelled.select("digest", "component"),
            component_stats,
            ["component"],
            "inner",
        )
        return salted_join(
            self._profiles.select("doc", "size", "digest"), by_digest, ["digest"]
        ).select(
            "doc",
            col("size").alias("n_shingles"),
            coalesce("keeper", "doc").alias("keeper"),
            coalesce("n", lit(1)).alias("component_size"),
        )

    def pairs(self) -> DataFrame:
        """See ``similar_pairs``."""
        tiles = _block_pairs(self._members.withColumn("stray", lit(True)))
        edges = materialize(self._verify(tiles, every_link=True).distinct(), "links")
        for endpoint in ("a", "b"):
            doc_ids = self._nodes.select(
                col("node").alias(endpoint), col("doc.doc_id").alias(f"{endpoint}_id")
            )
            edges = materialize(
                salted_join(edges, doc_ids, [endpoint], "inner"), "links"
            )
        representatives = self._nodes.select("digest", col("doc").alias("leader"))
        with_representative = salted_join(
            self._profiles.select("doc", "digest"), representatives, ["digest"], "inner"
        )
        sorted_ids = array_sort(array("a_id", "b_id"))
        return (
            edges.select(sorted_ids[0], sorted_ids[1], "jaccard")
            .union(
                with_representative.filter("doc != leader").select(
                    "leader.doc_id", "doc.doc_id", lit(1.0)
                )
            )
            .toDF("doc_id", "other_id", "jaccard")
        )

    def _components(self) -> DataFrame:
        """Compute the connected components in two passes.

        The first pass verifies each block on its own, which connects most of a near-duplicate cluster in linear
        time. The second compares only nodes outside a neighbourhood's largest component (``stray``) against
        the other blocks.
        """
        block_counts = self._members.groupBy("hood").agg(_n_blocks().alias("n_blocks"))
        members = materialize(
            salted_join(self._members.drop("doc"), block_counts, ["hood"], "inner"),
            "members",
        )
        # Hash-partition large neighbourhoods twice, with different seeds, so that their blocks get connected.
        replicated = members.withColumn(
            "low", explode(sequence(lit(1), least("n_blocks", lit(2))))
        )
        tiles = replicated.withColumn(
            "high", pmod(xxhash64("low", "node"), col("n_blocks"))
        )
        components = connected_components(self._verify(tiles))

        multi_block = members.filter("n_blocks > 1").drop("n_blocks")
        if multi_block.isEmpty():
            return components
        multi_block = materialize(_with_component(multi_block, components), "divided")
        weights = multi_block.groupBy("hood", "component").agg(
            F.sum("weight").alias("weight")
        )
        largest = weights.groupBy("hood").agg(
            F.max(struct("weight", "component")).component.alias("bulk")
        )
        with_largest = salted_join(
            multi_block, materialize(largest, "bulk"), ["hood"], "inner"
        )
        extra_edges = self._verify(
            _block_pairs(
                with_largest.withColumn("stray", col("component") != col("bulk"))
            )
        )
        return connected_components(extra_edges.select("a", "b").union(components))

    def _verify(self, tiles: DataFrame, every_link: bool = False) -> DataFrame:
        """Return each tile's edges ``a``, ``b``: all with ``jaccard`` if ``every_link``, else a spanning forest."""
        similarity = self._similarity
        rarity = self._rarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            shingle_sets = [
                shingle_set(text.as_py(), similarity.shingle_words)
                for text in tile["text"]
            ]
            left, right, jaccard = _tile_links(shingle_sets, similarity, rarity.value)
            if not every_link:
                left, right = component_roots(left, right)
                jaccard = pa.nulls(len(left), pa.float64())
            endpoints = np.sort(tile["node"].to_numpy()[[left, right]], axis=0)
            return pa.table({"a": endpoints[0], "b": endpoints[1], "jaccard": jaccard})

        with_texts = tiles.select("hood", "low", "high", "node").join(
            self._texts, "node"
        )
        return with_texts.groupBy("hood", "low", "high").applyInArrow(
            verify_tile, "a bigint, b bigint, jaccard double"
        )


def _min_doc_key() -> Column:
    return F.min(struct(col("doc.doc_id").isNull(), "doc")).doc


def _n_blocks() -> Column:
    return least(ceil(F.sum("weight")), count("*"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _flag_likely_candidates(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Flag candidate rows as ``likely`` with a fixed-size Bloom filter, so that the rest can skip the shuffle.

    The flagged rows may include a few false positives.
    """
    bit_index = pmod(xxhash64("doc"), lit(64 * _FILTER_WORDS))
    word = shiftright(bit_index, 6).alias("word")
    bit = (bit_index % 64).cast("int")
    bitset = candidates.groupBy(word).agg(
        bit_or(call_function("shiftleft", expr("1L"), bit)).alias("bits")
    )
    probed = df.select("*", word).join(broadcast(bitset), "word", "left")
    return probed.select(
        *df.columns, bit_get("bits", bit).eqNullSafe(1).alias("likely")
    )


def _profile_documents(
    similarity: SimilarityRules, rarity: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        shingle_sets = [shingle_set(text, similarity.shingle_words) for text in texts]
        prefixes = [
            similarity.prefix(shingles, rarity.value) for shingles in shingle_sets
        ]
        group_ids = [
            xxh3_64_intdigest(prefix, seed=len(shingles)) >> 1
            for shingles, prefix in zip(shingle_sets, prefixes)
        ]
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "group": pa.array(group_ids, pa.int64()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )


def _neighbourhoods(
    profiles: DataFrame, similarity: SimilarityRules, tuning: JoinTuning
) -> DataFrame:
    """Return ``hood``, ``group`` rows such that any two groups whose members may match share a neighbourhood."""
    groups = materialize(
        profiles.select("group", "size", "prefix").distinct(), "groups"
    )
    postings = groups.select(
        "group", "size", posexplode("prefix").alias("position", "token")
    )
    shared_tokens = (
        postings.groupBy("token").count().filter("count > 1").select("token")
    )
    # Compatible sizes fall in the same or adjacent bands; pairs from adjacent bands are compared in the lower one.
    band = floor(log("size") / math.log(100.1 / similarity.min_percent))
    banded = salted_join(postings, shared_tokens, ["token"], "left_semi").withColumn(
        "own_band", band
    )
    banded = materialize(banded, "postings").withColumn(
        "band", explode(array("own_band", col("own_band") - 1))
    )
    buckets = (
        banded.groupBy("token", "band")
        .agg(
            count("*").alias("n"),
            F.min("group").alias("hood"),
            F.min("own_band").alias("lowest"),
        )
        .filter("n > 1 and lowest = band")
        .drop("lowest")
    )
    bucketed = materialize(
        salted_join(banded, buckets, ["token", "band"], "inner"), "buckets"
    )

    is_oversized = col("n") > tuning.crowded_bucket
    group_pairs = _candidate_group_pairs(bucketed.filter(~is_oversized), similarity)
    paired_groups = group_pairs.select(
        "hood", explode(array("group", "other_group")).alias("group")
    )
    return paired_groups.union(
        bucketed.filter(is_oversized).select("hood", "group")
    ).distinct()


def _candidate_group_pairs(
    postings: DataFrame, similarity: SimilarityRules
) -> DataFrame:
    """Self-join buckets of bounded size and return the group pairs that pass the size, position and prefix filters.

    The overlap is undercounted for a pair that also shares an oversized bucket, but that bucket's neighbourhood
    still covers the pair.
    """
    side_columns = ("group", "size", "position", "own_band")
    other_postings = postings.select(
        "token", "band", *[col(name).alias(f"other_{name}") for name in side_columns]
    )
    size = col("size")
    other_size = col("other_size")
    max_overlap = least(size - col("position"), other_size - col("other_position"))
    return (
        postings.join(other_postings, ["token", "band"])
        .filter("group < other_group and band = least(own_band, other_own_band)")
        .filter(similarity.sizes_fit(size, other_size))
        .groupBy("group", "size", "other_group", "other_size")
        .agg(
            F.min("hood").alias("hood"),
            count("*").alias("shared"),
            F.max(max_overlap).alias("at_most"),
        )
        .filter(similarity.links(size, other_size, col("at_most")))
        .filter(similarity.prefixes_fit(size, other_size, col("shared")))
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Build tiles ``low``, ``high`` that pair each block of ``stray`` members with every block in its neighbourhood."""
    members = materialize(members.select("hood", "node", "weight", "stray"), "marked")
    is_probe = col("stray")
    per_side = members.groupBy("hood", "stray").agg(_n_blocks().alias("n"))
    counts = per_side.groupBy("hood").agg(
        F.sum(when(is_probe, col("n"))).alias("n_stray"), F.sum("n").alias("n_all")
    )
    n_probe = col("n_stray")
    n_all = col("n_all")
    node_hash = xxhash64("node")
    block = when(is_probe, pmod(node_hash, n_probe)).otherwise(
        n_probe + pmod(node_hash, n_all - n_probe)
    )
    paired_blocks = sequence(lit(0), when(is_probe, n_all).otherwise(n_probe) - 1)
    return (
        salted_join(
            members,
            materialize(counts.filter(n_probe > 0), "blocks"),
            ["hood"],
            "inner",
        )
        .select(
            "hood",
            "node",
            "n_all",
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .filter("block != partner or n_all = 1")
        .select(
            "hood",
            "node",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
    )


def _tile_links(
    shingle_sets: list[np.ndarray], similarity: SimilarityRules, rarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right indexes of the matching shingle sets, and their Jaccard similarity."""
    groups: dict[tuple[int, bytes], int] = {}
    keys = (
        (len(shingles), similarity.prefix(shingles, rarity).tobytes())
        for shingles in shingle_sets
    )
    group_ids = [groups.setdefault(key, len(groups)) for key in keys]
    size = np.array([size for size, _ in groups])
    prefix_overlaps = overlap_counts(
        [np.frombuffer(prefix, np.int64) for _, prefix in groups]
    ).astype(np.int64)
    group_pairs = similarity.sizes_fit(size[:, None], size) & similarity.prefixes_fit(
        size[:, None], size, prefix_overlaps
    )

    candidates = np.triu(group_pairs[np.ix_(group_ids, group_ids)], 1)
    members = np.flatnonzero(candidates.any(axis=0) | candidates.any(axis=1))
    if not len(members):
        return members, members, np.zeros(0)
    left, right = np.nonzero(candidates[np.ix_(members, members)])
    overlaps = overlap_counts([shingle_sets[member] for member in members])
    size, intersection = overlaps.diagonal().astype(np.int64), overlaps[
        left, right
    ].astype(np.int64)
    is_match = similarity.links(size[left], size[right], intersection)
    left = left[is_match]
    right = right[is_match]
    intersection = intersection[is_match]
    return (
        members[left],
        members[right],
        intersection / (size[left] + size[right] - intersection),
    )
