"""Approximate document deduplication, so that a heavily duplicated text cannot bias model training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size, struct, xxhash64

from fairlease.llm.batches import apply_text_udf
from fairlease.llm.shingles import shingle_set
from fairlease.sources.scratch import materialize

_SHINGLE_WORDS = 5
_SIGNATURE_SIZE = 8


def one_per_family(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the named ``columns`` for roughly one document per cluster of exact and near duplicates.

    A document's signature consists of bucket keys built from pairs of its lowest shingle hashes. A near duplicate
    almost always shares a bucket with its cluster, while an unrelated text rarely does. A document is kept if it
    has the smallest text hash in all of its buckets. This is approximate, but costs only two small aggregations,
    whereas an exact result needs a similarity join.
    """
    signature = apply_text_udf(_compute_signature, pa.list_(pa.int64())).alias("marks")
    hashed = materialize(
        docs.select(
            xxhash64("text").alias("id"), signature, struct(*columns).alias("row")
        ),
        "marked",
    )
    buckets = hashed.select(
        explode("marks").alias("mark"),
        struct("id", size("marks").alias("n")).alias("claim"),
    )
    bucket_minima = (
        buckets.groupBy("mark").agg(F.min("claim").alias("first")).select("first.*")
    )
    representatives = bucket_minima.groupBy("id", "n").count().filter("count = n")
    return (
        hashed.groupBy("id")
        .agg(F.min("row").alias("row"))
        .join(representatives, "id", "left_semi")
        .select("row.*")
    )


def _compute_signature(text: bytes) -> np.ndarray:
    min_hashes = np.append(
        shingle_set(text, _SHINGLE_WORDS)[: _SIGNATURE_SIZE + 1].view(np.int64), [0, 0]
    )[: _SIGNATURE_SIZE + 1]
    signature = min_hashes[:-1] ^ min_hashes[1:]
    return signature[signature != 0] if signature.any() else signature
