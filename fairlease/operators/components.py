"""Connected components of a graph given as a table of edges.

The graph is shrunk by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020): every node merges into the neighbour with the lowest hash. Each pass
removes a constant fraction of the nodes regardless of path length, and the cost of a high-degree
node is linear in its edge count.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fairlease.functions.kernels import component_roots
from fairlease.operators.joins import lookup
from fairlease.sources.scratch import materialize

# At or below this edge count, contraction stops and a single task processes the remaining graph.
FINISH_EDGES_SETTING = "spark.fairlease.finishEdges"
FINISH_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the lowest node id connected to it.

    ``edges`` has bigint endpoints ``a`` and ``b``. Nodes that only have self-loops are excluded.
    """
    max_local_edges = int(
        edges.sparkSession.conf.get(FINISH_EDGES_SETTING, str(FINISH_EDGES))
    )
    edges = _distinct_edges(edges)
    contractions = []
    while edges.count() > max_local_edges:
        representatives = _choose_representatives(edges, seed=len(contractions))
        edges = _distinct_edges(
            _relabel_endpoint(
                _distinct_edges(
                    _relabel_endpoint(edges, representatives, "a"), ordered=False
                ),
                representatives,
                "b",
            )
        )
        contractions.append(representatives)

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        ),
        "components",
    )
    if not contractions:
        return labels
    for representatives in reversed(contractions):
        labelled = lookup(
            representatives, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = materialize(
            labelled.selectExpr("node", "coalesce(component, leader) as component"),
            "components",
        )
    min_nodes = materialize(
        labels.groupBy("component").agg(expr("min(node) as lowest")), "lowest"
    )
    return materialize(
        lookup(labels, min_nodes, ["component"]).selectExpr(
            "node", "lowest as component"
        ),
        "components",
    )


def _distinct_edges(edges: DataFrame, ordered: bool = True) -> DataFrame:
    if ordered:
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) as a", "greatest(a, b) as b"
        )
    return materialize(edges.select("a", "b").distinct(), "edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    min_hash_endpoint = f"least(struct(xxhash64({seed}, a) as draw, a as id), struct(xxhash64({seed}, b) as draw, b as id))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) as node", f"{min_hash_endpoint}.id as offer"
    )
    representatives = candidates.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64({seed}, offer)) as leader")
    )
    return materialize(representatives, "leaders")


def _relabel_endpoint(
    edges: DataFrame, representatives: DataFrame, endpoint: str
) -> DataFrame:
    joined = lookup(
        edges, representatives.withColumnRenamed("node", endpoint), [endpoint], "inner"
    )
    return joined.withColumn(endpoint, col("leader")).drop("leader")


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, roots = component_roots(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch({"node": nodes, "component": roots})
