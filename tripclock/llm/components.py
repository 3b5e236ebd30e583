"""Distributed connected components over a DataFrame of edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tripclock.llm.arrays import Batches
from tripclock.llm.scratch import Materializer

EDGE_SCHEMA = "node long, parent long"
MAX_EDGES_IN_MEMORY = 1_000_000


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union components along the ``src``-``dst`` edges and return each node's new root (smallest connected node)."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_component_roots(
    edges: DataFrame,
    materialize: Materializer,
    max_edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Return each ``node`` with its component's root (smallest node) as ``parent``. Roots have no row.

    Two steps alternate until convergence: each task contracts its edges into star graphs, then each node
    is repointed to its parent's smallest parent. Edges are partitioned by their larger endpoint, so the centre
    of a large star causes no partition skew. It is only a hot join key, which adaptive query execution splits.
    """

    def contract_partition(batches: Batches) -> Batches:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= max_edges_in_memory:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer, num_edges = [], 0
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    edges = materialize(edges).mapInArrow(contract_partition, EDGE_SCHEMA)
    while True:
        partitioned_edges = (
            edges.repartition("node").distinct().sortWithinPartitions("node")
        )
        star_edges = materialize(
            partitioned_edges.mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        parent_bounds = materialize(
            star_edges.groupBy("node").agg(
                F.min("parent").alias("least"), F.max("parent").alias("most")
            )
        )
        grandparents = parent_bounds.select(
            col("node").alias("parent"), col("least").alias("onward")
        )
        joined_edges = materialize(star_edges.join(grandparents, "parent", "left"))
        if (
            parent_bounds.filter("least < most").isEmpty()
            and joined_edges.filter("onward IS NOT NULL").isEmpty()
        ):
            return parent_bounds.select("node", col("least").alias("parent"))
        edges = joined_edges.select(
            "node", coalesce("onward", "parent").alias("parent")
        )


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.r_[edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    roots = union_components(np.arange(len(nodes)), *np.split(endpoints, 2))
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "parent": nodes[roots[leaves]]})
