"""Build Merkle trees using time-forward processing (Chiang et al., 1995).

A node's *label* is its level and its index within that level, so children sort before their parents. Nodes
are visited in label order with no random access: each node pushes its digest onto a priority queue keyed
by its parent's label, and pops its own children from the head of the queue. A second sweep, in reverse
order, sends each child the part of its inclusion proof from the levels above it.

The priority queue is external. Most of it is a materialized table that Spark sorts by label and partitions
into *blocks*, which are subtrees a few levels deep. A task keeps messages within a block in a heap and
writes messages for later labels back to the table for the next iteration (*wave*). A task holds at most
one block in memory, regardless of tree size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    desc,
    desc_nulls_first,
    expr,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripclock.llm.arrays import Batches
from tripclock.llm.scratch import Materializer

# One entry per level from leaf to root: the concatenated digests of the left and of the right siblings.
PROOF_TYPE = "array<struct<before: string, after: string>>"

_NODE_SCHEMA = "tree binary, block long, level int, place long, width long, children array<string>, digest string"
_PARENT_SCHEMA = f"tree binary, parent long, children array<string>, suffix {PROOF_TYPE}, root string"
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class MerkleForestSweeper:
    """Run forward and backward sweeps over a forest where every ``fan_out`` consecutive nodes share a parent.

    Leaf rows have a ``tree`` ID, a zero-based index (``place``), the tree's leaf count (``width``) and a
    ``digest``. A parent's digest is the SHA-256 of its children's concatenated digests, even if it has only
    one child. In a single-leaf tree, the leaf is the root.
    """

    fan_out: int
    block_levels: int

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs a fan-out of at least 2, and a block at least one level"
            )

    def forward(self, leaves: DataFrame, materialize: Materializer) -> list[DataFrame]:
        """Compute the internal nodes with their children's digests, returning one DataFrame per wave."""
        waves, queue = [], leaves
        while not waves or not queue.isEmpty():
            block_expr = f"place DIV {self.fan_out**self.block_levels} AS block"
            messages = queue.selectExpr("tree", block_expr, "place", "width", "digest")
            waves.append(
                materialize(
                    _sweep_blocks(messages, ["place"], self._climb, _NODE_SCHEMA)
                )
            )
            queue = waves[-1].where(f"level = {self.block_levels} AND width > 1")
        return waves

    @staticmethod
    def roots(waves: Sequence[DataFrame]) -> DataFrame:
        """Return each ``tree`` with its root ``digest`` and the ``wave`` that computed it."""
        root_dfs = [
            nodes.where("width = 1").withColumn("wave", lit(wave))
            for wave, nodes in enumerate(waves)
        ]
        return reduce(DataFrame.union, root_dfs).select("tree", "digest", "wave")

    def backward(self, waves: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
        """Return the leaves' parents with their proof suffixes, each ending with its tree's ``proof`` from ``roots``."""
        queue = roots.select(
            "tree", lit(0).alias("block"), "proof", col("digest").alias("root"), "wave"
        )
        for wave, nodes in reversed(list(enumerate(waves))):
            wave_input = (
                queue.where(col("wave") == wave)
                .drop("wave")
                .unionByName(nodes, allowMissingColumns=True)
            )
            parents = _sweep_blocks(
                wave_input,
                [desc_nulls_first("level"), desc("place")],
                self._descend,
                _PARENT_SCHEMA,
            )
            child_index = col("slot")
            child_messages = parents.select(
                "*", posexplode("children").alias("slot", "child")
            ).select(
                "tree",
                col("parent") * self.fan_out + child_index,
                _build_child_proof(child_index),
                "root",
                lit(wave - 1),
            )
            queue = queue.where(col("wave") < wave).union(child_messages)
        return parents

    def deliver(self, parents: DataFrame, leaves: DataFrame) -> DataFrame:
        """Add each leaf's ``proof`` and its tree's ``root``. Proof suffixes are shuffled once per parent, not per leaf."""
        keyed_leaves = leaves.withColumn("parent", expr(f"place DIV {self.fan_out}"))
        proof = _build_child_proof((col("place") % self.fan_out).cast("int")).alias(
            "proof"
        )
        return keyed_leaves.join(parents.hint("merge"), ["tree", "parent"]).select(
            *leaves.columns, proof, "root"
        )

    def _climb(self, messages: list[dict]) -> Iterator[dict]:
        """Hash a block's nodes in label order. The input messages are sorted, so they already form a heap."""
        tree, block, base_width = itemgetter("tree", "block", "width")(messages[0])
        queue = [
            (1, *divmod(message["place"], self.fan_out), message["digest"])
            for message in messages
        ]
        while queue:
            (level, node_index), children = queue[0][:2], []
            while queue and queue[0][:2] == (level, node_index):
                children.append(heappop(queue)[-1])
            digest = sha256("".join(children).encode()).hexdigest()
            width = -(-base_width // self.fan_out**level)
            if base_width == 1:
                digest = children.pop()
            elif width > 1 and level < self.block_levels:
                heappush(queue, (level + 1, *divmod(node_index, self.fan_out), digest))
            yield dict(
                tree=tree,
                block=block,
                level=level,
                place=node_index,
                width=width,
                children=children,
                digest=digest,
            )

    def _descend(self, rows: list[dict]) -> Iterator[dict]:
        """Propagate proofs down a block in reverse label order. The first row is the message for the block's root."""
        message, *nodes = rows
        queue = [(-nodes[0]["level"], -nodes[0]["place"], message["proof"])]
        for level, node_index, children in map(
            itemgetter("level", "place", "children"), nodes
        ):
            suffix = heappop(queue)[-1]
            if level == 1:
                yield dict(
                    tree=message["tree"],
                    parent=node_index,
                    children=children,
                    suffix=suffix,
                    root=message["root"],
                )
                continue
            for child_index in range(len(children)):
                siblings = {
                    "before": "".join(children[:child_index]),
                    "after": "".join(children[child_index + 1 :]),
                }
                heappush(
                    queue,
                    (
                        1 - level,
                        -(node_index * self.fan_out + child_index),
                        [siblings, *suffix],
                    ),
                )


def _build_child_proof(child_index: Column) -> Column:
    """Build a child's proof from its parent row. A single-leaf tree has a placeholder parent with no children."""
    siblings = struct(
        array_join(F.slice("children", 1, child_index), "").alias("before"),
        array_join(F.slice("children", child_index + 2, size("children")), "").alias(
            "after"
        ),
    )
    return when(size("children") > 0, concat(array(siblings), "suffix")).otherwise(
        col("suffix")
    )


def _sweep_blocks(
    df: DataFrame,
    sort_columns: Sequence[str | Column],
    visit: Callable[[list[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``visit`` to the rows of each block, ordered by ``sort_columns``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def visit_blocks(batches: Batches) -> Batches:
        blocks = groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("tree", "block"),
        )
        results = chain.from_iterable(visit(list(block)) for _, block in blocks)
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sorted_df = df.repartition("tree", "block").sortWithinPartitions(
        "tree", "block", *sort_columns
    )
    return sorted_df.mapInArrow(visit_blocks, schema)
