"""Evaluate many sum-of-terms queries at once, computing each common subexpression only once."""

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa


@dataclass(frozen=True, eq=False)
class SharingGraph:
    """A DAG of accumulators: the shared subexpressions in topological order, followed by the queries.

    Attributes:
        consumers: for each term, the accumulators that consume it directly.
        parts: for each accumulator, the earlier accumulators that are added to it.
        queries: the number of trailing accumulators that are queries.
    """

    consumers: pa.ListArray
    parts: tuple[tuple[int, ...], ...]
    queries: int

    @classmethod
    def mine(cls, queries: Sequence[Collection[int]], num_terms: int) -> "SharingGraph":
        """Build the graph by factoring out common subexpressions. Term ids must be less than ``num_terms``."""
        nodes = _factor_shared_terms(queries, num_terms)
        consumers = [[] for _ in range(num_terms)]
        for node_index, inputs in enumerate(nodes):
            for term in inputs:
                if term < num_terms:
                    consumers[term].append(node_index)
        dependencies = tuple(
            tuple(sorted(node - num_terms for node in inputs if node >= num_terms))
            for inputs in nodes
        )
        return cls(
            pa.array(consumers, pa.list_(pa.int64())), dependencies, len(queries)
        )

    @property
    def edges(self) -> int:
        """The edge count, which is the number of additions for a document that contains every term."""
        return len(self.consumers.values) + sum(map(len, self.parts))

    def evaluate(
        self,
        doc_indices: np.ndarray,
        term_ids: np.ndarray,
        values: np.ndarray,
        num_docs: int,
    ) -> np.ndarray:
        """Return a queries-by-documents matrix of sums, given sparse (document, term, value) entries."""
        term_consumers = self.consumers.take(term_ids)
        fan_out = term_consumers.value_lengths().to_numpy()
        flat_indices = term_consumers.flatten().to_numpy() * num_docs + np.repeat(
            doc_indices, fan_out
        )
        sums = np.zeros((len(self.parts), num_docs), np.int64)
        np.add.at(sums.ravel(), flat_indices, np.repeat(values, fan_out))
        for accumulator, dependencies in zip(sums, self.parts):
            for dependency in dependencies:
                accumulator += sums[dependency]
        return sums[len(sums) - self.queries :]


def _factor_shared_terms(
    queries: Sequence[Collection[int]], num_terms: int
) -> list[set[int]]:
    """Return the inputs of each shared subexpression, then of each query. Subexpression ids start at ``num_terms``.

    Greedily pairs the most frequent input with the one it co-occurs with most. The intersection of the
    queries that contain both, a closed frequent itemset, is replaced by a new node that can itself be shared.
    """
    inputs = [set(query) for query in queries]
    queries_by_node = defaultdict(set)
    subexpressions = []
    for query_id, query in enumerate(inputs):
        for term in query:
            queries_by_node[term].add(query_id)
    heap = [
        (-len(query_ids), node)
        for node, query_ids in queries_by_node.items()
        if len(query_ids) > 1
    ]
    heapify(heap)
    while heap:
        priority, seed = heappop(heap)
        if -priority == len(queries_by_node[seed]):
            cooccurrences = Counter(
                chain.from_iterable(
                    inputs[query_id] for query_id in queries_by_node[seed]
                )
            )
            cooccurrences[seed] = 0
            support, paired_node = max(zip(cooccurrences.values(), cooccurrences))
            if support < 2:
                continue
            node, matching_queries = (
                num_terms + len(subexpressions),
                queries_by_node[seed] & queries_by_node[paired_node],
            )
            subexpressions.append(
                set.intersection(*(inputs[query_id] for query_id in matching_queries))
            )
            for member in subexpressions[-1]:
                queries_by_node[member] -= matching_queries
            for query_id in matching_queries:
                inputs[query_id] -= subexpressions[-1]
                inputs[query_id].add(node)
            queries_by_node[node] = matching_queries
            heappush(heap, (-len(matching_queries), node))
        if len(queries_by_node[seed]) > 1:
            heappush(heap, (-len(queries_by_node[seed]), seed))
    return subexpressions + inputs
