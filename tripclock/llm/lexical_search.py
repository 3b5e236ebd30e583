"""Rank all documents for a batch of queries using BM25 with integer arithmetic.

A term's contribution to a document's score is independent of the query, so scores are additive and
queries can share partial sums; see :mod:`~tripclock.llm.query_sharing`. Queries are processed in blocks
of bounded size. For each block, one scan materializes per-document term frequencies, which provide the corpus
statistics and are then scored within each partition. There are no posting lists, so a term that appears in
every document does not become a hot key, and only each task's top-k documents are shuffled.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tripclock.frames import distinct_values, require_columns
from tripclock.llm.arrays import (
    Batches,
    Words,
    split_batches_by_size,
    offsets_to_parent_indices,
)
from tripclock.llm.corpus import key_to_doc_id, select_keyed_bytes, text_or_empty
from tripclock.llm.query_sharing import SharingGraph
from tripclock.llm.scratch import scratch_tables
from tripclock.operators.running import with_running_totals
from tripclock.sources.folders import checkpoint

TOP_K = 10

# Maximum terms per query block, excluding those of its first query. Every task holds the block in memory.
BLOCK_TERMS = 50_000

_TERM_BYTES = bytes(code >= 128 or chr(code).isalnum() for code in range(256))
_MAX_CELLS_IN_MEMORY = 1 << 23
_MERGE_WAYS = 64


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent. Integer arithmetic makes sums order-independent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        return np.floor(1000 * np.log((2 * num_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def relative_length(self, num_docs: int, total_length: int) -> Column:
        """Return ``length`` as a percentage of the mean, damped by ``b``. Uses decimals to avoid overflow."""
        scaled_length = f"CAST(length AS decimal(12)) * {self.b_percent * num_docs}BD"
        return expr(
            f"{100 - self.b_percent} + {scaled_length} DIV {max(total_length, 1)}"
        )

    def saturation(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the term frequency saturation factor, in millionths."""
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * relative_lengths)
        )


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP_K,
    bm25: BM25Params = BM25Params(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the ``top`` documents for each query ``item_id``, with 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased. The terms in a query's
    ``text`` are deduplicated. Rows with the same ``item_id``, including null, are merged into one query.
    Only positive scores are ranked, with ties broken by ascending ID, nulls last. Every row of ``docs``
    counts as a document, including duplicates. Texts without terms are excluded from both the statistics
    and the output. Other columns are ignored, and ``block_terms`` does not affect results.
    """
    require_columns(queries, ("item_id", "text"), "reading queries")
    if top < 1 or block_terms < 1:
        raise ValueError("top and block_terms must be positive")
    texts = select_keyed_bytes(docs).select("key_id", "text")
    query_terms = _extract_query_terms(queries)
    sized_queries = query_terms.withColumns(
        {"size": size("terms"), "order": xxhash64("item_id")}
    )
    block = expr(f"(size_through - 1) DIV {block_terms}")
    query_terms = with_running_totals(sized_queries, [], "order", sums=["size"]).select(
        "item_id", "terms", block.alias("block")
    )

    schema = (
        StructType([query_terms.schema.toNullable()["item_id"]])
        .add("key_id", "long")
        .add("score", "long")
    )
    block_results = [docs.sparkSession.createDataFrame([], schema)]
    for block_id in distinct_values(query_terms, "block"):
        block_queries = (
            query_terms.filter(col("block") == block_id).toArrow().sort_by("item_id")
        )
        block_results.append(_search_block(texts, block_queries, top, bm25, schema))

    # The number of candidates per query grows with the task count, so merge them in two stages.
    candidates = reduce(DataFrame.union, block_results).withColumn(
        "way", spark_partition_id() % _MERGE_WAYS
    )
    top_docs = _top_k_per_group(
        _top_k_per_group(candidates, ["item_id", "way"], top), ["item_id"], top
    )
    return top_docs.select(
        "item_id", "rank", key_to_doc_id(col("key_id")).alias("doc_id"), "score"
    )


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    """Return the distinct ``terms`` for each ``item_id``, omitting queries with no terms."""

    @arrow_udf("array<binary>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, _TERM_BYTES).lowered()
        return pa.ListArray.from_arrays(
            words.offsets.astype(np.int32), words.spellings().cast(pa.binary())
        )

    terms = queries.select(
        "item_id", explode(tokenize(text_or_empty().cast("binary"))).alias("term")
    ).distinct()
    return terms.groupBy("item_id").agg(sort_array(collect_list("term")).alias("terms"))


def _search_block(
    texts: DataFrame, queries: pa.Table, top: int, bm25: BM25Params, schema: StructType
) -> DataFrame:
    """Return each task's top-k documents for a block of queries."""
    terms = queries["terms"].combine_chunks()
    encoded = terms.flatten().dictionary_encode()
    vocab_size = len(encoded.dictionary)
    graph = SharingGraph.mine(
        pa.ListArray.from_arrays(terms.offsets, encoded.indices).to_pylist(), vocab_size
    )

    with scratch_tables(texts.sparkSession) as materialize:
        term_counts = "key_id long, length long, terms array<int>, counts array<int>"
        term_counts = materialize(
            texts.mapInArrow(partial(_count_terms, encoded.dictionary), term_counts)
        )
        num_docs, total_length = term_counts.agg(
            count("*"), zeroifnull(F.sum("length"))
        ).first()
        doc_freqs = (
            term_counts.select(explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        idf = bm25.weights(
            np.bincount(doc_freqs["term"], doc_freqs["count"], vocab_size), num_docs
        )

        length_normalized = term_counts.withColumn(
            "length", bm25.relative_length(num_docs, total_length)
        )
        ranker = _BM25Ranker(queries["item_id"].combine_chunks(), graph, idf, bm25, top)
        return checkpoint(length_normalized.mapInArrow(ranker.best_of_task, schema))


def _count_terms(vocabulary: pa.Array, batches: Batches) -> Batches:
    """Yield each text's length in terms and its vocabulary term frequencies, skipping texts with no terms."""
    vocabulary = vocabulary.cast(pa.large_binary())
    for batch in split_batches_by_size(batches):
        words = Words.of(batch["text"], _TERM_BYTES).lowered()
        term_ids = pc.index_in(words.spellings(), vocabulary).fill_null(-1).to_numpy()
        doc_term_keys, counts = np.unique(
            (offsets_to_parent_indices(words.offsets) << 32 | term_ids)[term_ids >= 0],
            return_counts=True,
        )
        offsets = np.searchsorted(
            doc_term_keys >> 32, np.arange(batch.num_rows + 1)
        ).astype(np.int32)
        terms, counts = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (doc_term_keys, counts)
        )
        lengths = np.diff(words.offsets)
        columns = {
            "key_id": batch["key_id"],
            "length": lengths,
            "terms": terms,
            "counts": counts,
        }
        yield pa.record_batch(columns).filter(lengths > 0)


@dataclass(frozen=True, eq=False)
class _BM25Ranker:
    item_ids: pa.Array
    graph: SharingGraph
    weights: np.ndarray
    weighting: BM25Params
    top: int

    def best_of_task(self, batches: Batches) -> Batches:
        """Maintain a running top-k per query, merging in only documents that outrank the current k-th result."""
        top_scores, top_ids = np.zeros((2, self.graph.queries, self.top), np.int64)
        chunk_size = max(_MAX_CELLS_IN_MEMORY // self.graph.edges, 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, batch.num_rows, chunk_size)
        ):
            scores = self._scores(chunk)
            ids = chunk["key_id"].to_numpy()
            threshold = top_scores[:, -1:]
            is_candidate = (scores > threshold) | (scores == threshold) & (
                threshold > 0
            ) & (ids < top_ids[:, -1:])
            for query in np.flatnonzero(is_candidate.any(axis=1)):
                candidate_scores = np.r_[
                    top_scores[query], scores[query, is_candidate[query]]
                ]
                candidate_ids = np.r_[top_ids[query], ids[is_candidate[query]]]
                top_indices = np.lexsort((candidate_ids, -candidate_scores))[: self.top]
                top_scores[query], top_ids[query] = (
                    candidate_scores[top_indices],
                    candidate_ids[top_indices],
                )
        hits = np.nonzero(top_scores)
        columns = {
            "item_id": self.item_ids.take(hits[0]),
            "key_id": top_ids[hits],
            "score": top_scores[hits],
        }
        yield pa.record_batch(columns)

    def _scores(self, batch: pa.RecordBatch) -> np.ndarray:
        doc_indices = np.repeat(
            np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy()
        )
        term_ids, term_freqs = (
            batch[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        term_scores = self.weights[term_ids] * self.weighting.saturation(
            term_freqs, batch["length"].to_numpy()[doc_indices]
        )
        return self.graph.evaluate(doc_indices, term_ids, term_scores, batch.num_rows)


def _top_k_per_group(
    candidates: DataFrame, group_cols: list[str], top: int
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(desc("score"), "key_id")
    return candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= top
    )
