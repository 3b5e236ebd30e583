"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower order, down to a uniform
distribution over the vocabulary plus one unknown word. The interpolation weight depends on the context's
frequency bucket. The weights are fitted by expectation-maximisation on a held-out split of the
training texts, whose own counts are excluded; the final model then uses the counts of all training texts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, when, xxhash64

from tripclock.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    build_key_columns,
)
from tripclock.llm.ngram_counts import BLOCK_BYTES, FAN_OUT, Block, count_ngrams
from tripclock.llm.scratch import scratch_tables
from tripclock.sources.folders import checkpoint

ORDER = 3

# Inclusive lower bounds of the context frequency buckets, from bucket 1. Bucket 0 (unseen) has weight 0.
BUCKET_EDGES = np.array([1, 2, 4, 8, 16, 64, 256, 1024, 4096, 65_536])

_RETAINED, _DELETED = 0, 1
_DELETE_ONE_IN = 4

# Held-out tokens are binned on a grid: each estimate in log2 steps of 0.5 below the token's largest.
# This bounds the histogram by grid size rather than corpus size. The last step represents zero.
_GRID_STEPS = 64
_MAX_ORDER = 5
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


def score_texts(
    docs: DataFrame,
    training: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where ``training`` is true, and add every text's log10 probability as ``score``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``,
    the log10 probability under a unigram model with add-0.5 smoothing. An empty text consists of just
    the end token. Duplicate rows each count in training. Without training texts, every score is 0.
    ``block_bytes`` and ``fan_out`` do not affect results.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 1 and {_MAX_ORDER}")
    is_held_out = pmod(xxhash64(*build_key_columns()), lit(_DELETE_ONE_IN)) == 0
    split = (
        when(training & is_held_out, _DELETED).when(training, _RETAINED).otherwise(-1)
    )
    with scratch_tables(docs.sparkSession) as materialize:
        corpus = count_ngrams(docs, split, order, materialize, block_bytes, fan_out)
        histogram = (
            corpus.map_blocks(
                partial(_count_grid_cells, corpus.tokens[_RETAINED], corpus.types),
                "cell long, tokens long",
            )
            .groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .toArrow()
            .sort_by("cell")
        )
        weights = fit_weights(
            *_decode_grid_cells(histogram["cell"].to_numpy(), order),
            histogram["tokens"].to_numpy(),
        )
        schema = f"{KEY_SCHEMA}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        scores = corpus.map_blocks(
            partial(_score_block, sum(corpus.tokens), corpus.types, weights), schema
        )
        return join_results(docs, checkpoint(scores.dropDuplicates(KEY_COLUMNS)))


def fit_weights(
    estimates: np.ndarray, buckets: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Fit an interpolation weight per order and bucket to maximise the held-out likelihood.

    Each column has a token count in ``tokens``, ``estimates`` from uniform to highest order, and a bucket
    per order. A pseudocount of 0.5 on each side keeps the fitted weights from reaching 0 or 1.
    """
    num_buckets = len(BUCKET_EDGES) + 1
    is_seen = np.arange(num_buckets) > 0
    weights = np.tile(0.5 * is_seen, (len(buckets), 1))
    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        terms = _interpolation_terms(estimates, buckets, weights)
        probability = terms.sum(axis=0)
        prev_log_likelihood = log_likelihood
        log_likelihood = (tokens * np.log(probability)).sum()
        if log_likelihood - prev_log_likelihood <= _TOLERANCE * tokens.sum():
            break
        expected_counts = terms * (tokens / probability)
        cumulative_counts = expected_counts.cumsum(axis=0)
        for n, bucket in enumerate(buckets, 1):
            numerator = np.bincount(bucket, expected_counts[n], num_buckets)
            denominator = np.bincount(bucket, cumulative_counts[n], num_buckets)
            weights[n - 1] = is_seen * (numerator + 0.5) / (denominator + 1)
    return weights


def _interpolation_terms(
    estimates: np.ndarray, buckets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each estimate's weighted contribution to the interpolated probability."""
    terms, remaining_weight = estimates.copy(), 1.0
    for n in range(len(buckets), 0, -1):
        weight = weights[n - 1][buckets[n - 1]]
        terms[n] *= remaining_weight * weight
        remaining_weight = remaining_weight * (1 - weight)
    terms[0] *= remaining_weight
    return terms


def _compute_ml_estimates(
    block: Block, counts: list[np.ndarray], total: int, types: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's maximum-likelihood estimates and context buckets.

    The context is the n-gram ending at the previous token. For a text's first token it is the start of
    the text, which has the same count as the end token (always the last token in a block).
    """
    estimates = np.full((len(counts) + 1, len(block.tokens)), 1 / (types + 1))
    buckets = np.empty((len(counts), len(block.tokens)), np.int8)
    context_count = total
    for n, count in enumerate(counts, 1):
        estimates[n] = count / np.maximum(context_count, 1)
        buckets[n - 1] = np.searchsorted(BUCKET_EDGES, context_count, side="right")
        context_count = block.shifted(count, counts[0][-1])
    return estimates, buckets


def _grid_shape(order: int) -> list[int]:
    return [_GRID_STEPS] * (order + 1) + [len(BUCKET_EDGES) + 1] * order


def _count_grid_cells(
    retained_tokens: int, types: int, block: Block, counts: list[np.ndarray]
) -> pa.Table:
    retained_counts = [count[:, _RETAINED].astype(np.int64) for count in counts]
    is_held_out = block.token_parts() == _DELETED
    estimates, buckets = (
        values[:, is_held_out]
        for values in _compute_ml_estimates(
            block, retained_counts, retained_tokens, types
        )
    )
    relative_estimates = np.maximum(
        estimates / estimates.max(axis=0), 2 ** ((1 - _GRID_STEPS) / 2)
    )
    steps = np.rint(-2 * np.log2(relative_estimates)).astype(np.int64)
    cells, tokens = np.unique(
        np.ravel_multi_index([*steps, *buckets], _grid_shape(len(counts))),
        return_counts=True,
    )
    return pa.table({"cell": cells, "tokens": tokens})


def _decode_grid_cells(cells: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    steps, buckets = np.split(
        np.array(np.unravel_index(cells, _grid_shape(order))), [order + 1]
    )
    return np.where(steps < _GRID_STEPS - 1, 2 ** (-steps / 2), 0.0), buckets


def _score_block(
    total: int, types: int, weights: np.ndarray, block: Block, counts: list[np.ndarray]
) -> pa.Table:
    counts = [
        count[:, _RETAINED].astype(np.int64) + count[:, _DELETED].astype(np.int64)
        for count in counts
    ]
    token_metrics = {
        "n_known": np.sign(counts[0]),
        "base_score": np.log10((counts[0] + 0.5) / (total + 0.5 * (types + 1))),
        "score": np.log10(
            _interpolation_terms(
                *_compute_ml_estimates(block, counts, total, types), weights
            ).sum(axis=0)
        ),
    }
    return pa.table(
        {
            "key_id": block.key_id,
            "key_hash": block.key_hash,
            "n_tokens": np.diff(block.offsets),
            "train_tokens": np.full(len(block.parts), total),
            **{
                name: np.add.reduceat(values, block.offsets[:-1])
                for name, values in token_metrics.items()
            },
        }
    )
