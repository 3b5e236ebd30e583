"""Deduplicate passages with seed-and-extend matching, keeping the first occurrence of each.

Documents are joined on their winnowed word n-grams. Each match is extended word by word in both
directions, and those that reach the length threshold are merged into maximal repeats.
Winnowing guarantees that every repeat of that length contains an anchor, so none is missed.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripclock.llm.arrays import (
    Batches,
    Words,
    split_batches_by_size,
    chain_hashes,
    hash_strings,
    take_keys,
)
from tripclock.llm.corpus import KEY_SCHEMA, select_keyed_bytes
from tripclock.llm.naming import assign_sorted_ranks
from tripclock.llm.repeats import (
    ANCHORS_PER_PARTITION,
    SeedExtender,
    remove_spans,
    winnow,
)
from tripclock.llm.scratch import scratch_tables

MIN_WORDS = 20
SEED_WORDS = 6


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    part_size: int = ANCHORS_PER_PARTITION,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Repeats are detected in the original input,
    not in the remaining text. Adds ``n_words``, ``n_removed``, ``removed`` (the merged spans, as zero-based,
    end-exclusive word offsets) and ``kept_text`` (the remaining words, joined with a single space). Texts
    shorter than ``min_words`` keep all their words. ``seed_words`` and ``part_size`` do not affect results.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words")
    reach = min_words - seed_words + 1
    extender = SeedExtender(
        in_words=True,
        width=min_words,
        reach=reach,
        spare_first=True,
        part_size=part_size,
    )
    with scratch_tables(docs.sparkSession) as materialize:
        schema = f"{KEY_SCHEMA}, position int, gram long"
        anchors = select_keyed_bytes(docs).mapInArrow(
            partial(_find_anchors, seed_words, reach), schema
        )
        matched_anchors = assign_sorted_ranks(
            anchors, ["gram"], materialize, drop_unique=True
        ).withColumnRenamed("name", "seed")
        seeds = matched_anchors.groupBy("seed").count()
        spans = extender.repeats(
            docs, matched_anchors.withColumn("settled", lit(False)), seeds, materialize
        )
        return remove_spans(docs, spans, in_words=True)


def _find_anchors(seed_words: int, reach: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        words = Words.of(batch["text"])
        word_ids, vocabulary = words.encode()
        word_hashes = hash_strings(vocabulary)[word_ids]
        num_ngrams = max(len(word_hashes) - seed_words + 1, 0)
        ngram_hashes = reduce(
            chain_hashes, (word_hashes[i : i + num_ngrams] for i in range(seed_words))
        )
        anchor_offsets = winnow(ngram_hashes, words.offsets, seed_words, reach)
        rows = np.searchsorted(words.offsets, anchor_offsets, side="right") - 1
        position = (anchor_offsets - words.offsets[rows]).astype(np.int32)
        yield pa.record_batch(
            {
                **take_keys(batch, rows),
                "position": position,
                "gram": ngram_hashes[anchor_offsets].view(np.int64),
            }
        )
