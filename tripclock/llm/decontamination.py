"""Find and remove benchmark text in a corpus, using only built-in DataFrame functions.

Texts are lower-cased (A-Z only) and tokenized into words: runs of lower-case letters, digits and
non-ASCII characters. A *window* is a 13-word n-gram of a benchmark item, or the whole item if it is
shorter. Window hashes are broadcast and probed at every position of every document, and each
match is verified word by word. Only verified matches (*hits*) are shuffled.
"""

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from tripclock.frames import require_columns
from tripclock.llm.corpus import (
    KEY_COLUMNS,
    join_results,
    build_key_columns,
    temp_column_name,
    text_or_empty,
    exclude_by_keys,
)
from tripclock.sources.folders import checkpoint

WINDOW_WORDS = 13
WORDS_PER_HIT = 20
MAX_BROADCAST_BYTES = 128 << 20

# Minimum prefix length, in words, that is selective enough to be the join key for a longer window.
_SELECTIVE_WORDS = 4

# Word separator characters. A-Z is excluded because the text may not be lower-cased yet.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_WORD_WITH_SEPARATORS = f"\\G[{_SEPARATORS}]*+[^{_SEPARATORS}]++[{_SEPARATORS}]*+"


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``hit_words`` holds the zero-based positions of the words covered by any matching window.
    ``item_ids`` lists the source items of those windows, sorted as strings. A document is contaminated
    if at least one in ``words_per_hit`` of its words is matched. Texts and items with no words never
    match. Duplicate items count once. Items with a null id still match but are omitted from ``item_ids``.
    """
    hits = find_hits(docs, benchmark, window_words, max_broadcast_bytes).drop("n_words")
    docs_with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    )
    return join_results(
        docs_with_counts, hits, {"hit_words": array(), "item_ids": array()}
    ).withColumns(
        {
            "n_hit": size("hit_words").cast("long"),
            "contaminated": _is_contaminated(words_per_hit),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that :func:`measure_contamination` flags as contaminated. Other rows are unchanged."""
    return exclude_by_keys(
        docs,
        find_hits(docs, benchmark, window_words).filter(
            _is_contaminated(words_per_hit)
        ),
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``. Texts with no hits are unchanged."""
    hits_col = temp_column_name()
    words_col = temp_column_name()
    hits = find_hits(docs, benchmark, window_words).select(
        *KEY_COLUMNS, col("hit_words").alias(hits_col)
    )
    has_hits = col(hits_col).isNotNull()
    clean_positions = array_except(sequence(lit(0), size(words_col) - 1), hits_col)
    clean_text = array_join(
        transform(clean_positions, lambda position: get(words_col, position)), ""
    )
    return (
        join_results(docs, hits)
        .withColumn(
            words_col,
            when(has_hits, regexp_extract_all("text", lit(_WORD_WITH_SEPARATORS), 0)),
        )
        .withColumn("text", when(has_hits, clean_text).otherwise(col("text")))
        .drop(hits_col, words_col)
    )


def find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the key, ``n_words``, ``hit_words`` and ``item_ids`` of each document with a hit.

    Falls back to a sort-merge join if the windows exceed ``max_broadcast_bytes``.
    """
    require_columns(docs, ("doc_id", "text"), "decontamination")
    require_columns(benchmark, ("item_id", "text"), "decontamination")
    if window_words < 1:
        raise ValueError("window_words must be positive")
    windows = checkpoint(_build_benchmark_windows(benchmark, window_words))
    strings = concat("window", "item_ids")
    row_bytes = 64 + 16 * size(strings) + octet_length(array_join(strings, ""))
    window_lengths, estimated_bytes = windows.agg(
        collect_set(size("window")), F.sum(row_bytes)
    ).first()

    probe_lengths = choose_probe_lengths(window_lengths, window_words)
    window = col("window")
    position = col("position")
    words = col("words")
    prefix_hashes = [
        when(size(window) >= length, _hash_ngram(window, lit(0), length))
        for length in probe_lengths
    ]
    windows = windows.withColumn("probe", coalesce(*reversed(prefix_hashes)))
    windows = (
        broadcast(windows)
        if (estimated_bytes or 0) <= max_broadcast_bytes
        else windows.hint("merge")
    )

    probe_hashes = [_hash_ngram(words, position, length) for length in probe_lengths]
    doc_ngrams = (
        docs.select(*build_key_columns(), _tokenize().alias("words"))
        .select(*KEY_COLUMNS, words, posexplode_outer(words).alias("position", "word"))
        .withColumn(
            "probe",
            (
                explode_outer(array(*probe_hashes))
                if len(probe_hashes) > 1
                else probe_hashes[0]
            ),
        )
        .select(
            *KEY_COLUMNS,
            position,
            "probe",
            size(words).cast("long").alias("n_words"),
            F.slice(words, position + 1, window_words).alias("ahead"),
        )
    )
    hit_positions = sequence(position, position + size(window) - 1)
    return (
        doc_ngrams.join(windows, "probe")
        .filter(F.slice("ahead", 1, size(window)) == window)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max("n_words").alias("n_words"),
            _sorted_union(hit_positions).alias("hit_words"),
            _sorted_union(col("item_ids")).alias("item_ids"),
        )
    )


def choose_probe_lengths(
    window_lengths: Collection[int], window_words: int = WINDOW_WORDS
) -> list[int]:
    """Return the n-gram lengths to hash at each position. Each window is keyed by the longest that fits it.

    Short windows share one probe length to reduce hashing. Very short ones use their own: a shared
    one-word probe would join every "the" in the corpus to every short item that starts with it.
    """
    shared_length = min(
        (length for length in window_lengths if length >= _SELECTIVE_WORDS),
        default=window_words,
    )
    return sorted(
        {
            *(length for length in window_lengths if length < _SELECTIVE_WORDS),
            shared_length,
            window_words,
        }
    )


def _tokenize() -> Column:
    text = text_or_empty()
    is_ascii = octet_length(text) == F.length(text)
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(
        when(is_ascii, lower(text)).otherwise(lowercased), lit(_WORD), 0
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with the ``item_ids`` that contain it."""
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        benchmark.select(col("item_id").cast("string"), _tokenize().alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", "start", window_words).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _hash_ngram(words: Column, position: Column, length: int) -> Column:
    return xxhash64(*[get(words, position + offset) for offset in range(length)])


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _is_contaminated(words_per_hit: int) -> Column:
    n_hit = size("hit_words").cast("long")
    return (n_hit > 0) & (words_per_hit * n_hit >= col("n_words"))
