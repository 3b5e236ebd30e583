"""Detect and redact e-mail addresses, IP addresses, card numbers and phone numbers without Python UDFs.

Generators produce overlapping candidate spans, gradient-boosted trees score their format and context, and
a threshold per kind, calibrated on held-out spans, selects the redactions. Spans that pass a base
validator are always redacted. The trees are trained with MLlib and evaluated as SQL expressions.

Training data comes from labelled sentences and from the corpus itself. A wide (high-recall) candidate
inside a validated span is a positive example if their kinds match, and a negative example otherwise.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    exp,
    expr,
    floor,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tripclock.frames import require_columns
from tripclock.llm.corpus import KEY_COLUMNS, join_results, text_or_empty
from tripclock.llm.pii_candidates import KINDS, features, find_candidate_spans
from tripclock.llm.pii_examples import generate_format_examples
from tripclock.llm.scratch import scratch_tables
from tripclock.models.mllib import trees_of
from tripclock.models.trees import LEAF, Tree
from tripclock.settings import SEED
from tripclock.sources.folders import checkpoint

MIN_PRECISION = 0.98

_BOOSTING = {
    "maxIter": 10,
    "maxDepth": 5,
    "stepSize": 0.4,
    "minInstancesPerNode": 3,
    "seed": SEED,
}
_SCORE_STEPS = 100
_LOWEST_THRESHOLD = 0.5
_CHUNK_CHARS = 256
_SPANS_PER_PARTITION = 50_000


@dataclass(frozen=True)
class SpanClassifier:
    """Boosted trees, each compiled to a SQL expression, with a redaction threshold per PII kind."""

    trees: tuple[str, ...]
    thresholds: tuple[float, ...] = ()

    def score(self) -> Column:
        """Return the probability that a span is PII, computed from its feature columns."""
        return 1 / (1 + exp(-2 * sum(map(expr, self.trees))))


def find_personal_data(
    docs: DataFrame,
    examples: DataFrame | None = None,
    min_precision: float = MIN_PRECISION,
) -> DataFrame:
    """Add ``spans`` and ``redacted``, the text with PII masked as ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    Each span has ``kind``, ``start``, ``end`` (code points, exclusive), ``base`` and ``score``. Spans
    are sorted by kind and start. A span selected by the classifier is dropped if another span
    contains it. Null or empty text yields no spans and an empty ``redacted`` string.

    ``examples`` supplies extra training sentences, with columns ``text`` and ``kind`` (null for no PII).
    The trees and thresholds are fitted using all labelled spans from the sentences and the corpus.
    """
    require_columns(docs, ("doc_id", "text"), "finding personal data")
    sentences = generate_format_examples(docs.sparkSession)
    if examples is not None:
        sentences = sentences.union(examples.select("text", "kind"))
    with scratch_tables(docs.sparkSession) as materialise:
        # Use the kind index as the sentence id so that the label propagates to its spans.
        kind = zeroifnull(array_position(lit(list(KINDS)), col("kind"))) - 1
        example_spans = _build_span_features(
            sentences.select(kind.alias("doc_id"), "text")
        ).withColumn("truth", col("key_id"))
        spans = materialise(
            _build_span_features(docs).withColumn(
                "truth", _find_enclosing_span(col("valid"))["kind"]
            )
        )
        classifier = fit_span_classifier(
            _get_labelled_spans(example_spans).unionByName(_get_labelled_spans(spans)),
            min_precision,
        )
        threshold = get(lit(list(classifier.thresholds)), "kind")
        span = struct(
            "kind", "start", "end", col("valid").isNotNull().alias("base"), "score"
        )
        selected_spans = checkpoint(
            spans.withColumn(
                "score", when(col("valid"), 1.0).otherwise(classifier.score())
            )
            .filter(col("valid") | (col("score") >= threshold))
            .withColumn("enclosed", _find_enclosing_span(lit(True)).isNotNull())
            .filter("valid OR NOT enclosed")
            .groupBy(*KEY_COLUMNS)
            .agg(
                transform(sort_array(collect_list(span)), _with_kind_name).alias(
                    "spans"
                )
            )
        )
    return join_results(docs, selected_spans, {"spans": array()}).withColumn(
        "redacted", _redact_text()
    )


def fit_span_classifier(
    labelled_df: DataFrame, min_precision: float = MIN_PRECISION
) -> SpanClassifier:
    """Fit a classifier from span features, ``kind``, ``label`` and a random split key, ``ticket``.

    Two thirds of the rows are used for training. Each kind's threshold is the lowest value, starting
    at 0.5, that meets ``min_precision`` on the held-out third.
    """
    labelled_df = checkpoint(labelled_df)
    num_partitions = max(math.ceil(labelled_df.count() / _SPANS_PER_PARTITION), 2)
    labelled_df = checkpoint(
        labelled_df.repartition(num_partitions, "ticket").sortWithinPartitions("ticket")
    )
    is_held_out = col("ticket") % 3 == 0
    feature_names = list(features())
    train_df = labelled_df.filter(~is_held_out).select(
        array_to_vector(array(*feature_names)).alias("features"), "label"
    )
    model = GBTClassifier(**_BOOSTING).fit(train_df)
    trees = tuple(
        _tree_to_sql(tree, feature_names, weight)
        for tree, weight in zip(trees_of(model), model.treeWeights)
    )

    score_bin = floor(SpanClassifier(trees).score() * _SCORE_STEPS).alias("step")
    precision_margin = F.sum(col("label") - min_precision).alias("surplus")
    bin_stats = (
        labelled_df.filter(is_held_out)
        .groupBy("kind", score_bin)
        .agg(precision_margin)
        .collect()
    )

    def calibrate_threshold(kind: int) -> float:
        min_bin = round(_LOWEST_THRESHOLD * _SCORE_STEPS)
        while (
            sum(
                row.surplus
                for row in bin_stats
                if row.kind == kind and row.step >= min_bin
            )
            < 0
        ):
            min_bin += 1
        return min_bin / _SCORE_STEPS

    return SpanClassifier(trees, tuple(map(calibrate_threshold, range(len(KINDS)))))


def _build_span_features(docs: DataFrame) -> DataFrame:
    """Return candidate spans with their features, excluding those that fail validation."""
    return (
        find_candidate_spans(docs)
        .filter("valid IS NOT FALSE")
        .withColumns(features())
        .drop("value", "before", "after")
    )


def _find_enclosing_span(is_eligible: Column) -> Column:
    """Return the ``end`` and ``kind`` of another eligible span that fully contains this one, or null."""
    span_window = Window.partitionBy(*KEY_COLUMNS).orderBy(
        "start", desc("end"), "generator"
    )
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    max_end_span = F.max(when(is_eligible, struct("end", "kind"))).over(
        preceding_window
    )
    return when(max_end_span["end"] >= col("end"), max_end_span)


def _get_labelled_spans(spans: DataFrame) -> DataFrame:
    """Return labelled rows for all wide-generator spans with a ground-truth kind."""
    label = (col("kind") == col("truth")).cast("double").alias("label")
    split_key = xxhash64(*KEY_COLUMNS, "generator", "start").alias("ticket")
    labelled_df = spans.filter("valid IS NULL AND truth IS NOT NULL")
    return labelled_df.select(*features(), "kind", label, split_key)


def _tree_to_sql(
    tree: Tree, feature_names: list[str], weight: float, node: int = 0
) -> str:
    if tree.feature[node] == LEAF:
        return f"{weight * tree.value[node]:.17e}"
    left, right = (
        _tree_to_sql(tree, feature_names, weight, child[node])
        for child in (tree.left, tree.right)
    )
    return f"IF({feature_names[tree.feature[node]]} <= {tree.threshold[node]:.17e}, {left}, {right})"


def _with_kind_name(span: Column) -> Column:
    return span.withField("kind", get(lit(list(KINDS)), span["kind"]))


def _redact_text() -> Column:
    """Replace spans with placeholders. Overlapping spans share one, named after the first span's kind.

    Starts and ends are sorted independently, and any text between an end and the next start is kept.
    Spark scans from the start of a string to locate a code point, so substrings are taken from short
    chunks. This keeps the cost linear regardless of how many spans a long text has.
    """
    sorted_spans = array_sort(
        "spans", lambda left, right: left["start"] - right["start"]
    )
    previous_ends = array_prepend(sort_array(col("spans")["end"]), 0)

    def redact_chunks(chunks: Column) -> Column:
        def build_segment(span: Column, start: Column) -> Column:
            length = coalesce(span["start"], size(chunks) * _CHUNK_CHARS) - start
            first_chunk, last_chunk = (
                (offset / _CHUNK_CHARS).cast("int")
                for offset in (start, start + length)
            )
            gap_chunks = transform(
                sequence(first_chunk, last_chunk), lambda index: get(chunks, index)
            )
            gap_text = substr(
                array_join(gap_chunks, ""), start % _CHUNK_CHARS + 1, length
            )
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(length >= 0, concat_ws("", gap_text, placeholder))

        return array_join(zip_with(sorted_spans, previous_ends, build_segment), "")

    # Bind the chunks to a lambda argument so they are computed once rather than once per span.
    chunked_text = array(
        regexp_extract_all(text_or_empty(), lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    )
    return when(size("spans") > 0, transform(chunked_text, redact_chunks)[0]).otherwise(
        text_or_empty()
    )
