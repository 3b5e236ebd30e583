"""Report queries that run each operator on a full table in a data directory. Most return one row per document.

Texts, spans and lists are reported as SHA-256 digests, which makes two runs cheap to compare.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    translate,
    when,
)

from tripclock.llm.corpus import fold, read_table
from tripclock.llm.decontamination import measure_contamination
from tripclock.llm.exact_dedup import find_exact_duplicate_groups, normalised_text
from tripclock.llm.language_model import score_texts
from tripclock.llm.lexical_search import rank_documents
from tripclock.llm.manifest import (
    FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from tripclock.llm.mixing import mix_sources
from tripclock.llm.piece_coding import round_trip_pieces
from tripclock.llm.piece_model import PieceModel
from tripclock.llm.pii import find_personal_data
from tripclock.llm.pii_candidates import KINDS
from tripclock.llm.simhash import cluster_near_duplicates
from tripclock.llm.style_tree import extract_main_text
from tripclock.llm.substring_dedup import remove_repeated_passages
from tripclock.llm.suffix_dedup import remove_repeated_bytes
from tripclock.llm.toxicity import THRESHOLD, fit_toxicity


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, holding out a third of the ids for evaluation."""
    return read_table(spark, data_dir, "labels").filter(fold(3) != 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_toxicity(docs, training_labels(spark, data_dir))
        .score(docs)
        .select(
            "doc_id",
            (fold(3) == 1).alias("held_out"),
            "score",
            (col("score") >= THRESHOLD).cast("int").alias("predicted"),
            "toxic_loglik",
            "ordinary_loglik",
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated PII counts by kind, and all spans that would be redacted."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mix_sources(read_table(spark, data_dir, "documents")).usage()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on four fifths of the corpus."""
    is_held_out = fold(5) == 1
    return score_texts(
        read_table(spark, data_dir, "documents"), training=~is_held_out
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 20-word sequences that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document to keep."""
    digest = sha2(normalised_text(), 256).alias("text_sha256")
    return find_exact_duplicate_groups(read_table(spark, data_dir, "documents"), digest)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings that are duplicated in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its SentencePiece ids and decoded text."""
    return round_trip_pieces(
        read_table(spark, data_dir, "documents"), PieceModel.read(model_path)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's corpus manifest entry and whether its Merkle proof verifies.

    To simulate tampering, A-Z is lowercased in a fifth of the documents. Any that change must fail verification.
    """
    text = when(
        fold(5) == 0, translate("text", ascii_uppercase, ascii_lowercase)
    ).otherwise(col("text"))
    candidate_leaf = leaf_digest(
        *[text if name == "text" else name for name in FIELDS]
    ).alias("presented")
    entries = build_manifest(
        read_table(spark, data_dir, "documents"), candidate_leaf
    ).entries
    siblings = array_join(
        transform("proof", lambda step: concat(step["before"], step["after"])), ""
    )
    return entries.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(siblings, 256).alias("proof_sha256"),
        compute_root_from_proof(col("presented"), col("proof")).alias("folded_root"),
    ).withColumn("verified", col("folded_root") == col("root"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    return rank_documents(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
