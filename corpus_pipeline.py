"""From raw documents to a training mix: drop toxic texts, copies and benchmark text, then mix the sources.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also
contains ``labels`` and ``benchmark``. All stages but the last only filter rows, preserving the input
schema and values. Null text is treated as empty, and empty texts are duplicates of each other.
Identical rows are also duplicates. Null ids sort last when breaking ties, null sources form their own
group, and empty input produces empty output. No stage truncates long texts; the mixing stage splits
them across as many blocks as needed.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripclock.llm.corpus import read_table
from tripclock.llm.decontamination import drop_contaminated
from tripclock.llm.exact_dedup import drop_exact_duplicates
from tripclock.llm.mixing import mix_sources
from tripclock.llm.queries import training_labels
from tripclock.llm.simhash import drop_near_duplicates
from tripclock.llm.toxicity import fit_toxicity
from tripclock.session import build_session
from tripclock.sources.folders import join_path, resolve_output_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher."""
    return fit_toxicity(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster (4-word shingles, linked at Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix as sharded 1,024-word blocks, each with its text and ``doc_ids``."""
    return mix_sources(docs).blocks()


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new Parquet directory for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    output_root = resolve_output_dir(spark, out_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(path := join_path(output_root, name))
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the stages; the mix is in mixing/"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run(spark, args.data, args.out)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(join_path(args.out, name)).count():,} rows")


if __name__ == "__main__":
    main()
