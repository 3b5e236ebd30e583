"""A Merkle manifest: one root digest for a whole corpus, and a short inclusion proof for each document.

Each source has a tree over its documents, and a tree over those *subroots* gives the root. With a trusted
root, any document can be verified on its own, and two corpora differ only in the sources whose subroots
differ. Texts are read once and never shuffled; :mod:`~tripclock.llm.time_forward` builds the trees.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    substr,
    when,
    zeroifnull,
)

from tripclock.frames import broadcast_if_small, require_columns
from tripclock.llm.scratch import Materializer, scratch_tables
from tripclock.llm.time_forward import PROOF_TYPE, MerkleForestSweeper
from tripclock.sources.folders import (
    checkpoint,
    exists,
    join_path,
    escape_glob,
    publish_text,
    read_text,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
BLOCK_LEVELS = 3

_TABLES = ("subroots", "entries")
_ROOT_FILE = "root.json"


@dataclass(frozen=True)
class Manifest:
    """The digests of a corpus, all in lowercase hexadecimal.

    Attributes:
        root: the digest of the whole corpus, or None if it is empty.
        subroots: each ``source`` with its ``subroot``.
        entries: the ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` of each row.
        fields: the columns hashed into each leaf.
    """

    root: str | None
    subroots: DataFrame
    entries: DataFrame
    fields: tuple[str, ...] = FIELDS

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. The root is written last, so a partial write cannot be read."""
        for name in _TABLES:
            getattr(self, name).write.parquet(join_path(path, name), compression="zstd")
        metadata = json.dumps({"root": self.root, "fields": self.fields})
        publish_text(self.entries.sparkSession, join_path(path, _ROOT_FILE), metadata)

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, trusted_root: str | None = None
    ) -> "Manifest":
        """Load a manifest. Pass ``trusted_root`` from a secure location if others can write to the directory."""
        if not exists(spark, join_path(path, _ROOT_FILE)):
            raise FileNotFoundError(f"{path} holds no complete manifest")
        metadata = json.loads(read_text(spark, join_path(path, _ROOT_FILE)))
        if trusted_root not in (None, metadata["root"]):
            raise ValueError(
                f"the manifest in {path} has the root {metadata['root']}, not {trusted_root}"
            )
        tables = {
            name: spark.read.parquet(escape_glob(join_path(path, name)))
            for name in _TABLES
        }
        return cls(metadata["root"], **tables, fields=tuple(metadata["fields"]))

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a full or partial copy of the corpus against the manifest, without building a tree.

        Returns counts of ``intact``, ``changed``, ``added`` and ``missing`` rows for each ``doc_id`` on either
        side, including null. Each entry matches one row, so extra duplicates count as added. An entry whose
        proof does not verify against the root matches no row and counts as ``unproven``. A row deleted
        together with its entry can only be detected by rebuilding the root.
        """
        require_columns(docs, ("doc_id", *self.fields), "auditing documents")
        has_valid_proof = zeroifnull(
            (compute_root_from_proof(col("leaf"), col("proof")) == lit(self.root)).cast(
                "int"
            )
        )
        expected = self.entries.select(
            "doc_id", "leaf", lit(0), lit(1), has_valid_proof
        )
        actual = docs.select(
            "doc_id", leaf_digest(*self.fields), lit(1), lit(0), lit(0)
        )
        count_cols = ("present", "listed", "proven")
        sums = [F.sum(name).alias(name) for name in count_cols]
        counts_by_leaf = (
            actual.union(expected)
            .toDF("doc_id", "leaf", *count_cols)
            .groupBy("doc_id", "leaf")
            .agg(*sums)
        )
        counts_by_id = counts_by_leaf.groupBy("doc_id").agg(
            F.sum(least("present", "proven")).alias("intact"), *sums
        )
        return counts_by_id.selectExpr(
            "doc_id",
            "intact",
            "least(present, proven) - intact AS changed",
            "greatest(present - proven, 0) AS added",
            "greatest(proven - present, 0) AS missing",
            "listed - proven AS unproven",
        )

    def sources_differing_from(self, other: "Manifest") -> DataFrame:
        """Return each ``source`` that differs between two corpora or exists in only one, without reading documents."""
        subroot_counts = (
            self.subroots.union(other.subroots).groupBy("source", "subroot").count()
        )
        return subroot_counts.filter("count = 1").select("source").distinct()


def leaf_digest(*fields: str | Column) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields or FIELDS
    ]
    encoded = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest only if the document is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["before"], digest, step["after"]), 256),
    )


def build_manifest(
    docs: DataFrame,
    *extra_cols: Column,
    fields: Sequence[str] = FIELDS,
    fan_out: int = FAN_OUT,
    block_levels: int = BLOCK_LEVELS,
) -> Manifest:
    """Build a manifest by hashing each row's ``fields`` into a leaf. The named ``extra_cols`` are added to the entries.

    A source's leaves are sorted by ascending ``doc_id``, nulls last, then by digest. Duplicate rows each
    get a leaf. Sources are sorted by their UTF-8 bytes, with null before the empty string.
    Null and empty fields hash differently. Other columns are ignored, and neither row order
    nor ``block_levels`` affects any digest.
    """
    require_columns(docs, ("doc_id", "source", *fields), "building a manifest")
    sweeper = MerkleForestSweeper(fan_out, block_levels)
    # Prefix each source name to distinguish null from the empty string.
    tree_key = coalesce(concat(lit("+"), col("source").cast("string")), lit("")).cast(
        "binary"
    )
    source = when(length("tree") > 0, substr(col("tree").cast("string"), lit(2))).alias(
        "source"
    )
    hashed_docs = docs.select(
        tree_key, leaf_digest(*fields), struct("doc_id", *extra_cols)
    ).toDF("tree", "digest", "doc")

    with scratch_tables(docs.sparkSession) as materialize:
        leaves = checkpoint(
            _with_leaf_positions(
                hashed_docs, [asc_nulls_last("doc.doc_id"), "digest"], materialize
            )
        )
        source_waves = sweeper.forward(leaves, materialize)
        subroots = (
            sweeper.roots(source_waves)
            .withColumnRenamed("tree", "subtree")
            .withColumn("tree", lit(b""))
        )
        subroots = materialize(_with_leaf_positions(subroots, ["subtree"], materialize))
        top_waves = sweeper.forward(subroots, materialize)

        root_node = sweeper.roots(top_waves).withColumn(
            "proof", array().cast(PROOF_TYPE)
        )
        root = next((row.digest for row in root_node.collect()), None)
        subroot_proofs = sweeper.deliver(
            sweeper.backward(top_waves, root_node), subroots
        )
        subroot_proofs = checkpoint(
            subroot_proofs.select(
                col("subtree").alias("tree"), "digest", "wave", "proof"
            )
        )
        parents = checkpoint(sweeper.backward(source_waves, subroot_proofs))

    digests = {
        "leaf": col("digest"),
        "subroot": col("root"),
        "root": lit(root).cast("string"),
    }
    entries = sweeper.deliver(parents, leaves).select(
        "doc.*",
        source,
        *[digest.alias(name) for name, digest in digests.items()],
        "proof",
    )
    return Manifest(
        root,
        subroot_proofs.select(source, col("digest").alias("subroot")),
        entries,
        tuple(fields),
    )


def _with_leaf_positions(
    df: DataFrame, order_by: Sequence[str | Column], materialize: Materializer
) -> DataFrame:
    """Add each row's leaf index within its tree (``place``) and the tree's leaf count (``width``).

    Range partitioning spreads a large tree over many tasks, and a unique row ID prevents skew from duplicates.
    Only one count per tree and partition is aggregated across partitions.
    """
    sort_keys = ["tree", *order_by, "serial"]
    row_id = monotonically_increasing_id()
    sorted_df = (
        materialize(df.withColumn("serial", row_id))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed_df = materialize(
        sorted_df.withColumns({"serial": row_id, "task": spark_partition_id()})
    )
    partition_stats = indexed_df.groupBy("tree", "task").agg(
        count("*").alias("rows"), F.min("serial").alias("first")
    )
    tree_window = Window.partitionBy("tree")
    offset = (
        F.sum("rows").over(tree_window.orderBy("task")) - col("rows") - col("first")
    )
    offsets = materialize(
        partition_stats.select(
            "tree",
            "task",
            offset.alias("shift"),
            F.sum("rows").over(tree_window).alias("width"),
        )
    )
    joined_df = indexed_df.join(broadcast_if_small(offsets), ["tree", "task"])
    return joined_df.select(
        *df.columns, (col("serial") + col("shift")).alias("place"), "width"
    )
