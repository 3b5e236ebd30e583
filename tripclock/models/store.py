"""Model persistence: versioned model folders and the table-based catalog of saved models."""

import json
import re
from collections.abc import Mapping
from dataclasses import fields, replace
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, posexplode

from tripclock.frames import collect_small
from tripclock.models.model import Metrics, Model
from tripclock.models.trees import LEAF, MAX_NODES, TREE_ARRAYS, Tree
from tripclock.sources.folders import VersionedDirectory, exists, join_path, read_text
from tripclock.sources.schemas import (
    MODEL_NODES,
    SAVED_MODELS,
    to_ddl,
    read_with_schema,
)
from tripclock.sources.tables import table_path

CHAMPION = "champion"
CHALLENGER = "challenger"

_METADATA_FILE = "metadata.json"
_TREE_FIELDS = {
    "tree_no": "bigint",
    "feature": "array<int>",
    "threshold": "array<double>",
    "left": "array<int>",
    "right": "array<int>",
    "value": "array<double>",
    "cover": "array<bigint>",
}


class ModelShelf:
    """Stores successive versions of one model, such as the serving champion.

    A version is a folder of Parquet tables and ``metadata.json``. The metadata is written last and
    atomically, and nothing is ever overwritten, so an interrupted write leaves the previous version
    active, with consistent trees and metadata.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._versions = VersionedDirectory(spark, path, _METADATA_FILE)

    def publish(
        self, model: Model, tables: Mapping[str, DataFrame] | None = None
    ) -> str:
        """Save a new version with any associated lookup ``tables`` and return its folder."""
        folder = self._versions.next_folder()
        if model.trees:
            arrays = {
                name: [getattr(tree, name) for tree in model.trees]
                for name in TREE_ARRAYS
            }
            table = pa.table({"tree_no": range(len(model.trees)), **arrays})
            self._spark.createDataFrame(table, to_ddl(_TREE_FIELDS)).write.parquet(
                join_path(folder, "trees")
            )
        for name, df in (tables or {}).items():
            df.write.parquet(join_path(folder, name))
        self._versions.finish(folder, serialize_metadata(model))
        return folder

    def latest_folder(self) -> str | None:
        """Return the folder of the latest published version, if any."""
        return self._versions.latest()

    def versions(self) -> list[int]:
        """Return all published version numbers, oldest first."""
        return self._versions.sealed()

    def folder(self, version: int) -> str:
        """Return the folder path for a version."""
        return self._versions.folder(version)

    def describe(self, version: int) -> Model:
        """Load a version's metadata without its trees."""
        return _read_metadata(self._spark, self.folder(version))

    def load(self) -> Model:
        """Load the latest published version."""
        folder = self.latest_folder()
        if folder is None:
            raise FileNotFoundError(f"no model is published in {self._versions.path}")
        return load_model(self._spark, folder)


def get_champion_store(spark: SparkSession, out_dir: str) -> ModelShelf:
    """Return the store for the serving model under ``out_dir``."""
    return ModelShelf(spark, join_path(out_dir, CHAMPION))


def get_model_store(spark: SparkSession, out_dir: str, name: str) -> ModelShelf:
    """Return the store for all trained versions of the named model."""
    return ModelShelf(spark, join_path(out_dir, "models", re.sub(r"[^\w-]", "-", name)))


def promote(
    store: ModelShelf,
    model: Model,
    tables: Mapping[str, DataFrame] | None = None,
    effective_from: datetime | None = None,
) -> str:
    """Publish a model as the champion. Its validation error becomes the monitoring baseline."""
    effective_from_iso = effective_from and effective_from.isoformat()
    return store.publish(
        replace(model, standing=CHAMPION, effective_from=effective_from_iso), tables
    )


def serialize_metadata(model: Model) -> str:
    """Serialize all model fields except the trees to JSON."""
    metadata = {
        f.name: getattr(model, f.name) for f in fields(model) if f.name != "trees"
    }
    for name in ("val_metrics", "test_metrics"):
        metadata[name] = metadata[name] and metadata[name]._asdict()
    return json.dumps(metadata, indent=2, ensure_ascii=False)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model from a version folder, which holds everything needed to reproduce its predictions."""
    trees = []
    if exists(spark, join_path(folder, "trees")):
        trees_df = read_with_schema(spark, _TREE_FIELDS, join_path(folder, "trees"))
        table = collect_small(trees_df, "trees").sort_by("tree_no")
        arrays = [table[name].to_numpy() for name in TREE_ARRAYS]
        trees = [Tree(*columns) for columns in zip(*arrays)]
    return replace(_read_metadata(spark, folder), trees=tuple(trees))


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read a version's trees as one row per node, in the ``model_nodes`` layout."""
    trees_df = read_with_schema(spark, _TREE_FIELDS, join_path(folder, "trees"))
    return trees_df.select(
        "tree_no", posexplode(arrays_zip(*TREE_ARRAYS)).alias("node_no", "node")
    ).selectExpr(
        "int(tree_no) AS tree_no",
        "node_no",
        "node.feature AS feature_no",
        "node.threshold",
        "node.left AS left_no",
        "node.right AS right_no",
        "node.value AS leaf_value",
        "node.cover",
    )


def read_saved_models(
    spark: SparkSession, data_dir: str, standing: str | None = None
) -> list[Model]:
    """Load models from ``saved_models`` and ``model_nodes`` in id order, optionally filtered by ``standing``."""
    catalog_df = read_with_schema(
        spark, SAVED_MODELS, table_path(data_dir, "saved_models")
    ).withColumnsRenamed(
        {"model_name": "name", "model_family": "family", "hyperparams": "settings"}
    )
    if standing:
        catalog_df = catalog_df.where(col("standing") == standing)
    entries = collect_small(catalog_df, "saved models").sort_by("model_id").to_pylist()
    is_selected = col("model_id").isin([entry["model_id"] for entry in entries])
    nodes_df = read_with_schema(
        spark, MODEL_NODES, table_path(data_dir, "model_nodes")
    ).where(is_selected)
    trees = _collect_trees_by_model(collect_small(nodes_df, "model nodes", MAX_NODES))
    return [
        _model_from_metadata(
            entry
            | {
                "settings": json.loads(entry["settings"]),
                "trees": trees.get(entry["model_id"]),
            }
        )
        for entry in entries
    ]


def load_current_champion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Model:
    """Load the model last promoted in ``out_dir``, falling back to the champion in the saved-model tables."""
    if out_dir and (folder := get_champion_store(spark, out_dir).latest_folder()):
        return load_model(spark, folder)
    champions = read_saved_models(spark, data_dir, CHAMPION)
    if len(champions) != 1:
        raise ValueError(f"expected one saved champion, found {len(champions)}")
    return champions[0]


def _read_metadata(spark: SparkSession, folder: str) -> Model:
    return _model_from_metadata(
        json.loads(read_text(spark, join_path(folder, _METADATA_FILE)))
    )


def _model_from_metadata(metadata: dict) -> Model:
    values = {
        field.name: tuple(value) if isinstance(value, list) else value
        for field in fields(Model)
        if (value := metadata.get(field.name)) is not None
    }
    for name in values.keys() & {"val_metrics", "test_metrics"}:
        values[name] = Metrics(**values[name])
    return Model(**values)


def _collect_trees_by_model(nodes: pa.Table) -> dict[int, list[Tree]]:
    trees: dict[int, list[Tree]] = {}
    for (model_id, _), tree_nodes in (
        nodes.sort_by("node_no").to_pandas().groupby(["model_id", "tree_no"])
    ):
        trees.setdefault(model_id, []).append(_tree_from_nodes(tree_nodes.to_records()))
    return trees


def _tree_from_nodes(nodes: np.recarray) -> Tree:
    """Build a tree from node records. Node numbers may have gaps, so children are remapped to array indices."""
    children = np.array([nodes.left_no, nodes.right_no])
    left, right = np.where(
        children < 0, LEAF, nodes.node_no.searchsorted(children)
    ).astype(np.int32)
    threshold, value, cover = (
        nodes[name].copy() for name in ("threshold", "leaf_value", "cover")
    )
    return Tree(nodes.feature_no.astype(np.int32), threshold, left, right, value, cover)
