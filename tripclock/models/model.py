"""A fitted trip duration model, with the metadata needed for inference and evaluation."""

import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from tripclock.models.trees import MAX_NODES, Tree


class Metrics(NamedTuple):
    """Regression metrics for one dataset split. Errors are in minutes."""

    mae: float | None
    rmse: float | None
    r2: float | None
    trips: int | None = None


EMPTY_METRICS = Metrics(None, None, None)


@dataclass(frozen=True)
class Model:
    """Common representation of all model families: output = base score + linear terms + one leaf value per tree.

    The prediction in minutes is the output, transformed back from log space if ``log_transform`` is set
    and clipped to ``clip_to`` if that is given.

    Attributes:
        family: 'mean', 'linear', 'forest' or 'boosted'.
        boroughs: the borough id encoding used in training, which must also be used for inference.
        best_round: the zero-based index of the last boosting round kept.
        cutoffs: the inclusive end of each split of the training table.
        rival_metrics: the 'val' and 'test' metrics of each candidate in model selection.
        effective_from: the feed time at which a champion model starts serving; if unset, it serves immediately.
        started_from: the 'name' and 'version' of the model whose tree splits were reused for a warm start.
    """

    name: str
    family: str
    features: tuple[str, ...]
    base_score: float = 0.0
    coefficients: tuple[float, ...] = ()
    trees: tuple[Tree, ...] = field(default=(), repr=False)
    log_transform: bool = False
    clip_to: tuple[float, float] | None = None
    settings: Mapping[str, object] = field(default_factory=dict)
    boroughs: tuple[str, ...] = ()
    best_round: int | None = None
    trained_on: str | None = None
    cutoffs: Mapping[str, str] = field(default_factory=dict)
    val_metrics: Metrics | None = None
    test_metrics: Metrics | None = None
    rival_metrics: Mapping[str, Mapping[str, dict | None]] = field(default_factory=dict)
    model_id: int | None = None
    standing: str | None = None
    effective_from: str | None = None
    started_from: Mapping[str, str] | None = None
    fit_seconds: float | None = None

    def __post_init__(self) -> None:
        num_nodes = sum(len(tree.feature) for tree in self.trees)
        if num_nodes > MAX_NODES:
            raise ValueError(
                f"model {self.name} has {num_nodes:,} nodes; at most {MAX_NODES:,} fit a task"
            )

    @property
    def version(self) -> str:
        """A short hash of the name and the parameters that determine predictions. Saving does not change it."""
        params = [
            self.name,
            self.features,
            self.base_score,
            self.coefficients,
            self.log_transform,
        ]
        digest = hashlib.sha256(
            json.dumps([*params, *map(float, self.clip_to or ())]).encode()
        )
        for tree in self.trees:
            for values in (
                tree.feature,
                tree.threshold,
                tree.left,
                tree.right,
                tree.value,
            ):
                digest.update(values.astype("<f8").tobytes())
        return f"m{digest.hexdigest()[:12]}"

    def require_numbering(self) -> None:
        """Raise ``ValueError`` if the model uses borough ids but lacks the encoding used in training."""
        if not self.boroughs and {"pu_borough_id", "do_borough_id"} & set(
            self.features
        ):
            raise ValueError(
                f"model {self.name} takes borough ids but was saved without their numbering"
            )

    def chosen_from(self, candidates: Iterable["Model"]) -> "Model":
        """Return a copy that records the metrics of the candidates this model was selected from."""
        metrics = {
            model.name: {"val": model.val_metrics, "test": model.test_metrics}
            for model in candidates
        }
        serialized = {
            name: {split: m and m._asdict() for split, m in by_split.items()}
            for name, by_split in metrics.items()
        }
        return replace(self, rival_metrics=serialized)

    def beats(self, other: "Model") -> bool:
        """Return whether this model has strictly lower validation MAE. Evaluate both on the same trips first."""
        if self.val_metrics is None or other.val_metrics is None:
            return False
        return self.val_metrics.mae < other.val_metrics.mae
