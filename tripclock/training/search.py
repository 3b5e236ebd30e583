"""Random search over tree model families and their hyperparameters, within a time budget."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from threading import Lock
from time import monotonic

from tripclock.frames import repartition_for_parallelism
from tripclock.models.boosting import BoostSettings
from tripclock.models.forest import ForestSettings
from tripclock.models.model import Model
from tripclock.operators.evaluation import evaluate_models
from tripclock.operators.splitting import TimeSplit
from tripclock.session import map_concurrently
from tripclock.settings import SEED
from tripclock.training.selection import fit_trees

# Boosting usually performs best, so it gets most of the trials. The first two trials cover both families.
_FAMILY_CYCLE = ("boosted", "forest", "boosted", "boosted")
COMPULSORY_TRIALS = 2


@dataclass(frozen=True)
class SearchSettings:
    """Search settings. Trials start until ``budget_seconds`` elapse; ``max_trials`` makes a short search reproducible.

    If both ``halving`` and ``max_trials`` are set, successive halving prunes underperforming trials early.
    Otherwise, each trial is fitted to completion.
    """

    budget_seconds: float = 300.0
    max_trials: int | None = None
    halving: bool = False
    parallel_trials: int = 4
    seed: int = SEED


def sample_hyperparameters(
    trial_number: int, seed: int = SEED
) -> BoostSettings | ForestSettings:
    """Sample a trial's hyperparameters deterministically. The ranges extend to the full-size candidate models."""
    rng = random.Random(f"{seed}/{trial_number}")
    if _FAMILY_CYCLE[trial_number % len(_FAMILY_CYCLE)] == "forest":
        return ForestSettings(
            tree_count=rng.choice([25, 50, 100, 200]),
            max_depth=rng.randint(8, 12),
            min_leaf_rows=rng.choice([5, 10, 20]),
            feature_share=rng.choice([0.5, 0.7, 1.0]),
            seed=seed,
        )
    learning_rate, patience = rng.choice(
        [(0.05, 50), (0.1, 25), (0.15, 16), (0.2, 12), (0.3, 10)]
    )
    return BoostSettings(
        max_depth=rng.randint(3, 9),
        learning_rate=learning_rate,
        row_share=rng.choice([0.6, 0.8, 1.0]),
        feature_share=rng.choice([0.5, 0.8, 1.0]),
        min_leaf_rows=rng.choice([10, 20, 50]),
        patience=patience,
        log_target=rng.random() < 0.5,
        seed=seed,
    )


def search_models(
    split: TimeSplit,
    features: Sequence[str],
    settings: SearchSettings = SearchSettings(),
) -> list[Model]:
    """Fit each trial to completion on the full training set and return the models sorted by validation MAE."""
    deadline = monotonic() + settings.budget_seconds
    trial_numbers = count()
    lock = Lock()
    val_df = repartition_for_parallelism(split.val)
    results = {}

    def get_next_trial_number() -> int | None:
        with lock:
            trial_number = next(trial_numbers)
        within_limit = settings.max_trials is None or trial_number < settings.max_trials
        return (
            trial_number
            if trial_number < COMPULSORY_TRIALS
            or within_limit
            and monotonic() < deadline
            else None
        )

    def run_trials(_: int) -> None:
        for trial_number in iter(get_next_trial_number, None):
            model = fit_trees(
                split,
                features,
                sample_hyperparameters(trial_number, settings.seed),
                f"trial_{trial_number}",
            )
            (results[trial_number],) = evaluate_models(val_df, [model])

    map_concurrently(
        val_df.sparkSession,
        run_trials,
        range(settings.parallel_trials),
        settings.parallel_trials,
    )
    return [
        results[trial_number]
        for trial_number in sorted(
            results, key=lambda n: (results[n].val_metrics.mae, n)
        )
    ]
