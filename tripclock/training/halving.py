"""Hyperparameter search by successive halving (Jamieson and Talwalkar, 2016).

Each trial is partially fitted on the full training set, then paused. The best half by validation error continues
with twice the resources, and this repeats until one trial remains. A resource unit depends on the trial: its early
stopping patience in boosting rounds, which is higher for lower learning rates, or one batch of trees for a forest.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from functools import cached_property, partial
from threading import Event, Thread
from time import monotonic

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException

from tripclock.frames import repartition_for_parallelism
from tripclock.models.boosting import Boosting, BoostSettings
from tripclock.models.forest import TREES_PER_PART, Forest
from tripclock.models.model import Model
from tripclock.operators.evaluation import evaluate_models
from tripclock.operators.splitting import TimeSplit
from tripclock.session import map_concurrently
from tripclock.training.search import (
    COMPULSORY_TRIALS,
    SearchSettings,
    sample_hyperparameters,
)

DEFAULT_HALVING_SETTINGS = SearchSettings(max_trials=8, halving=True)

_CANCEL_INTERVAL_SECONDS = 0.1


def search_by_halving(
    split: TimeSplit,
    features: Sequence[str],
    settings: SearchSettings = DEFAULT_HALVING_SETTINGS,
) -> list[Model]:
    """Return a model for each started trial, sorted by latest validation MAE. The best is fitted to completion.

    A trial's ``standing`` is 'finished', 'dropped' or 'cancelled'. Once the time budget expires, no new trials
    start and running trials have their Spark jobs cancelled. Cancelled trials keep their latest metrics, if any.
    Only the first step of each model family's first trial and the final fit of the best trial ignore the budget.
    """
    spark = split.trips.sparkSession
    deadline = monotonic() + settings.budget_seconds
    trial_numbers = range(max(settings.max_trials, COMPULSORY_TRIALS))
    trials = active_trials = [
        _Trial(trial_number, split, features, settings.seed)
        for trial_number in trial_numbers
    ]

    def advance_trial(resource_units: int, tag: str, trial: _Trial) -> None:
        if trial.number < COMPULSORY_TRIALS and not trial.result:
            trial.advance(resource_units)
        elif monotonic() < deadline and trial.standing != "finished":
            with _cancellable(spark.sparkContext, tag):
                trial.advance(resource_units)

    with _cancel_jobs_after(spark.sparkContext, deadline) as tag:
        resource_units = 1
        while len(active_trials) > 1:
            map_concurrently(
                spark,
                partial(advance_trial, resource_units, tag),
                active_trials,
                settings.parallel_trials,
            )
            active_trials, resource_units = (
                sorted(active_trials, key=_Trial.rank)[
                    : math.ceil(len(active_trials) / 2)
                ],
                2 * resource_units,
            )

    # Adding trees can slightly increase validation error, so re-rank until the best trial is a finished one.
    while (best_trial := min(trials, key=_Trial.rank)).standing != "finished":
        best_trial.advance(math.inf)
    return [
        replace(trial.result, standing=trial.standing)
        for trial in sorted(trials, key=_Trial.rank)
        if trial.result
    ]


class _Trial:
    """A resumable fit and its most recently evaluated model."""

    def __init__(
        self, trial_number: int, split: TimeSplit, features: Sequence[str], seed: int
    ) -> None:
        self.number, self.standing = trial_number, None
        self.result: Model | None = None
        self._split = split
        self._features = tuple(features)
        self._settings = sample_hyperparameters(trial_number, seed)
        self._is_boosted = isinstance(self._settings, BoostSettings)

    def rank(self) -> tuple[float, int]:
        metrics = self.result and self.result.val_metrics
        return metrics.mae if metrics else math.inf, self.number

    def advance(self, resource_units: float) -> None:
        name = f"trial_{self.number}"
        family = "boosted" if self._is_boosted else "forest"
        start = monotonic()
        self.result = self.result or Model(
            name, family, self._features, settings=asdict(self._settings), fit_seconds=0
        )
        self.standing = "cancelled"
        self._fit.advance(
            resource_units
            * (self._settings.patience if self._is_boosted else TREES_PER_PART)
        )
        model = replace(
            self._fit.model(name),
            fit_seconds=self.result.fit_seconds + monotonic() - start,
        )
        (self.result,) = evaluate_models(
            repartition_for_parallelism(self._split.val), [model]
        )
        self.standing = "finished" if self._fit.finished else "dropped"

    @cached_property
    def _fit(self) -> Boosting | Forest:
        if self._is_boosted:
            return Boosting(
                self._split.train, self._split.val, self._features, self._settings
            )
        return Forest(self._split.train, self._features, self._settings)


@contextmanager
def _cancel_jobs_after(context: SparkContext, deadline: float) -> Iterator[str]:
    """Yield a job tag and cancel its jobs after the deadline. Cancellation repeats because a fit submits many jobs."""
    tag = f"search-{uuid.uuid4().hex}"
    stop_event = Event()

    def cancel_jobs() -> None:
        while not stop_event.wait(
            max(deadline - monotonic(), _CANCEL_INTERVAL_SECONDS)
        ):
            context.cancelJobsWithTag(tag)

    watchdog = Thread(target=cancel_jobs, daemon=True)
    watchdog.start()
    try:
        yield tag
    finally:
        stop_event.set()
        watchdog.join()


@contextmanager
def _cancellable(context: SparkContext, tag: str) -> Iterator[None]:
    """Tag this thread's Spark jobs and suppress the error raised if they are cancelled by that tag."""
    context.addJobTag(tag)
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if tag not in str(error):
            raise
    finally:
        context.removeJobTag(tag)
