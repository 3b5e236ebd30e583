"""Fit the standard candidate models, compare them on a time-based split, and promote the best."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from time import monotonic

from pyspark.sql import DataFrame

from tripclock.frames import repartition_for_parallelism
from tripclock.models.boosting import COMPACT, LOG_TARGET, BoostSettings, fit_boosted
from tripclock.models.forest import ForestSettings, fit_forest
from tripclock.models.linear import fit_linear, fit_mean
from tripclock.models.model import Model
from tripclock.models.runs import append_runs
from tripclock.models.scoring import predicted_minutes
from tripclock.models.store import (
    get_champion_store,
    load_model,
    get_model_store,
    promote,
)
from tripclock.operators.evaluation import evaluate_models
from tripclock.operators.features import get_available_features
from tripclock.operators.ranking import get_earliest_trips
from tripclock.operators.splitting import TimeSplit
from tripclock.session import map_concurrently, run_concurrently
from tripclock.settings import FEATURES, HOLDOUT_DAYS
from tripclock.sources.folders import join_path

RELOAD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CandidateModels:
    """Models to compare alongside the mean and linear baselines. Set a model to ``None`` to skip it.

    All models are fitted concurrently. Boosting is the slowest, running thousands of short sequential jobs,
    so the forest fits one batch of trees at a time to leave cores free for it.
    """

    features: tuple[str, ...] = FEATURES
    holdout_days: int = HOLDOUT_DAYS
    random_forest: ForestSettings | None = ForestSettings(parts_at_once=1)
    boosted_raw: BoostSettings | None = BoostSettings()
    boosted_log: BoostSettings | None = LOG_TARGET
    boosted_compact: BoostSettings | None = COMPACT


def fit_trees(
    split: TimeSplit,
    features: Sequence[str],
    settings: ForestSettings | BoostSettings,
    name: str,
    out_dir: str | None = None,
) -> Model:
    """Fit a random forest or boosted model, depending on ``settings``, and record the fit time.

    If ``out_dir`` is set, boosting checkpoints its rounds in the ``fits/`` subdirectory and resumes from there.
    """
    if isinstance(settings, ForestSettings):
        return time_fit(lambda: fit_forest(split.train, features, settings, name))
    checkpoint_dir = out_dir and join_path(out_dir, "fits", name)
    return time_fit(
        lambda: fit_boosted(
            split.train, split.val, features, settings, name, checkpoint_dir
        )
    )


def time_fit(fit_fn: Callable[[], Model]) -> Model:
    """Call ``fit_fn`` and return its model with ``fit_seconds`` set to the elapsed time."""
    start = monotonic()
    return replace(fit_fn(), fit_seconds=monotonic() - start)


def with_provenance(
    model: Model, split: TimeSplit, boroughs: Sequence[str] = ()
) -> Model:
    """Return a copy of the model with its training month, split cutoffs and borough encoding."""
    return replace(
        model,
        trained_on=f"{split.ends['train']:%Y-%m}",
        cutoffs={name: end.isoformat() for name, end in split.ends.items()},
        boroughs=tuple(boroughs),
    )


def record_runs(
    split: TimeSplit,
    models: Sequence[Model],
    out_dir: str,
    boroughs: Sequence[str] = (),
    tables: Mapping[str, Mapping[str, DataFrame]] | None = None,
) -> list[Model]:
    """Evaluate and save newly fitted models, and append their runs to the run table.

    ``tables`` maps a model name to the lookup tables to save with that model.
    """
    spark = split.trips.sparkSession
    evaluated_models = evaluate_models(
        repartition_for_parallelism(split.held_out),
        [with_provenance(m, split, boroughs) for m in models],
    )

    def publish_model(model: Model) -> str:
        return get_model_store(spark, out_dir, model.name).publish(
            model, (tables or {}).get(model.name)
        )

    append_runs(
        spark,
        out_dir,
        dict(
            zip(
                map_concurrently(spark, publish_model, evaluated_models),
                evaluated_models,
            )
        ),
    )
    return evaluated_models


def train_and_select(
    trips_df: DataFrame,
    out_dir: str,
    candidates: CandidateModels = CandidateModels(),
    boroughs: Sequence[str] = (),
) -> list[Model]:
    """Fit and record the candidate models, promote the best, and return them sorted by validation MAE."""
    spark = trips_df.sparkSession
    features = get_available_features(trips_df, candidates.features)
    split = TimeSplit.of(trips_df, candidates.holdout_days).require_rows()
    fit_tasks = [
        partial(fit_trees, split, features, settings, name, out_dir)
        for name, settings in vars(candidates).items()
        if isinstance(settings, ForestSettings | BoostSettings)
    ]
    fit_tasks += [
        partial(fit_fn, split.train, features) for fit_fn in (fit_mean, fit_linear)
    ]
    fitted_models = run_concurrently(spark, *fit_tasks)

    models = record_runs(split, fitted_models, out_dir, boroughs)
    models.sort(key=lambda model: (model.val_metrics.mae, model.name))
    best_model = models[0].chosen_from(models)
    model_dir = promote(get_champion_store(spark, out_dir), best_model)
    _check_reloaded_prediction(
        best_model, load_model(spark, model_dir), get_earliest_trips(split.test, 1)
    )
    return models


def _check_reloaded_prediction(
    original: Model, reloaded: Model, sample_df: DataFrame
) -> None:
    before, after = sample_df.select(
        predicted_minutes(original), predicted_minutes(reloaded)
    ).first()
    if abs(before - after) > RELOAD_TOLERANCE:
        raise RuntimeError(
            f"{original.name} predicted {before} before saving but {after} after"
        )
