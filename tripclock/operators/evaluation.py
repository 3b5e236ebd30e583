"""Evaluate models on labelled trips, scoring all models in a single scan."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from tripclock.functions.numeric import pct_change, residual
from tripclock.models.model import Metrics, Model
from tripclock.models.scoring import predicted_minutes, require_features
from tripclock.operators.ranking import rank_by
from tripclock.settings import TARGET

MEAN_BASELINE = "dummy_mean"


def with_residuals(trips: DataFrame, model: Model) -> DataFrame:
    """Add ``actual_min``, the model's ``predicted_min`` and their difference ``residual_min``."""
    require_features(trips, model)
    scored_df = trips.withColumns(
        {"actual_min": col(TARGET), "predicted_min": predicted_minutes(model)}
    )
    return scored_df.withColumn(
        "residual_min", residual(col("actual_min"), col("predicted_min"))
    )


def predict_by_model(
    trips: DataFrame, models: Sequence[Model], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per trip and model with ``model_name``, ``actual_min``, ``predicted_min`` and ``keep_cols``."""
    for model in models:
        require_features(trips, model)
    prediction_structs = [
        struct(
            lit(m.name).alias("model_name"), predicted_minutes(m).alias("predicted_min")
        )
        for m in models
    ]
    return trips.select(
        *keep_cols, col(TARGET).alias("actual_min"), inline(array(*prediction_structs))
    )


def compute_regression_metrics(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``trips``, ``mae``, ``rmse`` and ``r2`` per group; ``r2`` is null if the label is constant."""
    mse = "avg(pow(actual_min - predicted_min, 2))"
    r2 = f"IF(min(actual_min) < max(actual_min), 1 - try_divide({mse}, var_pop(actual_min)), NULL)"
    return predictions.groupBy(*keys).agg(
        expr("count(*) AS trips"),
        expr("avg(abs(actual_min - predicted_min)) AS mae"),
        expr(f"sqrt({mse}) AS rmse"),
        expr(f"{r2} AS r2"),
    )


def compute_split_metrics(holdout_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score the models and apply :func:`compute_regression_metrics` per ``model_name`` and ``split_name``."""
    predictions = predict_by_model(holdout_df, models, ["split_name"])
    return compute_regression_metrics(predictions, ["model_name", "split_name"])


def evaluate_models(holdout_df: DataFrame, models: Sequence[Model]) -> list[Model]:
    """Return the models with their validation and test metrics on ``holdout_df`` (``None`` for an empty split)."""
    aliased_models = [
        replace(model, name=str(index)) for index, model in enumerate(models)
    ]
    metrics = {
        (int(row.model_name), row.split_name): Metrics(
            row.mae, row.rmse, row.r2, row.trips
        )
        for row in compute_split_metrics(holdout_df, aliased_models).collect()
    }
    return [
        replace(
            model,
            val_metrics=metrics.get((i, "val")),
            test_metrics=metrics.get((i, "test")),
        )
        for i, model in enumerate(models)
    ]


def build_leaderboard(metrics: DataFrame, baseline: str = MEAN_BASELINE) -> DataFrame:
    """Add ``mae_vs_dummy``, ``mae_rank`` and ``is_best`` to the output of :func:`compute_split_metrics`.

    The best model is selected on validation error only.
    """
    name, mae = col("model_name"), col("mae")
    baseline_mae = F.max(when(name == baseline, mae)).over(
        Window.partitionBy("split_name")
    )
    val_sort_key = when(col("split_name") == "val", struct(mae, name))
    best_model_name = (
        F.min(val_sort_key).over(Window.partitionBy()).getField("model_name")
    )
    return metrics.withColumns(
        {
            "mae_vs_dummy": F.round(pct_change(mae, baseline_mae), 1),
            "mae_rank": rank_by(mae, name, within=["split_name"]),
            "is_best": name.eqNullSafe(best_model_name),
        }
    )


def aggregate_errors(scored_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``trips``, ``mae`` and signed ``mean_residual`` per group from :func:`with_residuals` output."""
    return scored_df.groupBy(*keys).agg(
        expr("count(*) AS trips"),
        expr("avg(abs(residual_min)) AS mae"),
        expr("avg(residual_min) AS mean_residual"),
    )
