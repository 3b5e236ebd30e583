"""Jobs that evaluate saved models on the held-out weeks of the model-ready trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, inline, lit, struct

from tripclock.frames import create_local_df, repartition_for_parallelism
from tripclock.functions.numeric import log_target
from tripclock.models import store
from tripclock.models.model import Model
from tripclock.models.runs import append_runs, read_runs
from tripclock.models.scoring import predicted_minutes
from tripclock.models.stopping import PATIENCE, find_stopping_round, compute_loss_curve
from tripclock.operators import evaluation
from tripclock.operators.histograms import compute_histogram
from tripclock.operators.ranking import get_earliest_trips, get_top_rows
from tripclock.operators.sampling import sample_exactly
from tripclock.plans.inputs import read_split
from tripclock.session import map_concurrently
from tripclock.settings import TARGET
from tripclock.sources.folders import checkpoint, resolve_output_dir
from tripclock.training.selection import RELOAD_TOLERANCE


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models on the validation and test weeks, and flag the best on validation."""
    holdout_df = read_split(spark, data_dir).held_out
    models = store.read_saved_models(spark, data_dir)
    return evaluation.build_leaderboard(
        evaluation.compute_split_metrics(
            repartition_for_parallelism(holdout_df), models
        )
    )


def error_by_hour(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the champion's test MAE and bias by pickup hour."""
    champion = store.load_current_champion(spark, data_dir, out_dir)
    scored_df = evaluation.with_residuals(
        repartition_for_parallelism(read_split(spark, data_dir).test), champion
    )
    return evaluation.aggregate_errors(scored_df, "pickup_hour")


def error_by_segment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the champion's test MAE and bias by rate code, borough, airport flag, weekday and distance."""
    champion = store.load_current_champion(spark, data_dir, out_dir)
    scored_df = evaluation.with_residuals(
        repartition_for_parallelism(read_split(spark, data_dir).test), champion
    )
    segment_columns = ["ratecodeid", "pu_borough_id", "is_airport_trip", "dayofweek"]
    segments_df = scored_df.select(
        "residual_min", *segment_columns, floor("trip_distance").alias("whole_miles")
    )
    keys = ["column_name", "code_value"]
    return evaluation.aggregate_errors(
        segments_df.unpivot("residual_min", None, *keys), *keys
    )


def largest_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top: int = 20
) -> DataFrame:
    """List the test trips with the champion's largest absolute errors, which often reveal bad labels."""
    champion = store.load_current_champion(spark, data_dir, out_dir)
    scored_df = evaluation.with_residuals(
        repartition_for_parallelism(read_split(spark, data_dir).test), champion
    )
    output_columns = [
        "trip_id",
        "pickup_datetime",
        "trip_distance",
        "actual_min",
        "predicted_min",
        "residual_min",
    ]
    return get_top_rows(
        scored_df.select(*output_columns), top, F.abs("residual_min").desc()
    )


def residual_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, bins: int = 100
) -> DataFrame:
    """Compute a histogram of the champion's residuals on the test week."""
    champion = store.load_current_champion(spark, data_dir, out_dir)
    scored_df = evaluation.with_residuals(
        repartition_for_parallelism(read_split(spark, data_dir).test), champion
    )
    return compute_histogram(
        checkpoint(scored_df.select("residual_min")), [], "residual_min", bins
    )


def predicted_actual_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 5_000
) -> DataFrame:
    """Draw a deterministic sample of test trips for plotting predicted against actual duration."""
    sample_df = sample_exactly(read_split(spark, data_dir).test, size)
    scored_df = evaluation.with_residuals(
        sample_df, store.load_current_champion(spark, data_dir, out_dir)
    )
    return scored_df.select("trip_id", "actual_min", "predicted_min", "residual_min")


def early_stopping_curve(
    spark: SparkSession, data_dir: str, patience: int = PATIENCE
) -> DataFrame:
    """Compute each saved boosted model's validation loss per round, up to its early-stopping round."""
    val_df = repartition_for_parallelism(read_split(spark, data_dir).val)

    def build_curve_rows(model: Model) -> list[tuple]:
        label = log_target(col(TARGET)) if model.log_transform else col(TARGET)
        losses = compute_loss_curve(
            val_df, model.features, label - model.base_score, model.trees
        )
        early_stop = find_stopping_round(losses, patience)
        return [
            (model.name, r, losses[r], r == early_stop.best_round)
            for r in range(early_stop.last_round + 1)
        ]

    boosted_models = [
        model
        for model in store.read_saved_models(spark, data_dir)
        if model.family == "boosted"
    ]
    rows = [
        row
        for curve in map_concurrently(spark, build_curve_rows, boosted_models)
        for row in curve
    ]
    return create_local_df(
        spark, rows, "model_name string, round_no int, val_mae double, is_best boolean"
    )


def record_run_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each saved model and append it to the run table once, with the challenger last."""
    out_dir = resolve_output_dir(spark, out_dir)
    holdout_df = repartition_for_parallelism(read_split(spark, data_dir).held_out)
    models = evaluation.evaluate_models(
        holdout_df, store.read_saved_models(spark, data_dir)
    )
    for is_challenger in (False, True):
        batch = [
            model
            for model in models
            if (model.standing == store.CHALLENGER) == is_challenger
        ]
        append_runs(
            spark, out_dir, {f"saved/{model.model_id}": model for model in batch}
        )

    runs_df = read_runs(spark, out_dir).filter("model_id IS NOT NULL")
    return runs_df.selectExpr(
        "model_id",
        "model_name",
        "tree_count",
        "int(try_cast(get_json_object(settings, '$.max_depth') AS double)) AS max_depth",
        "try_cast(get_json_object(settings, '$.learning_rate') AS double) AS learning_rate",
        *[
            f"{split}_{metric}"
            for split in ("val", "test")
            for metric in ("mae", "rmse", "r2")
        ],
    )


def model_reload_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and reload every model, then compare original and reloaded predictions on all test trips."""
    out_dir = resolve_output_dir(spark, out_dir)
    test_df = read_split(spark, data_dir).test
    models = store.read_saved_models(spark, data_dir)

    def save_and_reload(model: Model) -> Model:
        return store.load_model(
            spark, store.get_model_store(spark, out_dir, model.name).publish(model)
        )

    prediction_structs = [
        struct(
            lit(reloaded.name).alias("model_name"),
            lit(len(reloaded.features)).alias("feature_count"),
            lit(reloaded.log_transform).alias("log_transform"),
            predicted_minutes(original).alias("before"),
            predicted_minutes(reloaded).alias("after"),
        )
        for original, reloaded in zip(
            models, map_concurrently(spark, save_and_reload, models)
        )
    ]
    first_trip = get_earliest_trips(test_df, 1).select("trip_id").first()
    is_first = col("trip_id") == (first_trip.trip_id if first_trip else None)
    scored_df = repartition_for_parallelism(test_df).select(
        "trip_id",
        TARGET,
        is_first.alias("is_first"),
        inline(array(*prediction_structs)),
    )
    return scored_df.groupBy("model_name", "feature_count", "log_transform").agg(
        expr("count(*) AS trips"),
        expr("avg(after) AS mean_predicted_min"),
        expr("max(trip_id) FILTER (WHERE is_first) AS first_trip_id"),
        expr("max(after) FILTER (WHERE is_first) AS predicted_min"),
        expr(f"max({TARGET}) FILTER (WHERE is_first) AS actual_min"),
        expr(f"max(abs({TARGET} - after)) FILTER (WHERE is_first) AS abs_error_min"),
        expr(f"count_if(abs(before - after) > {RELOAD_TOLERANCE}) AS mismatches"),
    )
