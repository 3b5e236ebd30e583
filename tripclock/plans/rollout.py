"""Put the saved models in the shared champion folder, say which one serves, and move all jobs over to it."""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripclock.frames import create_local_df
from tripclock.functions.clock import timestamp_ntz_literal
from tripclock.models import store
from tripclock.models.succession import champion_before
from tripclock.plans.promote import hold_challenge
from tripclock.plans.score import score_raw_months, score_trips_batch
from tripclock.session import map_concurrently
from tripclock.sources.folders import (
    exists,
    join_path,
    resolve_output_dir,
    publish_text,
)
from tripclock.streaming.serving import score_request_stream
from tripclock.streaming.watch import monitor_windows_stream

CUTOVER = "2022-08-15 00:00"


def serving_model_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the published champions from their metadata, and mark the one that serves.

    In a new folder the saved champion is published first, and then the challenger if it is better.
    ``val_mae`` is the error that monitoring expects of a version.
    """
    shelf = _publish_saved_models(spark, data_dir, resolve_output_dir(spark, out_dir))
    models = {version: shelf.describe(version) for version in shelf.versions()}
    rows = [
        (
            number,
            m.name,
            m.family,
            m.trained_on,
            m.log_transform,
            len(m.features),
            m.val_metrics.mae,
        )
        for number, m in models.items()
    ]
    schema = (
        "version_no int, model_name string, model_family string, trained_on string,"
        " log_transform boolean, feature_count int, val_mae double"
    )
    return create_local_df(spark, rows, schema).withColumn(
        "serves", col("version_no") == max(models)
    )


def roll_out_champion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutover: str = CUTOVER,
) -> DataFrame:
    """Let a better challenger serve from ``cutover`` on, and compare four jobs before and after.

    The two streams change model at that time in their feeds. The two batch jobs score their whole
    input with each model. All of them find their model in the shared champion folder.
    """
    out_dir, moment = resolve_output_dir(spark, out_dir), datetime.fromisoformat(
        cutover
    )
    _publish_saved_models(spark, data_dir, out_dir, moment)
    streams = score_request_stream, monitor_windows_stream
    answers, windows = map_concurrently(
        spark, lambda job: job(spark, data_dir, out_dir), streams
    )

    def predictions(rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "count(predicted_min)", "avg(predicted_min)", "double(NULL)"
        )

    def errors(rows: DataFrame, trips: str) -> DataFrame:
        mae = f"try_divide(sum({trips} * mae), sum({trips}))"
        return rows.selectExpr(f"zeroifnull(sum({trips}))", "double(NULL)", mae)

    rows = []
    for phase, until, compare in (
        ("before", moment, operator.lt),
        ("after", None, operator.ge),
    ):
        received, started = (
            compare(col(time), timestamp_ntz_literal(moment))
            for time in ("received_at", "window_start")
        )
        figures = {
            score_trips_batch: predictions(
                score_trips_batch(spark, data_dir, out_dir, until)
            ),
            score_raw_months: errors(
                score_raw_months(spark, data_dir, out_dir, before=until), "scored_trips"
            ),
            score_request_stream: predictions(answers.filter(received)),
            monitor_windows_stream: errors(windows.filter(started), "trips"),
        }
        model = champion_before(spark, data_dir, out_dir, until)
        rows += [
            row.select(*map(lit, (job.__name__, phase, model.name)), "*")
            for job, row in figures.items()
        ]
    return reduce(DataFrame.union, rows).toDF(
        "job_name", "phase", "model_name", "scored", "mean_predicted_min", "mae"
    )


def _publish_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str, cutover: datetime | None = None
) -> store.ModelShelf:
    """Hold the challenge once per folder, and not at all where a model trained here serves already."""
    shelf = store.get_champion_store(spark, out_dir)
    receipt = join_path(out_dir, "challenge_winner.txt")
    versions = shelf.versions()
    if not versions:
        store.promote(shelf, store.load_current_champion(spark, data_dir))
    elif exists(spark, receipt) or shelf.describe(versions[-1]).model_id is None:
        return shelf
    publish_text(
        spark, receipt, hold_challenge(shelf, spark, data_dir, cutover).winner.name
    )
    return shelf
