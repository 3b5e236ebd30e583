"""Jobs that explain the champion's predictions with exact Shapley values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripclock.frames import repartition_for_parallelism
from tripclock.functions.clock import week_start
from tripclock.models.model import Model
from tripclock.models.scoring import predicted_minutes
from tripclock.models.store import load_current_champion, read_saved_models
from tripclock.operators import explanations
from tripclock.operators.sampling import sample_exactly
from tripclock.plans.inputs import read_labelled_live, read_split
from tripclock.sources.folders import (
    VersionedDirectory,
    checkpoint,
    join_path,
    resolve_output_dir,
)
from tripclock.sources.results import write_reports


def explain_champion_checklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the champion's explanation reports and check that it learned six expected effects.

    Distance is the most important feature; the hour is in the top five; rush hours contribute more
    than other hours; the airport flat rate contributes more than the standard rate; the airport
    flag is important; passenger count is not.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    attributions_df, champion = _explain_test_week(spark, data_dir, out_dir)
    attributions_df = checkpoint(attributions_df)
    explanations.require_additive(attributions_df)
    report_builders = {
        "importance": explanations.importance,
        "dependence": explanations.dependence,
        "rate_codes": explanations.by_rate_code,
        "hours": explanations.by_hour,
        "airport": explanations.by_airport,
    }
    versioned_dir = VersionedDirectory(spark, join_path(out_dir, "explanations"))
    report_dir = versioned_dir.next_folder()
    reports = write_reports(
        spark,
        report_dir,
        {
            name: partial(builder, attributions_df, champion)
            for name, builder in report_builders.items()
        },
    )
    versioned_dir.finish(report_dir)
    return explanations.check_expected_effects(
        reports["importance"], reports["rate_codes"], reports["hours"]
    )


def trip_attributions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain every test prediction as a base value plus one contribution per feature."""
    attributions_df, _ = _explain_test_week(spark, data_dir, out_dir)
    return attributions_df.select(
        "trip_id", "base_value", "attributions", "model_output"
    )


def attribution_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for every saved model and test trip that the attributions sum to the model output."""
    test_df = repartition_for_parallelism(read_split(spark, data_dir).test)
    return explanations.compute_additivity_error(
        test_df, read_saved_models(spark, data_dir)
    )


def global_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the champion's features by mean absolute attribution."""
    return explanations.importance(*_explain_test_week(spark, data_dir, out_dir)).drop(
        "trips"
    )


def sampled_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 5_000
) -> DataFrame:
    """Estimate the champion's feature importance cheaply from a deterministic sample of test trips."""
    champion = load_current_champion(spark, data_dir, out_dir)
    sample_df = sample_exactly(read_split(spark, data_dir).test, size)
    importance_df = explanations.importance(
        explanations.explain(sample_df, champion), champion
    )
    return importance_df.withColumnRenamed("trips", "sample_trips")


def attribution_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each test trip's feature values and attributions, to show each effect's direction."""
    return explanations.compute_attribution_distribution(
        *_explain_test_week(spark, data_dir, out_dir)
    )


def attribution_dependence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Show how the attributions of distance, hour, rate code and dropoff zone vary with their values."""
    return explanations.dependence(*_explain_test_week(spark, data_dir, out_dir))


def attribution_by_rate_code(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the attribution for each rate code, alongside predicted and actual duration."""
    return explanations.by_rate_code(*_explain_test_week(spark, data_dir, out_dir))


def attribution_by_hour(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the attribution for each hour of the day, alongside actual duration."""
    return explanations.by_hour(*_explain_test_week(spark, data_dir, out_dir))


def attribution_by_airport(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each feature's mean attribution on airport trips and on standard trips."""
    return explanations.by_airport(*_explain_test_week(spark, data_dir, out_dir))


def exemplar_waterfalls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build feature attribution waterfalls for a short city trip and a long airport trip."""
    champion = load_current_champion(spark, data_dir, out_dir)
    test_df = repartition_for_parallelism(read_split(spark, data_dir).test)
    exemplars_df = explanations.pick_exemplars(
        test_df.withColumn("predicted_min", predicted_minutes(champion))
    )
    return explanations.build_waterfall(
        explanations.explain(exemplars_df, champion), champion, "exemplar"
    )


def explain_weekly_shift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain how each live week's durations differ from the test week's, feature by feature.

    A large attribution shift indicates covariate shift: the trip mix has changed and the champion
    accounts for it. A large unexplained shift indicates concept drift: durations have changed for
    comparable trips, which only retraining can fix.
    """
    baseline_df, champion = _explain_test_week(spark, data_dir, out_dir)
    live_df = read_labelled_live(spark, data_dir).withColumn(
        "week_start", week_start(col("pickup_datetime"))
    )
    return explanations.compute_shift_by_period(
        explanations.explain(live_df, champion), baseline_df, champion, "week_start"
    )


def _explain_test_week(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, Model]:
    test_df = repartition_for_parallelism(read_split(spark, data_dir).test)
    champion = load_current_champion(spark, data_dir, out_dir)
    return explanations.explain(test_df, champion), champion
