"""Feature attribution reports for tree models, built from trips with Shapley values attached."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    element_at,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)

from tripclock.functions.clock import is_rush_hour
from tripclock.functions.labels import (
    AIRPORT_FLAT_RATE,
    SHORT_RATE_LABELS,
    STANDARD_RATE,
    decode_labels,
)
from tripclock.functions.numeric import log_target
from tripclock.models.model import Model
from tripclock.models.scoring import output_to_minutes, require_features
from tripclock.models.shapley import base_value, build_explanations_column
from tripclock.operators.quantiles import describe
from tripclock.operators.ranking import get_earliest_trips, rank_by
from tripclock.settings import TARGET
from tripclock.sources.folders import checkpoint

DEPENDENCE_FEATURES = ("trip_distance", "pickup_hour", "ratecodeid", "dolocationid")

# Sanity checks for a duration model, as (observed metric, comparison operator, reference value).
EXPECTED_EFFECTS = (
    ("distance_rank", "=", "1"),
    ("hour_rank", "<=", "5"),
    ("rush_hour_effect", ">", "other_hour_effect"),
    ("flat_rate_effect", ">", "standard_rate_effect"),
    ("airport_importance", ">", "0.2"),
    ("passenger_importance", "<", "0.5"),
)

ADDITIVITY_TOLERANCE = 1e-6
_ADDITIVITY_ERROR_EXPR = (
    "abs(model_output - aggregate(attributions, base_value, (total, x) -> total + x))"
)


def explain(trips: DataFrame, model: Model) -> DataFrame:
    """Add ``base_value``, ``attributions`` in the model's feature order, and ``model_output``."""
    require_features(trips, model)
    explained = trips.withColumns(
        {
            "base_value": lit(base_value(model)),
            "by_model": build_explanations_column([model]),
        }
    )
    return explained.selectExpr(*trips.columns, "base_value", "by_model.m0.*")


def explode_attributions(
    explained: DataFrame, model: Model, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per trip and ``feature``, with its ``feature_value`` and ``attribution``."""
    stack_args = [
        f"'{name}', double({name}), attributions[{i}]"
        for i, name in enumerate(model.features)
    ]
    return explained.selectExpr(
        *id_columns,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, feature_value, attribution)",
    )


def require_additive(explained: DataFrame) -> None:
    """Raise unless base value plus attributions matches the output within tolerance on every row."""
    max_error = explained.selectExpr(f"max({_ADDITIVITY_ERROR_EXPR})").first()[0]
    if max_error is not None and not max_error <= ADDITIVITY_TOLERANCE:
        raise ArithmeticError(
            f"attributions miss the model's output by up to {max_error}"
        )


def compute_additivity_error(trips: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute each model's maximum absolute error between its output and base value plus attributions."""
    model_structs = [
        struct(
            lit(model.name).alias("model_name"),
            lit("log_minutes" if model.log_transform else "minutes").alias(
                "output_unit"
            ),
            lit(base_value(model)).alias("base_value"),
            col(f"by_model.m{position}.*"),
        )
        for position, model in enumerate(models)
    ]
    total_abs_expr = "aggregate(attributions, 0D, (total, x) -> total + abs(x))"
    return (
        trips.select(build_explanations_column(models).alias("by_model"))
        .select(inline(array(*model_structs)))
        .groupBy("model_name", "output_unit")
        .agg(
            expr("count(*) AS trips"),
            expr("max(base_value) AS base_value"),
            expr("avg(model_output) AS mean_output"),
            expr(f"avg({total_abs_expr}) AS mean_total_abs"),
            expr(f"max({_ADDITIVITY_ERROR_EXPR}) AS max_gap"),
        )
    )


def importance(explained: DataFrame, model: Model) -> DataFrame:
    """Rank features by mean absolute attribution; ``trips`` is the number of trips explained."""
    means = (
        explode_attributions(explained, model)
        .groupBy("feature")
        .agg(
            expr("count(*) AS trips"),
            expr("avg(abs(attribution)) AS mean_abs_attribution"),
        )
    )
    return means.withColumn(
        "importance_rank", rank_by(desc("mean_abs_attribution"), "feature")
    )


def compute_shift_by_period(
    explained: DataFrame, baseline: DataFrame, model: Model, period_col: str
) -> DataFrame:
    """Compute attribution drift per period and feature, relative to the explained ``baseline`` trips.

    Summed over all features, a period's ``attribution_shift`` equals the change in mean model output.
    ``unexplained_shift`` is the remaining change in the mean label, in model output units.
    """
    label = log_target(col(TARGET)) if model.log_transform else col(TARGET)
    attributions = [
        col("attributions")[position] for position in range(len(model.features))
    ]
    agg_exprs = (
        count("*").alias("trips"),
        array(*[avg(F.abs(attribution)) for attribution in attributions]).alias(
            "sizes"
        ),
        array(*map(avg, attributions)).alias("effects"),
        avg(label - col("model_output")).alias("residual"),
    )
    baseline_stats = baseline.agg(*agg_exprs).first()
    position = col("position")
    baseline_importance, baseline_effect = (
        lit(baseline_stats[name]).cast("array<double>")[position]
        for name in ("sizes", "effects")
    )
    period_stats = explained.groupBy(period_col).agg(*agg_exprs)
    return period_stats.select(
        "*", posexplode(lit(list(model.features))).alias("position", "feature")
    ).select(
        period_col,
        "feature",
        "trips",
        col("sizes")[position].alias("importance"),
        baseline_importance.alias("baseline_importance"),
        (col("effects")[position] - baseline_effect).alias("attribution_shift"),
        (col("residual") - lit(baseline_stats.residual)).alias("unexplained_shift"),
    )


def compute_attribution_distribution(explained: DataFrame, model: Model) -> DataFrame:
    """Like :func:`explode_attributions`, adding a ``scaled_value`` min-max scaled to [0, 1] per feature."""
    ranges = explained.selectExpr(
        *[f"array(min({c}), max({c})) AS {c}" for c in model.features]
    ).first()
    stack_args = []
    for i, name in enumerate(model.features):
        min_value, max_value = ranges[name]
        has_variance = min_value != max_value
        scaled_expr = (
            f"({name} - {min_value!r}D) / {max_value - min_value!r}D"
            if has_variance
            else "double(NULL)"
        )
        stack_args.append(f"'{name}', double({name}), {scaled_expr}, attributions[{i}]")
    aliases = "feature, feature_value, scaled_value, attribution"
    return explained.selectExpr(
        "trip_id", f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({aliases})"
    )


def dependence(
    explained: DataFrame, model: Model, features: Sequence[str] = DEPENDENCE_FEATURES
) -> DataFrame:
    """Aggregate each given feature's attributions by feature value, floored to an integer bin."""
    return (
        explode_attributions(explained, model)
        .filter(col("feature").isin(*features))
        .groupBy("feature", floor("feature_value").alias("value_bin"))
        .agg(
            expr("count(*) AS trips"),
            expr("avg(attribution) AS mean_attribution"),
            expr("min(attribution) AS min_attribution"),
            expr("max(attribution) AS max_attribution"),
        )
    )


def by_rate_code(explained: DataFrame, model: Model) -> DataFrame:
    """Compute the mean ``ratecodeid`` attribution and mean predicted and actual minutes per rate code."""
    label = decode_labels(col("ratecodeid"), SHORT_RATE_LABELS, "Other").alias(
        "rate_label"
    )
    return explained.groupBy("ratecodeid", label).agg(
        count("*").alias("trips"),
        _mean_attribution(model, "ratecodeid"),
        avg(output_to_minutes(col("model_output"), model)).alias("mean_predicted_min"),
        avg(TARGET).alias("mean_actual_min"),
    )


def by_hour(explained: DataFrame, model: Model) -> DataFrame:
    """Compute the mean ``pickup_hour`` attribution and mean actual minutes per hour of day."""
    rush_hour_flag = is_rush_hour(col("pickup_hour")).alias("is_rush_hour")
    return explained.groupBy("pickup_hour", rush_hour_flag).agg(
        count("*").alias("trips"),
        _mean_attribution(model, "pickup_hour"),
        avg(TARGET).alias("mean_actual_min"),
    )


def by_airport(explained: DataFrame, model: Model) -> DataFrame:
    """Compare each feature's mean signed attribution between airport trips and standard trips."""
    segment_means = (
        explode_attributions(explained, model, ["is_airport_trip"])
        .groupBy("feature")
        .agg(
            expr("avg(IF(is_airport_trip = 1, attribution, NULL)) AS airport_mean"),
            expr("avg(IF(is_airport_trip = 0, attribution, NULL)) AS standard_mean"),
            expr("count_if(is_airport_trip = 1) AS airport_trips"),
            expr("count_if(is_airport_trip = 0) AS standard_trips"),
        )
    )
    return segment_means.withColumn(
        "airport_rank", rank_by(desc_nulls_last("airport_mean"), "feature")
    )


def check_expected_effects(
    importances: DataFrame, rate_codes: DataFrame, hours: DataFrame
) -> DataFrame:
    """Check :data:`EXPECTED_EFFECTS` against the three reports; a missing metric fails its check."""
    reports = importances.unionByName(rate_codes, True).unionByName(hours, True)
    metrics = reports.selectExpr(
        "max(importance_rank) FILTER (WHERE feature = 'trip_distance') AS distance_rank",
        "max(importance_rank) FILTER (WHERE feature = 'pickup_hour') AS hour_rank",
        "avg(mean_attribution) FILTER (WHERE is_rush_hour = 1) AS rush_hour_effect",
        "avg(mean_attribution) FILTER (WHERE is_rush_hour = 0) AS other_hour_effect",
        f"max(mean_attribution) FILTER (WHERE ratecodeid = {AIRPORT_FLAT_RATE}) AS flat_rate_effect",
        f"zeroifnull(max(mean_attribution) FILTER (WHERE ratecodeid = {STANDARD_RATE}))"
        " AS standard_rate_effect",
        "max(mean_abs_attribution) FILTER (WHERE feature = 'is_airport_trip') AS airport_importance",
        "max(mean_abs_attribution) FILTER (WHERE feature = 'passenger_count') AS passenger_importance",
    )
    checks = [
        f"{check_no}, double({observed}), double({reference}), ({observed} {op} {reference}) IS TRUE"
        for check_no, (observed, op, reference) in enumerate(EXPECTED_EFFECTS, start=1)
    ]
    aliases = "check_no, observed, compared_with, passed"
    results = metrics.selectExpr(
        f"stack({len(checks)}, {', '.join(checks)}) AS ({aliases})"
    )
    return results.selectExpr("*", "int(count_if(passed) OVER ()) AS checks_passed")


def pick_exemplars(scored: DataFrame) -> DataFrame:
    """Select the earliest short city trip and the earliest long airport trip, labelled in ``exemplar``.

    Short means below the first quartile of ``predicted_min``, and long means above the third. If no
    trip matches, fall back to the earliest or second-earliest trip overall, respectively.
    """
    scored = checkpoint(scored)
    q1, q3 = describe(scored, [], "predicted_min", {"q1": 0.25, "q3": 0.75}).first()
    conditions = {
        "short_city": expr(f"ratecodeid = {STANDARD_RATE} AND is_airport_trip = 0")
        & (col("trip_distance") < 2)
        & (col("predicted_min") < q1),
        "airport": expr(f"ratecodeid = {AIRPORT_FLAT_RATE} AND is_airport_trip = 1")
        & (col("predicted_min") > q3),
    }
    fallback_name = element_at(
        lit(list(conditions)), rank_by("pickup_datetime", "trip_id")
    )
    candidates = get_earliest_trips(scored, 2).withColumns(
        {"exemplar": fallback_name, "fits": lit(False)}
    )
    for name, condition in conditions.items():
        first_match = get_earliest_trips(scored.filter(condition), 1)
        candidates = candidates.union(
            first_match.withColumns({"exemplar": lit(name), "fits": lit(True)})
        )
    priority = rank_by(desc("fits"), within=["exemplar"])
    return (
        candidates.withColumn("choice", priority)
        .filter("choice = 1")
        .drop("choice", "fits")
    )


def build_waterfall(explained: DataFrame, model: Model, key: str) -> DataFrame:
    """Accumulate each row's attributions from base value to model output, largest magnitude first."""
    step_window = Window.partitionBy(key).orderBy(
        F.abs("attribution").desc(), "feature"
    )
    return explode_attributions(
        explained, model, [key, "trip_id", "base_value"]
    ).select(
        key,
        "feature",
        "trip_id",
        row_number().over(step_window).alias("step_no"),
        "feature_value",
        "attribution",
        (col("base_value") + F.sum("attribution").over(step_window)).alias(
            "running_output"
        ),
    )


def _mean_attribution(model: Model, feature: str) -> Column:
    return avg(col("attributions")[model.features.index(feature)]).alias(
        "mean_attribution"
    )
