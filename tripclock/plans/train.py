"""Jobs that split the feature table by time and train trip duration models."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from tripclock.frames import (
    distinct_values,
    create_local_df,
    repartition_for_parallelism,
)
from tripclock.functions.labels import FLEX_FARE_PAYMENT
from tripclock.functions.numeric import feature_array, log_target
from tripclock.models.boosting import (
    COMPACT,
    LEAFWISE,
    LIGHT,
    LOG_TARGET,
    BoostSettings,
    fit_boosted,
)
from tripclock.models.forest import ForestSettings, forest_importance
from tripclock.models.linear import Scaler, fit_linear, fit_mean
from tripclock.models.model import Model
from tripclock.models.scoring import model_output, predicted_minutes
from tripclock.models.store import (
    load_current_champion,
    load_model,
    get_model_store,
    read_nodes,
)
from tripclock.operators import explanations, target_encoding
from tripclock.operators.cleaning import filter_by_rules
from tripclock.operators.evaluation import compute_split_metrics
from tripclock.operators.features import get_available_features, with_calendar
from tripclock.operators.splitting import TimeSplit
from tripclock.plans.inputs import read_clean, read_split
from tripclock.plans.prepare import build_processed_trips
from tripclock.session import map_concurrently
from tripclock.settings import FEATURES, TARGET, CleaningLimits
from tripclock.sources.boroughs import numbering_of_trip_features
from tripclock.sources.folders import (
    VersionedDirectory,
    checkpoint,
    join_path,
    resolve_output_dir,
)
from tripclock.sources.results import write_table
from tripclock.training.selection import fit_trees, record_runs, with_provenance

FLEX_FARE_FEATURES = (
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "pickup_hour",
    "dayofweek",
)

_HELD_OUT_KEYS = ("trip_id", "split_name", f"{TARGET} AS actual_min")


def split_feature_matrix(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Assign each trip to train, val or test by pickup time, with its features in model input order."""
    trips_df = read_split(spark, data_dir).trips
    return trips_df.select(
        "trip_id",
        "split_name",
        feature_array(get_available_features(trips_df, features)).alias(
            "feature_values"
        ),
        TARGET,
        log_target(col(TARGET)).alias("log_duration"),
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cutoffs, sizes and label statistics of the three splits."""
    return read_split(spark, data_dir).summary()


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on the train split, save it for scoring, and standardize the features of all trips."""
    split = read_split(spark, data_dir).require_rows("train")
    scaler = Scaler.fit(split.train, get_available_features(split.trips))
    versioned_dir = VersionedDirectory(
        spark, join_path(resolve_output_dir(spark, out_dir), "scaler"), "scaler.json"
    )
    versioned_dir.finish(versioned_dir.next_folder(), scaler.to_json())
    return split.trips.select(
        "trip_id", "split_name", scaler.scaled().alias("scaled_values")
    )


def target_encode_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Target-encode zone IDs with out-of-fold mean durations and save the means for scoring."""
    split = read_split(spark, data_dir)
    zone_means = target_encoding.fit_zone_means(split.train)
    versioned_dir = VersionedDirectory(
        spark, join_path(resolve_output_dir(spark, out_dir), "zone_means")
    )
    write_table(
        target_encoding.select_scoring_means(zone_means), versioned_dir.next_folder()
    )
    encoded_df = target_encoding.encode_zones(
        target_encoding.with_fold(split.trips), zone_means
    )
    return encoded_df.select(
        "trip_id", "split_name", "fold_no", "pu_encoded", "do_encoded"
    )


def fit_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a baseline that predicts the training mean for every trip."""
    split = read_split(spark, data_dir).require_rows()
    model = fit_mean(split.train, features=())
    train_mean = lit(model.base_score).alias("predicted_min")
    return compute_split_metrics(split.held_out, [model]).select(
        "split_name", "trips", train_mean, "mae", "rmse"
    )


def fit_linear_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the linear baseline, then score the held-out trips with the reloaded model."""
    split = read_split(spark, data_dir).require_rows()
    return _save_and_predict(
        fit_linear(split.train, get_available_features(split.trips)), split, out_dir
    )


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit and save the random forest, then score the held-out trips with the reloaded model."""
    return _fit_tree_model(spark, data_dir, out_dir, settings, "random_forest")


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    top: int = 10,
) -> DataFrame:
    """Fit the random forest and return the ``top`` features ranked by importance."""
    split = read_split(spark, data_dir).require_rows("train")
    importances = forest_importance(
        split.train, get_available_features(split.trips), settings
    )
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    rows = [
        (rank, feature, importances[feature])
        for rank, feature in enumerate(ranked_features[:top], start=1)
    ]
    return create_local_df(
        spark, rows, "importance_rank int, feature string, importance double"
    )


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Fit and save boosted trees on duration in minutes with early stopping, then score the held-out trips."""
    return _fit_tree_model(spark, data_dir, out_dir, settings, "boosted_raw")


def fit_boosted_log_target(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = LOG_TARGET,
) -> DataFrame:
    """Fit and save boosted trees on the log-transformed target, then predict held-out durations in minutes."""
    return _fit_tree_model(spark, data_dir, out_dir, settings, "boosted_log")


def fit_boosted_compact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = COMPACT,
) -> DataFrame:
    """Fit and save shallow boosted trees without row subsampling, then score the held-out trips."""
    return _fit_tree_model(spark, data_dir, out_dir, settings, "boosted_compact")


def fit_leafwise_regularized(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = LEAFWISE,
) -> DataFrame:
    """Fit leaf-wise boosted trees with L1 and L2 regularization and return the saved model's nodes.

    The run is logged in ``runs/``. Rerunning with the same ``out_dir`` resumes an interrupted fit.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    split = read_split(spark, data_dir).require_rows()
    model = fit_trees(
        split,
        get_available_features(split.trips),
        settings,
        "boosted_leafwise",
        out_dir,
    )
    record_runs(split, [model], out_dir, numbering_of_trip_features(spark, data_dir))
    model_store = get_model_store(spark, out_dir, model.name)
    base_score = model_store.describe(model_store.versions()[-1]).base_score
    return read_nodes(spark, model_store.latest_folder()).withColumn(
        "base_score", lit(base_score)
    )


def fit_with_zone_encoding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = LIGHT,
) -> DataFrame:
    """Compare boosted models fitted with and without zone target encoding.

    Both runs are logged in the run table, and the encoded model is saved with its zone means.
    """
    split = read_split(spark, data_dir).require_rows()
    zone_means = target_encoding.fit_zone_means(split.train)
    base_features = get_available_features(split.trips)
    feature_sets = {
        "boosted_plain_zones": base_features,
        "boosted_encoded_zones": [
            target_encoding.ENCODED_COLUMNS.get(name, name) for name in base_features
        ],
    }
    split = replace(
        split,
        trips=target_encoding.encode_zones(
            target_encoding.with_fold(split.trips), zone_means
        ),
    )
    models = map_concurrently(
        spark,
        lambda name: fit_trees(split, feature_sets[name], settings, name),
        feature_sets,
    )
    tables = {
        "boosted_encoded_zones": {
            "zone_means": target_encoding.select_scoring_means(zone_means)
        }
    }
    record_runs(split, models, resolve_output_dir(spark, out_dir), tables=tables)
    predictions = dict(
        zip(["plain_min", "encoded_min"], map(predicted_minutes, models))
    )
    return (
        repartition_for_parallelism(split.held_out)
        .withColumns(predictions)
        .selectExpr(*_HELD_OUT_KEYS, *predictions)
    )


def prune_weak_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = LIGHT,
    min_importance: float = 0.5,
) -> DataFrame:
    """Measure the accuracy impact of dropping the champion's low-importance features.

    Importance is the mean absolute attribution on the validation split; the top feature is always kept.
    One boosted model is fitted on all features and one on the selected subset. Both are saved and
    logged; the champion is unchanged.
    """
    split = read_split(spark, data_dir).require_rows()
    champion = load_current_champion(spark, data_dir, out_dir)
    importance_df = explanations.importance(
        explanations.explain(repartition_for_parallelism(split.val), champion), champion
    )
    is_important = (col("mean_abs_attribution") >= min_importance) | (
        col("importance_rank") == 1
    )
    selected = distinct_values(importance_df.filter(is_important), "feature")
    features = get_available_features(split.trips)
    feature_sets = {
        "boosted_full": features,
        "boosted_pruned": [name for name in features if name in selected],
    }
    models = map_concurrently(
        spark,
        lambda name: fit_trees(split, feature_sets[name], settings, name),
        feature_sets,
    )
    record_runs(split, models, resolve_output_dir(spark, out_dir), champion.boroughs)
    return repartition_for_parallelism(split.held_out).select(
        "trip_id",
        "split_name",
        lit(",".join(sorted(set(features) - set(selected)))).alias("dropped_features"),
        col(TARGET).alias("actual_min"),
        *[
            predicted_minutes(model).alias(name)
            for name, model in zip(("full_min", "pruned_min"), models)
        ],
    )


def fit_flex_fare_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = replace(LIGHT, max_depth=4, log_target=True),
    limits: CleaningLimits = CleaningLimits(),
) -> DataFrame:
    """Fit and save a model for flex-fare trips, which lack a rate code and a passenger count."""
    in_month_df = read_clean(spark, data_dir, limits, through="month")
    valid_df = filter_by_rules(in_month_df, ["duration", "distance"], limits)
    flex_fare_df = with_calendar(
        valid_df.filter(col("payment_type") == FLEX_FARE_PAYMENT)
    )
    # The segment is only a few percent of the table, so checkpoint it to avoid repeated full scans.
    segment_df = checkpoint(
        flex_fare_df.selectExpr(
            "trip_id", "pickup_datetime", *FLEX_FARE_FEATURES, TARGET
        ).dropna()
    )
    split = TimeSplit.of(segment_df)
    if not split.sizes()["train"]:
        return split.train.selectExpr(*_HELD_OUT_KEYS, "double(NULL) AS predicted_min")
    model = fit_trees(split, FLEX_FARE_FEATURES, settings, "boosted_flex_fare")
    return _save_and_predict(model, split, out_dir).drop("predicted_log", "best_round")


def multi_month_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = replace(LIGHT, max_rounds=60),
) -> DataFrame:
    """Run an expanding-window backtest, scoring each month with a model fitted on all earlier months.

    There is no validation set for early stopping, so each model trains for ``max_rounds`` rounds.
    """
    processed_df = build_processed_trips(spark, data_dir, out_dir)

    def backtest_month(month: str) -> DataFrame:
        train_df = processed_df.filter(col("file_month") < month)
        train_count, train_mean = train_df.agg(count("*"), avg(TARGET)).first()
        model = fit_boosted(train_df, None, FEATURES, settings, f"before_{month}")
        return processed_df.filter(col("file_month") == month).select(
            "trip_id",
            "file_month",
            lit(train_count),
            lit(train_mean),
            TARGET,
            predicted_minutes(model),
        )

    schema = (
        "trip_id bigint, file_month string, train_trips bigint,"
        " baseline_min double, actual_min double, predicted_min double"
    )
    monthly_predictions = map_concurrently(
        spark, backtest_month, distinct_values(processed_df, "file_month")[1:]
    )
    return reduce(
        DataFrame.union, monthly_predictions, create_local_df(spark, [], schema)
    )


def _fit_tree_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: ForestSettings | BoostSettings,
    name: str,
) -> DataFrame:
    split = read_split(spark, data_dir).require_rows()
    model = fit_trees(
        split, get_available_features(split.trips), settings, name, out_dir
    )
    return _save_and_predict(model, split, out_dir)


def _save_and_predict(
    fitted_model: Model, split: TimeSplit, out_dir: str | None
) -> DataFrame:
    """Save and reload the model before scoring the held-out trips, so predictions reflect the saved artifact."""
    spark = split.trips.sparkSession
    model_store = get_model_store(
        spark, resolve_output_dir(spark, out_dir), fitted_model.name
    )
    model = load_model(spark, model_store.publish(with_provenance(fitted_model, split)))
    output_cols = {"predicted_min": predicted_minutes(model)}
    if model.log_transform:
        output_cols["predicted_log"] = model_output(model)
    if model.best_round is not None:
        output_cols["best_round"] = lit(model.best_round)
    return (
        repartition_for_parallelism(split.held_out)
        .withColumns(output_cols)
        .selectExpr(*_HELD_OUT_KEYS, *output_cols)
    )
