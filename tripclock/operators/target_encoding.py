"""Target-encode zone ids, which are unordered categories, as each zone's mean trip duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, dayofmonth, expr, lit, when

from tripclock.frames import broadcast_if_small
from tripclock.functions.labels import decode_labels
from tripclock.operators.zones import SIDES
from tripclock.settings import TARGET
from tripclock.sources.folders import checkpoint

FOLDS = 5
NO_FOLD = -1
ENCODED_COLUMNS = {f"{side}locationid": f"{side}_encoded" for side in SIDES}


def with_fold(trips: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Assign training rows a ``fold_no`` by day of the month, so trips on the same day share a fold."""
    fold = dayofmonth("pickup_datetime") % num_folds
    return trips.withColumn("fold_no", when(col("split_name") == "train", fold))


def fit_zone_means(train_df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Compute the out-of-fold ``mean_min`` per ``side``, ``locationid`` and ``left_out_fold`` in one scan.

    When ``left_out_fold`` is :data:`NO_FOLD`, the mean includes every fold. A null ``locationid``
    marks the fallback, the global mean over all zones.
    """
    fold_totals_df = (
        with_fold(train_df, num_folds)
        .unpivot(["fold_no", TARGET], list(ENCODED_COLUMNS), "side", "locationid")
        .groupBy("side", "locationid", "fold_no")
        .agg(F.sum(TARGET).alias("minutes"), count("*").alias("trips"))
    )
    out_of_fold_df = (
        fold_totals_df.withColumn(
            "left_out_fold", expr(f"explode(sequence({NO_FOLD}, {num_folds - 1}))")
        )
        .filter("left_out_fold != fold_no")
        .withColumn(
            "locationid", expr("explode(array_distinct(array(locationid, NULL)))")
        )
    )
    means_df = out_of_fold_df.groupBy("side", "locationid", "left_out_fold").agg(
        expr("sum(minutes) / sum(trips) AS mean_min")
    )
    return checkpoint(means_df)


def select_scoring_means(zone_means_df: DataFrame) -> DataFrame:
    """Return the means over the full training set, which are the ones to save for scoring new trips."""
    return zone_means_df.filter(col("left_out_fold") == NO_FOLD)


def encode_zones(trips: DataFrame, zone_means_df: DataFrame) -> DataFrame:
    """Add ``pu_encoded`` and ``do_encoded``, using out-of-fold means for rows with a ``fold_no``."""
    fold = (
        coalesce("fold_no", lit(NO_FOLD))
        if "fold_no" in trips.columns
        else lit(NO_FOLD)
    )
    lookup_df = broadcast_if_small(zone_means_df)
    global_means_df = lookup_df.filter("locationid IS NULL AND side = 'pulocationid'")
    fallback_by_fold = dict(
        global_means_df.select("left_out_fold", "mean_min").collect()
    )
    fallback = decode_labels(col("left_out_fold"), fallback_by_fold)

    encoded_df = trips.withColumn("left_out_fold", fold)
    for zone_column, encoded_column in ENCODED_COLUMNS.items():
        means_df = lookup_df.filter(col("side") == zone_column).selectExpr(
            f"locationid AS {zone_column}",
            "left_out_fold",
            f"mean_min AS {encoded_column}",
        )
        encoded_df = encoded_df.join(means_df, [zone_column, "left_out_fold"], "left")
        encoded_df = encoded_df.withColumn(
            encoded_column, coalesce(encoded_column, fallback)
        )
    return encoded_df.selectExpr(*trips.columns, *ENCODED_COLUMNS.values())
