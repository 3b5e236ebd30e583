"""DuckDB reference queries for the splitting, scaling and encoding jobs."""

from tripclock.plans.shared_sql import FEATURE_ARRAY, SPLIT_CTE
from tripclock.settings import FEATURES

SPLIT_FEATURE_MATRIX = f"""WITH {SPLIT_CTE}
SELECT trip_id, split_name, {FEATURE_ARRAY} AS feature_values, trip_duration_min,
    ln(1 + trip_duration_min) AS log_duration
FROM split"""

SPLIT_SUMMARY = f"""WITH {SPLIT_CTE}
SELECT split_name, latest - to_days(CASE split_name WHEN 'train' THEN 14 WHEN 'val' THEN 7 ELSE 0 END)
    AS ends_at, count(*) AS trips, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    avg(trip_duration_min) AS mean_min, median(trip_duration_min) AS median_min,
    stddev_samp(trip_duration_min) AS stddev_min, min(trip_duration_min) AS shortest_min,
    max(trip_duration_min) AS longest_min, ln(1 + shortest_min) AS shortest_log,
    ln(1 + longest_min) AS longest_log
FROM split GROUP BY split_name, latest"""

_SCALED = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM train))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM train)"""
    for name in FEATURES
)

STANDARDIZE_FEATURES = f"WITH {SPLIT_CTE} SELECT trip_id, split_name, [{_SCALED}] AS scaled_values FROM split"

_TEACHERS = "SELECT sum(minutes) / sum(n) FROM teachers t WHERE t.fold_no IS DISTINCT FROM f.fold_no"

TARGET_ENCODE_ZONES = f"""WITH {SPLIT_CTE},
folded AS (SELECT *, if(split_name = 'train', day(pickup_datetime) % 5, NULL)::INT AS fold_no FROM split),
teachers AS (
    SELECT fold_no, pulocationid, dolocationid, sum(trip_duration_min) AS minutes, count(*) AS n
    FROM folded WHERE split_name = 'train' GROUP BY ALL
)
SELECT trip_id, split_name, fold_no,
    coalesce(({_TEACHERS} AND t.pulocationid = f.pulocationid), ({_TEACHERS})) AS pu_encoded,
    coalesce(({_TEACHERS} AND t.dolocationid = f.dolocationid), ({_TEACHERS})) AS do_encoded
FROM folded f"""

FIT_MEAN_BASELINE = f"""WITH {SPLIT_CTE}
SELECT split_name, count(*) AS trips, predicted_min, avg(abs(trip_duration_min - predicted_min)) AS mae,
    sqrt(avg((trip_duration_min - predicted_min) ^ 2)) AS rmse
FROM (SELECT *, (SELECT avg(trip_duration_min) FROM train) AS predicted_min FROM held_out) GROUP BY ALL"""
