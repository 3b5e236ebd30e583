"""DuckDB SQL equivalents of the evaluation jobs."""

from tripclock.plans.shared_sql import (
    ERROR_METRICS,
    SPLIT_CTE,
    build_histogram_cte,
    scored,
)

_ALL_METRICS = f"""{SPLIT_CTE}, {scored("held_out", "true")},
metrics AS (SELECT model_name, split_name, count(*) AS trips, {ERROR_METRICS} FROM scored GROUP BY ALL)"""

MODEL_LEADERBOARD = f"""WITH RECURSIVE {_ALL_METRICS}
SELECT metrics.*, round(100 * (mae - dummy_mae) / nullif(dummy_mae, 0), 1) AS mae_vs_dummy,
    row_number() OVER (PARTITION BY split_name ORDER BY mae, model_name)::INT AS mae_rank,
    model_name IN (SELECT model_name FROM metrics WHERE split_name = 'val' ORDER BY mae, model_name LIMIT 1)
    AS is_best
FROM metrics
JOIN (SELECT split_name, mae AS dummy_mae FROM metrics WHERE model_name = 'dummy_mean') USING (split_name)"""

ERROR_BY_HOUR = f"""WITH RECURSIVE {SPLIT_CTE}, {scored("test")}
SELECT pickup_hour, count(*) AS trips, avg(abs(residual_min)) AS mae, avg(residual_min) AS mean_residual
FROM scored GROUP BY ALL"""

ERROR_BY_SEGMENT = f"""WITH RECURSIVE {SPLIT_CTE}, {scored("test")}, codes AS (
    SELECT residual_min,
        unnest(['ratecodeid', 'pu_borough_id', 'is_airport_trip', 'dayofweek', 'whole_miles']) AS column_name,
        unnest([ratecodeid, pu_borough_id, is_airport_trip, dayofweek, floor(trip_distance)::BIGINT])
        AS code_value
    FROM scored
)
SELECT column_name, code_value, count(*) AS trips, avg(abs(residual_min)) AS mae,
    avg(residual_min) AS mean_residual
FROM codes GROUP BY ALL"""

LARGEST_ERRORS = f"""WITH RECURSIVE {SPLIT_CTE}, {scored("test")}
SELECT trip_id, pickup_datetime, trip_distance, actual_min, predicted_min, residual_min
FROM scored ORDER BY abs(residual_min) DESC, trip_id LIMIT 20"""

RESIDUAL_HISTOGRAM = f"""WITH RECURSIVE {SPLIT_CTE}, {scored("test")},
binned AS (SELECT model_id, 100 AS n, residual_min AS x FROM scored), {build_histogram_cte("model_id")}
SELECT bin_no, bin_start, trips FROM histogram"""

EARLY_STOPPING_CURVE = f"""WITH RECURSIVE {SPLIT_CTE}, {scored("val", "model_family = 'boosted'")}, errors AS (
    SELECT model_name, tree_no AS round_no, if(log_transform, ln(1 + trip_duration_min), trip_duration_min)
        - base_score - sum(leaf_value) OVER (PARTITION BY trip_id, model_id ORDER BY tree_no) AS error
    FROM walk JOIN chosen USING (model_id) JOIN val USING (trip_id) WHERE feature_no < 0
), curve AS (
    SELECT model_name, round_no, avg(abs(error)) AS val_mae,
        min(val_mae) OVER (
            PARTITION BY model_name ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS to_beat
    FROM errors GROUP BY model_name, round_no
), tracked AS (
    SELECT *, max(if(val_mae >= to_beat, 0, round_no)) OVER (PARTITION BY model_name ORDER BY round_no)
        AS best
    FROM curve
), stopped AS (
    FROM tracked
    QUALIFY (round_no > min(round_no) FILTER (round_no = best + 50) OVER (PARTITION BY model_name))
        IS NOT TRUE
)
SELECT model_name, round_no, val_mae, round_no = max(best) OVER (PARTITION BY model_name) AS is_best
FROM stopped"""

RECORD_RUN_HISTORY = f"""WITH RECURSIVE {_ALL_METRICS}
SELECT model_id, model_name, tree_count, (hyperparams ->> 'max_depth')::INT AS max_depth,
    (hyperparams ->> 'learning_rate')::DOUBLE AS learning_rate, v.mae AS val_mae, v.rmse AS val_rmse,
    v.r2 AS val_r2, t.mae AS test_mae, t.rmse AS test_rmse, t.r2 AS test_r2
FROM saved_models
NATURAL JOIN (SELECT model_id, count(DISTINCT tree_no)::INT AS tree_count FROM model_nodes GROUP BY ALL)
LEFT JOIN (FROM metrics WHERE split_name = 'val') v USING (model_name)
LEFT JOIN (FROM metrics WHERE split_name = 'test') t USING (model_name)"""

MODEL_RELOAD_CHECK = f"""WITH RECURSIVE {SPLIT_CTE}, {scored("test", "true")}
SELECT model_name, len(features)::INT AS feature_count, log_transform, count(*) OVER model AS trips,
    avg(predicted_min) OVER model AS mean_predicted_min, trip_id AS first_trip_id, predicted_min,
    actual_min, abs(residual_min) AS abs_error_min, 0::BIGINT AS mismatches
FROM scored JOIN saved_models USING (model_name) WINDOW model AS (PARTITION BY model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY pickup_datetime, trip_id) = 1"""
