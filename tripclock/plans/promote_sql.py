"""DuckDB reference queries for the champion/challenger comparison and the retraining split."""

from tripclock.plans.shared_sql import (
    ERROR_METRICS,
    FEATURE_TABLE_COLUMNS,
    LIVE_CTE,
    SPLIT_CTE,
    scored,
)

COMPARE_CHALLENGER = f"""WITH RECURSIVE {SPLIT_CTE}, {scored("val", "true")}, figures AS (
    SELECT *, max(mae) FILTER (standing = 'champion') OVER () AS champion_mae,
        max(mae) FILTER (standing = 'challenger') OVER () < champion_mae AS won
    FROM saved_models LEFT JOIN (SELECT model_id, {ERROR_METRICS} FROM scored GROUP BY ALL) USING (model_id)
)
SELECT model_name, standing, mae, rmse, r2,
    round(100 * (mae - champion_mae) / nullif(champion_mae, 0), 2) AS vs_champion_pct,
    standing = if(won, 'challenger', 'champion') AS serves
FROM figures"""

RETRAINING_SPLIT = f"""WITH RECURSIVE {LIVE_CTE}, plausible AS (
    FROM live WHERE trip_distance > 0 AND trip_distance <= 50 AND passenger_count BETWEEN 1 AND 6
), history AS (
    SELECT {FEATURE_TABLE_COLUMNS} FROM plausible
    UNION ALL SELECT {FEATURE_TABLE_COLUMNS} FROM trip_features ANTI JOIN plausible USING (trip_id)
), {SPLIT_CTE.replace("trip_features", "history")}, {scored("val")}
SELECT (SELECT count(*) FROM train) AS train_trips, count(*) AS val_trips,
    avg(abs(residual_min)) AS champion_mae,
    avg(abs(actual_min - (SELECT avg(trip_duration_min) FROM train))) AS train_mean_mae
FROM scored"""
