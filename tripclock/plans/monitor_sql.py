"""DuckDB SQL reference queries for the monitoring jobs."""

from tripclock.plans.shared_sql import CHAMPION_MAE, LIVE_CTE, build_drift_cte, scored
from tripclock.settings import FEATURES

_DAY = "pickup_datetime::DATE"
_WEEK = "date_trunc('week', pickup_datetime)::DATE"

FEATURE_DRIFT_REPORT = f"""WITH {LIVE_CTE}, {build_drift_cte("live")}
SELECT feature, drift_score, coalesce(drift_score > 0.1, false) AS drifted,
    100 * avg(drifted::INT) OVER () AS drifted_pct, drifted_pct > 30 AS dataset_drift
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN drift USING (feature)"""

DAILY_DRIFT_SHARE = f"""WITH {LIVE_CTE}, {build_drift_cte("complete", _DAY, "isodow(pickup_datetime)")}
SELECT period AS pickup_date, trips, drifted_features, drifted_names,
    coalesce(drifted_features >= 4, false) AS dataset_drift
FROM (SELECT {_DAY} AS period, count(*) AS trips FROM complete GROUP BY ALL)
LEFT JOIN drifted USING (period)"""

DAILY_DRIFT_SCORES = f"""WITH {LIVE_CTE}, {build_drift_cte("complete", _DAY, "isodow(pickup_datetime)")}
SELECT period AS pickup_date, feature, drift_score FROM drift"""

DAILY_MAE_DEGRADATION = f"""WITH RECURSIVE {LIVE_CTE}, {scored("live")}
SELECT *, 100 * (mae - reference_mae) / reference_mae AS degradation_pct, degradation_pct > 15 AS degraded
FROM (
    SELECT {_DAY} AS pickup_date, count(*) AS trips, avg(abs(residual_min)) AS mae,
        {CHAMPION_MAE} AS reference_mae
    FROM scored GROUP BY pickup_date
)"""

WEEKLY_RETRAIN_DECISION = f"""WITH RECURSIVE {LIVE_CTE}, {scored("live")}, {build_drift_cte("live", _WEEK)}, weeks AS (
    SELECT {_WEEK} AS period, count(*) AS trips,
        100 * (avg(abs(residual_min)) / {CHAMPION_MAE} - 1) AS degradation_pct
    FROM scored GROUP BY period
)
SELECT period AS week_start, trips, drifted_features, degradation_pct,
    drifted_features >= 4 OR degradation_pct > 15 AS retrain,
    CASE WHEN drifted_features >= 4 THEN if(degradation_pct > 15, 'both', 'drift')
         ELSE if(degradation_pct > 15, 'mae', 'none') END AS reason
FROM weeks JOIN drifted USING (period)"""

REPORT_DELAYS = f"""WITH {LIVE_CTE}
SELECT {_WEEK} AS week_start, count(*) AS trips, median(x) AS median_min, quantile_cont(x, 0.95) AS p95_min,
    quantile_cont(x, 0.99) AS p99_min, max(x) AS longest_min
FROM (SELECT *, (epoch_us(reported_at) - epoch_us(pickup_datetime)) / 6e7 AS x FROM reports) GROUP BY ALL"""
