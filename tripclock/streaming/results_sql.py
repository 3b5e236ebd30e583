"""DuckDB reference queries for the output of the streaming jobs once a feed is fully processed."""

from tripclock.plans.shared_sql import (
    CHAMPION_MAE,
    FEATURE_ARRAY,
    LIVE_CTE,
    TRIPS_CTE,
    build_drift_cte,
    scored,
)
from tripclock.settings import FEATURES

_PAYLOAD_NUMBERS = ", ".join(
    f"""CASE WHEN json_type(body, '$.{name}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN (body ->> '$.{name}')::DOUBLE END AS {name}""" for name in FEATURES
)
_ANSWERED = f"""WITH RECURSIVE requests AS (
    SELECT request_id, received_at, trip_duration_min, {_PAYLOAD_NUMBERS}
    FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS body FROM prediction_requests)
    LEFT JOIN (
        SELECT DISTINCT trip_id, trip_duration_min FROM live_trips WHERE trip_duration_min BETWEEN 1 AND 120
    ) USING (trip_id)
), answerable AS (FROM requests WHERE list_count({FEATURE_ARRAY}) = {len(FEATURES)}),
{scored("answerable", key="request_id")}"""
_WINDOW = "time_bucket(INTERVAL 6 HOUR, pickup_datetime)"
_WINDOW_OF_WEEK = "isodow(pickup_datetime) * 4 + hour(pickup_datetime) // 6"

INGEST_TRIP_FILE_STREAM = f"""WITH {TRIPS_CTE}
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(trip_duration) AS total_seconds,
    max(pickup_datetime) AS last_pickup
FROM interim GROUP BY ALL"""

SCORE_REQUEST_STREAM = f"""{_ANSWERED}
SELECT request_id, requests.received_at, if(predicted_min IS NULL, 'rejected', 'scored') AS outcome,
    predicted_min
FROM requests LEFT JOIN scored USING (request_id)"""

SERVED_ERROR_STREAM = f"""{_ANSWERED}
SELECT time_bucket(INTERVAL 6 HOUR, received_at) AS window_start, count(*) AS scored_requests,
    count(actual_min) AS matched_requests, avg(abs(residual_min)) AS mae
FROM scored GROUP BY ALL"""

_VERDICTS = f"""{scored("watched")},
{build_drift_cte("watched", _WINDOW, _WINDOW_OF_WEEK)}, windows AS (
    SELECT {_WINDOW} AS period, count(*) AS trips, avg(abs(residual_min)) AS mae,
        100 * (mae / {CHAMPION_MAE} - 1) AS degradation_pct
    FROM scored GROUP BY period
)
SELECT period AS window_start, trips, drifted_features, mae, degradation_pct,
    (degradation_pct > 15 OR trips >= 200 AND drifted_features >= 4) IS TRUE AS retrain
FROM windows LEFT JOIN drifted USING (period)"""

MONITOR_WINDOWS_STREAM = (
    f"WITH RECURSIVE {LIVE_CTE}, watched AS (FROM live), {_VERDICTS}"
)

CLOSE_MONITOR_WINDOWS_STREAM = f"""WITH RECURSIVE {LIVE_CTE}, watched AS (
    SELECT *, {_WINDOW} + INTERVAL 12 HOUR AS deadline FROM live
    WHERE reported_at < deadline AND deadline <= (SELECT max(reported_at) FROM live)
), {_VERDICTS}"""
