"""DuckDB reference queries for the scoring jobs."""

from tripclock.plans.shared_sql import (
    CHAMPION_MAE,
    ENRICHED_CTE,
    LIVE_CTE,
    TRIPS_CTE,
    ZONES_CTE,
    scored,
)

_GAPS = """gaps AS (
    SELECT trip_id, list_filter(features, lambda name, i: x[i] IS NULL)[1] AS missing_feature
    FROM inputs JOIN chosen USING (model_id)
)"""

SCORE_TRIPS_BATCH = f"""WITH RECURSIVE {LIVE_CTE}, {scored("reports")}, {_GAPS}
SELECT trip_id, model_name, if(missing_feature IS NULL, 'scored', 'rejected') AS outcome, missing_feature,
    if(missing_feature IS NULL, predicted_min, NULL) AS predicted_min
FROM scored JOIN gaps USING (trip_id)"""

SCORE_RAW_MONTHS = f"""WITH RECURSIVE {ENRICHED_CTE}, derived AS (
    SELECT enriched.*, list_position(boroughs, pu_borough) - 1 AS pu_borough_id,
        list_position(boroughs, do_borough) - 1 AS do_borough_id,
        ratecodeid + pu_borough_id + do_borough_id IS NOT NULL AS is_complete
    FROM enriched JOIN saved_models ON standing = 'champion'
), {scored("derived")}, months AS (
    SELECT file_month, count(*) AS clean_trips, count(*) FILTER (is_complete) AS scored_trips,
        avg(abs(residual_min)) FILTER (is_complete) AS mae
    FROM scored GROUP BY file_month
)
SELECT *, coalesce(degradation_pct > 15, false) AS degraded
FROM (SELECT *, 100 * (mae / {CHAMPION_MAE} - 1) AS degradation_pct FROM months)"""

SCORE_WITH_PACKAGED_MODEL = f"""WITH RECURSIVE {TRIPS_CTE}, {ZONES_CTE}, derived AS (
    SELECT trips.*, list_position(boroughs, p.borough) - 1 AS pu_borough_id,
        list_position(boroughs, d.borough) - 1 AS do_borough_id,
        coalesce('Airports' IN (p.service_zone, d.service_zone), false)::INT AS is_airport_trip
    FROM trips JOIN saved_models ON standing = 'champion'
    LEFT JOIN zones p ON p.locationid = pulocationid
    LEFT JOIN zones d ON d.locationid = dolocationid
), {scored("derived")}, {_GAPS}
SELECT trip_id, missing_feature, if(missing_feature IS NULL, predicted_min, NULL) AS predicted_min
FROM scored JOIN gaps USING (trip_id)"""
