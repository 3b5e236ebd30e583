"""DuckDB SQL reference queries for the data preparation jobs."""

from tripclock.plans.shared_sql import (
    ENRICHED_CTE,
    FEATURE_TABLE_COLUMNS,
    IN_FILE_MONTH,
    LIVE_CTE,
    RECORD_COLUMNS,
    DURATION_SECONDS,
    TRIPS_CTE,
    NAN_TO_NULL_COLUMNS,
    ZONES_CTE,
)

_CODES_AND_CALENDAR = """pickup_datetime, pulocationid, dolocationid, trip_distance,
    passenger_count::INT AS passenger_count, ratecodeid::INT AS ratecodeid,
    pickup_hour, dayofweek, is_weekend, is_rush_hour"""

INGEST_RAW_TRIPS = f"WITH {TRIPS_CTE} SELECT trip_id, file_month, {RECORD_COLUMNS}, trip_duration FROM interim"

BUILD_PROCESSED_TRIPS = f"""WITH {ENRICHED_CTE}
SELECT trip_id, file_month, {_CODES_AND_CALENDAR},
    pu_borough_id, do_borough_id, is_airport_trip, trip_duration_min
FROM numbered WHERE ratecodeid + pu_borough_id + do_borough_id IS NOT NULL"""

PROCESS_WITHOUT_ZONES = f"""WITH {TRIPS_CTE}
SELECT trip_id, {_CODES_AND_CALENDAR}, 0 AS is_airport_trip, trip_duration_min
FROM clean WHERE ratecodeid + pulocationid + dolocationid IS NOT NULL"""

ENRICH_TRIP_ZONES = f"""WITH {ENRICHED_CTE}
SELECT trip_id, pu_borough, pu_service_zone, do_borough, do_service_zone, is_airport_trip FROM enriched"""

LOAD_ZONE_LOOKUP = f"""WITH {ZONES_CTE}
SELECT zones.*, zones_in_borough
FROM zones LEFT JOIN (SELECT borough, count(*) AS zones_in_borough FROM zones GROUP BY ALL) USING (borough)"""

READ_REQUESTED_MONTHS = """
SELECT file_month[1:4]::INT AS file_year, file_month[6:7]::INT AS month_no, count(*) AS trips,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM raw_trips GROUP BY file_month
QUALIFY file_month IN (min(file_month) OVER (), max(file_month) OVER ())"""

REPLACE_ONE_MONTH = f"""WITH {TRIPS_CTE},
marked AS (SELECT *, file_month = (SELECT max(file_month) FROM raw_trips) AS rebuilt FROM clean)
SELECT file_month, rebuilt, count(*) AS trips, count(DISTINCT trip_id) AS distinct_trips,
    max(trip_distance) AS max_distance, sum(trip_duration_min) AS total_minutes
FROM marked WHERE NOT rebuilt OR trip_distance <= 30 GROUP BY ALL"""

_TEXT_TIMES = ", ".join(
    rf"""if(regexp_full_match({name}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
        try_cast({name} AS TIMESTAMP), NULL) AS {name}"""
    for name in ("pickup_datetime", "dropoff_datetime")
)

LAYOUTS = f"""layouts AS (
    SELECT 'current' AS layout, * FROM records
    UNION ALL BY NAME
    SELECT 'legacy' AS layout, * REPLACE ({_TEXT_TIMES}) FROM legacy_trips
)"""

UNION_SCHEMA_VERSIONS = f"""WITH {TRIPS_CTE}, {LAYOUTS}
SELECT layout, trip_id, file_month, {RECORD_COLUMNS}, {DURATION_SECONDS} AS trip_duration
FROM (SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM layouts) WHERE {IN_FILE_MONTH} AND trip_duration >= 0"""

QUARANTINE_REJECTED_TRIPS = f"""WITH {TRIPS_CTE}, verdicts AS (
    SELECT trip_id, file_month, trip_duration_min, unnest(range(6)) AS rule_no,
        unnest(['month', 'negative_duration', 'null_block', 'duration', 'distance', 'passengers']) AS name,
        unnest([{IN_FILE_MONTH}, trip_duration >= 0, passenger_count IS NOT NULL,
            trip_duration_min BETWEEN 1 AND 120, trip_distance > 0 AND trip_distance <= 50,
            passenger_count BETWEEN 1 AND 6]) AS passed
    FROM trips
)
SELECT trip_id, file_month, arg_min(name, rule_no) AS first_rule, count(*)::INT AS rules_broken,
    trip_duration_min
FROM verdicts WHERE passed IS NOT TRUE GROUP BY ALL"""

TAG_QUALITY_SEGMENTS = f"""WITH {TRIPS_CTE}
SELECT trip_id, file_month,
    CASE WHEN payment_type = 0 THEN 'flex_fare' WHEN ratecodeid = 99 THEN 'unknown_rate' ELSE 'standard' END
    AS segment_name, trip_duration_min
FROM interim"""

FILTER_BY_PERCENTILE = f"""WITH {TRIPS_CTE}
SELECT trip_id, file_month, trip_duration_min, trip_distance,
    quantile_cont(trip_duration_min, 0.995) OVER file AS duration_limit,
    quantile_cont(trip_distance, 0.995) OVER file AS distance_limit
FROM in_month WHERE trip_duration_min >= 1 AND trip_distance > 0 AND passenger_count BETWEEN 1 AND 6
WINDOW file AS (PARTITION BY file_month)
QUALIFY trip_duration_min <= duration_limit + 1e-11 AND trip_distance <= distance_limit + 1e-11"""

FLAG_HOLIDAY_TRIPS = f"""WITH {TRIPS_CTE}
SELECT trip_id, pickup_datetime::DATE AS pickup_date,
    (pickup_datetime::DATE IN (SELECT holiday_date FROM holiday_calendar))::INT AS is_holiday,
    trip_duration_min
FROM clean"""

MERGE_LIVE_INTO_HISTORY = f"""WITH {LIVE_CTE},
merged AS (FROM live WHERE trip_distance > 0 AND trip_distance <= 50 AND passenger_count BETWEEN 1 AND 6)
SELECT {FEATURE_TABLE_COLUMNS},
    if(trip_id IN (SELECT trip_id FROM trip_features), 'updated', 'inserted') AS merge_action
FROM merged
UNION ALL
SELECT {FEATURE_TABLE_COLUMNS}, 'kept' FROM trip_features ANTI JOIN merged USING (trip_id)"""
