"""DuckDB SQL equivalents of the audit jobs."""

from tripclock.plans.shared_sql import (
    ENRICHED_CTE,
    IN_FILE_MONTH,
    RECORD_COLUMNS,
    TRIPS_CTE,
    ZONES_CTE,
)

NULL_AUDIT = f"""WITH {TRIPS_CTE},
counts AS (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT {RECORD_COLUMNS} FROM interim))
SELECT column_name, null_count, round(100 * null_count / (SELECT count(*) FROM interim), 2) AS null_pct,
    row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS audit_rank,
    sum(null_count) OVER ()::BIGINT AS missing_cells
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_count) WHERE null_count > 0"""

NULL_BLOCK_PROFILE = f"""WITH {TRIPS_CTE}
SELECT 'payment_type' AS column_name, passenger_count IS NULL AS in_block, payment_type AS code_value,
    count(*) AS trips
FROM interim GROUP BY ALL
UNION ALL
SELECT 'vendorid', true, vendorid, count(*) FROM interim WHERE passenger_count IS NULL GROUP BY vendorid"""

DUPLICATE_COUNTS = f"""WITH {TRIPS_CTE}
SELECT file_month, count(*) AS trips, count(*) - count(DISTINCT row({RECORD_COLUMNS})) AS exact_duplicates,
    count(*) - count(DISTINCT row(pickup_datetime, pulocationid, trip_distance)) AS logical_duplicates
FROM counted GROUP BY file_month"""

LOGICAL_DUPLICATE_GROUPS = f"""WITH {TRIPS_CTE}
SELECT pickup_datetime, pulocationid, trip_distance, count(*) AS trips,
    count(DISTINCT row({RECORD_COLUMNS})) AS distinct_records, min(trip_id) AS first_trip_id
FROM counted GROUP BY ALL HAVING count(*) > 1"""

_SUSPICIOUS = " UNION ALL ".join(
    f"SELECT '{rule_name}' AS rule_name, count(*) AS checked, count(*) FILTER ({predicate}) AS hits FROM {stage}"
    for rule_name, stage, predicate in (
        ("duration_negative", "in_month", "trip_duration < 0"),
        ("duration_under_1", "counted", "trip_duration < 60"),
        ("duration_over_120", "counted", "trip_duration > 7200"),
        ("distance_zero", "timed", "trip_distance = 0"),
        ("distance_over_50", "timed", "trip_distance > 50"),
        ("distance_over_100", "timed", "trip_distance > 100"),
        ("passengers_zero", "measured", "passenger_count = 0"),
        ("passengers_over_6", "measured", "passenger_count > 6"),
        ("fare_negative", "clean", "fare_amount < 0"),
        ("fare_zero", "clean", "fare_amount = 0"),
        ("fare_over_200", "clean", "fare_amount > 200"),
    )
)

THRESHOLD_COUNTS = f"WITH {TRIPS_CTE} SELECT *, 100 * hits / nullif(checked, 0) AS hit_pct FROM ({_SUSPICIOUS})"

CLEANING_FUNNEL = f"""WITH {ENRICHED_CTE}, steps(step_no, rule_name, remaining) AS (
    SELECT 0, NULL, count(*) FROM trips
    UNION ALL SELECT 1, 'month', count(*) FROM in_month
    UNION ALL SELECT 2, 'negative_duration', count(*) FROM interim
    UNION ALL SELECT 3, 'null_block', count(*) FROM counted
    UNION ALL SELECT 4, 'duration', count(*) FROM timed
    UNION ALL SELECT 5, 'distance', count(*) FROM measured
    UNION ALL SELECT 6, 'passengers', count(*) FROM clean
    UNION ALL SELECT 7, 'incomplete', count(ratecodeid + pu_borough_id + do_borough_id) FROM numbered
)
SELECT step_no, rule_name, lag(remaining) OVER (ORDER BY step_no) - remaining AS removed, remaining,
    100 * remaining / nullif(max(remaining) OVER (), 0) AS retained_pct
FROM steps QUALIFY step_no > 0"""

OUT_OF_MONTH_AUDIT = f"""WITH {TRIPS_CTE}
SELECT file_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
    count(*) FILTER ({IN_FILE_MONTH} IS NOT TRUE) AS dropped,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM records GROUP BY ALL"""

_UNMATCHED_SIDES = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, count(*) AS trips, count(*) - count(locationid) AS unknown_zone,
        count(locationid) - count(borough) AS blank_borough, count(*) - count(borough) AS without_borough
    FROM clean LEFT JOIN zones ON locationid = {zone_column}"""
    for side, zone_column in (("pickup", "pulocationid"), ("dropoff", "dolocationid"))
)

UNMATCHED_ZONES = f"WITH {TRIPS_CTE}, {ZONES_CTE} {_UNMATCHED_SIDES}"

BOROUGH_NUMBERING = f"""WITH {ENRICHED_CTE}
SELECT name AS borough, id AS borough_id, coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs
FROM (SELECT pu_borough AS name, count(*) AS pickups FROM enriched GROUP BY ALL)
FULL JOIN (SELECT do_borough AS name, count(*) AS dropoffs FROM enriched GROUP BY ALL) USING (name)
LEFT JOIN numbering USING (name) WHERE name IS NOT NULL"""

SHORTEST_TRIP_PER_MONTH = f"""WITH {TRIPS_CTE}
SELECT file_month, trip_id, {RECORD_COLUMNS}, trip_duration FROM in_month WHERE trip_duration IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_month ORDER BY trip_duration, trip_id) = 1"""
