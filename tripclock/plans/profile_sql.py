"""DuckDB reference queries for the exact data profiles."""

from tripclock.plans.shared_sql import (
    ENRICHED_CTE,
    FEATURE_ARRAY,
    FEATURE_LIST,
    TRIPS_CTE,
    build_histogram_cte,
)
from tripclock.settings import FEATURES

_RATE_LABEL = """CASE ratecodeid WHEN 1 THEN 'Standard' WHEN 2 THEN 'JFK flat' WHEN 3 THEN 'Newark'
    WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Negotiated' WHEN 6 THEN 'Group ride'
    WHEN 99 THEN 'Null/Unknown' ELSE 'Other' END"""
_TYPICAL = "count(*) AS trips, median(trip_duration_min) AS median_min, avg(trip_duration_min) AS mean_min"
_PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

PICKUP_TIME_SUMMARY = f"""WITH {TRIPS_CTE}, offsets AS (
    SELECT *, (file_month || '-01')::TIMESTAMP AS origin, epoch_us(pickup_datetime) - epoch_us(origin) AS us
    FROM in_month
)
SELECT file_month, count(*) AS trips, min(pickup_datetime) AS first_pickup,
    origin + to_seconds(floor(quantile_cont(us, 0.25) / 1e6)) AS q1_pickup,
    origin + to_seconds(floor(quantile_cont(us, 0.5) / 1e6)) AS median_pickup,
    origin + to_seconds(floor(quantile_cont(us, 0.75) / 1e6)) AS q3_pickup,
    max(pickup_datetime) AS last_pickup, origin + to_seconds(sum(us) // count(*) // 1000000) AS mean_pickup
FROM offsets GROUP BY file_month, origin"""

_TAILS = ", ".join(
    f"quantile_cont(x, 0.{digits}) AS p{digits}"
    for digits in ("01", "05", "25", "50", "75", "95", "99", "999", "9999")
)
_DESCRIBED_MEASURES = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure_name, count(x) AS value_count, avg(x) AS mean_value,
        stddev_samp(x) AS stddev_value, min(x) AS min_value, {_TAILS}, max(x) AS max_value
    FROM (SELECT {measure} AS x FROM {stage})"""
    for measure, stage in dict(
        trip_duration_min="counted", trip_distance="timed", fare_amount="clean"
    ).items()
)

MEASURE_PERCENTILES = f"WITH {TRIPS_CTE} {_DESCRIBED_MEASURES}"

FEATURE_TABLE_SUMMARY = f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1_value, median(x) AS median_value,
    quantile_cont(x, 0.75) AS q3_value, max(x) AS max_value,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT pickup_datetime, unnest({[*FEATURES, "trip_duration_min"]}) AS column_name,
        unnest([{FEATURE_LIST}, trip_duration_min]) AS x
    FROM trip_features
) GROUP BY column_name"""

DURATION_BY_FLAG = f"""WITH {ENRICHED_CTE}
SELECT flag_name, flag_value, count(*) AS trips, 100 * count(*) / (SELECT count(*) FROM clean) AS share_pct,
    avg(x) AS mean_min, stddev_samp(x) AS stddev_min, min(x) AS shortest_min,
    quantile_cont(x, 0.25) AS q1_min, median(x) AS median_min, quantile_cont(x, 0.75) AS q3_min,
    max(x) AS longest_min
FROM (
    SELECT trip_duration_min AS x, unnest(['store_and_fwd_flag', 'is_airport_trip']) AS flag_name,
        unnest([store_and_fwd_flag, is_airport_trip::VARCHAR]) AS flag_value
    FROM enriched
) WHERE flag_value IS NOT NULL GROUP BY flag_name, flag_value"""

CODE_FREQUENCIES = f"""WITH {ENRICHED_CTE}, codes(column_name, code_value) AS (
    SELECT 'passenger_count', passenger_count::BIGINT::VARCHAR FROM measured
    UNION ALL SELECT 'ratecodeid', ratecodeid::BIGINT::VARCHAR FROM clean
    UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag FROM clean
    UNION ALL SELECT 'vendorid', vendorid::VARCHAR FROM clean
    UNION ALL SELECT 'payment_type', payment_type::VARCHAR FROM clean
    UNION ALL SELECT 'pu_borough', pu_borough FROM enriched
    UNION ALL SELECT 'pu_service_zone', pu_service_zone FROM enriched
)
SELECT column_name, code_value, count(*) AS trips,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code_value)::INT AS frequency_rank
FROM codes WHERE code_value IS NOT NULL GROUP BY column_name, code_value"""

DURATION_RANGES = f"""WITH {TRIPS_CTE}, ranges AS (
    SELECT unnest(range(8))::INT AS bucket_no, unnest([0, 1, 5, 10, 30, 60, 120, 180]) AS lower_min,
        unnest([1, 5, 10, 30, 60, 120, 180, NULL]) AS upper_min
)
SELECT bucket_no, lower_min, upper_min, count(trip_id) AS trips,
    round(100 * count(trip_id) / nullif((SELECT count(*) FROM counted), 0), 2) AS share_pct
FROM ranges
LEFT JOIN counted ON trip_duration_min >= lower_min AND trip_duration_min < coalesce(upper_min, 'inf'::DOUBLE)
GROUP BY bucket_no, lower_min, upper_min"""

MEASURE_HISTOGRAMS = f"""WITH {TRIPS_CTE}, binned(histogram_name, n, x) AS (
    SELECT 'duration', 300, trip_duration_min FROM counted
    UNION ALL SELECT 'duration_clipped', 180, least(trip_duration_min, 180) FROM counted
    UNION ALL SELECT 'distance', 150, least(greatest(trip_distance, 0), 30)
        FROM timed WHERE trip_distance IS NOT NULL
    UNION ALL SELECT 'zero_distance_duration', 60, trip_duration_min FROM timed WHERE trip_distance = 0
    UNION ALL SELECT 'fare', 100, least(greatest(fare_amount, 0), 80) FROM clean WHERE fare_amount IS NOT NULL
), {build_histogram_cte("histogram_name")}
FROM histogram"""

SEGMENT_HISTOGRAMS = f"""WITH {ENRICHED_CTE}, binned(column_name, code_value, n, x) AS (
    SELECT 'vendorid', vendorid::INT, 60, least(trip_duration_min, 60) FROM clean WHERE vendorid IN (1, 2)
    UNION ALL SELECT 'is_airport_trip', is_airport_trip, 60, trip_duration_min FROM enriched
), {build_histogram_cte("column_name, code_value")}
FROM histogram"""

DURATION_BOX_STATS = f"""WITH {ENRICHED_CTE}, members(grouped_by, group_name, x) AS (
    SELECT 'rate_label', {_RATE_LABEL}, trip_duration FROM clean
    UNION ALL SELECT 'pu_borough', pu_borough, trip_duration FROM enriched WHERE pu_borough IS NOT NULL
), boxed AS (
    SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.75) OVER box AS q3,
        x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM members WINDOW box AS (PARTITION BY grouped_by, group_name)
)
SELECT grouped_by, group_name, count(*) AS trips, least(q1, min(x) FILTER (inside)) / 60 AS whisker_low,
    q1 / 60 AS q1_min, median(x) / 60 AS median_min, q3 / 60 AS q3_min,
    greatest(q3, max(x) FILTER (inside)) / 60 AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM boxed GROUP BY grouped_by, group_name, q1, q3"""

RATE_CODE_STATS = f"""WITH {TRIPS_CTE}
SELECT *, row_number() OVER (ORDER BY trips DESC, rate_label)::INT AS volume_rank
FROM (SELECT {_RATE_LABEL} AS rate_label, {_TYPICAL} FROM clean GROUP BY ALL)"""

DURATION_BY_GROUP = f"""WITH {TRIPS_CTE}, codes AS (
    UNPIVOT clean ON passenger_count::BIGINT, vendorid, payment_type, pickup_hour, dayofweek, is_weekend,
        is_rush_hour INTO NAME column_name VALUE code_value
)
SELECT column_name, code_value,
    CASE WHEN column_name = 'payment_type' AND code_value > 0
        THEN ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][code_value]
    END AS payment_label, {_TYPICAL}
FROM codes GROUP BY ALL"""

PICKUP_BOROUGH_STATS = f"""WITH {ENRICHED_CTE}
SELECT pu_borough, {_TYPICAL}, stddev_samp(trip_duration_min) AS stddev_min,
    row_number() OVER (ORDER BY count(*) DESC, pu_borough)::INT AS volume_rank
FROM enriched WHERE pu_borough IS NOT NULL GROUP BY pu_borough"""

VOLUME_BY_TIME = f"""WITH {TRIPS_CTE}
SELECT time_unit, time_value, count(*) AS trips
FROM (
    SELECT unnest(['hour', 'weekday', 'date']) AS time_unit,
        unnest(split(strftime(pickup_datetime, '%H %a %Y-%m-%d'), ' ')) AS time_value
    FROM clean
) GROUP BY ALL"""

_WEEKDAY_MEDIANS = ", ".join(
    f"median(trip_duration_min) FILTER (dayofweek = {day_index}) AS {day_name}_min"
    for day_index, day_name in enumerate(
        ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
    )
)

HOUR_WEEKDAY_MEDIANS = f"WITH {TRIPS_CTE} SELECT pickup_hour, {_WEEKDAY_MEDIANS} FROM clean GROUP BY pickup_hour"

AIRPORT_HOURLY_MEDIANS = f"""WITH {ENRICHED_CTE}
SELECT is_airport_trip, pickup_hour, count(*) AS trips, median(trip_duration_min) AS median_min
FROM enriched GROUP BY ALL"""

LEARN_RUSH_HOURS = f"""WITH {TRIPS_CTE}
SELECT file_month, pickup_hour,
    row_number() OVER (PARTITION BY file_month ORDER BY median(trip_duration) DESC, pickup_hour)::INT
    AS peak_rank, count(*) AS trips, median(trip_duration_min) AS median_min,
    is_rush_hour = 1 AS is_fixed_rush
FROM clean GROUP BY file_month, pickup_hour, is_rush_hour QUALIFY peak_rank <= 6"""

_CORRELATED = (
    """trip_distance passenger_count ratecodeid pickup_hour dayofweek trip_duration_min
    is_airport_trip pu_borough_id do_borough_id""".split()
)
_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{row}' AS row_name, '{column}' AS column_name, count(*) AS pair_count, {_PEARSON} AS pearson_r
    FROM (SELECT {row} AS x, {column} AS y FROM numbered) WHERE x + y IS NOT NULL"""
    for row_index, row in enumerate(_CORRELATED)
    for column in _CORRELATED[:row_index]
)

CORRELATION_MATRIX = f"WITH {ENRICHED_CTE} {_CORRELATIONS}"

TARGET_CORRELATIONS = f"""WITH pairs AS (
    SELECT unnest({list(FEATURES)}) AS feature, unnest({FEATURE_ARRAY}) AS x, trip_duration_min AS y
    FROM trip_features
)
SELECT *, row_number() OVER (ORDER BY pearson_r DESC NULLS LAST, feature)::INT AS correlation_rank
FROM (SELECT feature, {_PEARSON} AS pearson_r FROM pairs GROUP BY feature)"""
