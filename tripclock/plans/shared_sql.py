"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries read the input tables by name. Tests compare the Spark jobs' output against them, so
they favor simplicity over scalability. Each ``*_CTE`` constant is a comma-separated list of common
table expressions.
"""

from tripclock.settings import FEATURES
from tripclock.sources.schemas import TRIP_FEATURES, TRIP_RECORD

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_ARRAY = f"[{FEATURE_LIST}]::DOUBLE[]"
FEATURE_TABLE_COLUMNS = ", ".join(TRIP_FEATURES)
RECORD_COLUMNS = ", ".join(TRIP_RECORD)

# Detect NaN by casting to a string, because DuckDB can constant-fold ``isnan`` to false from Parquet statistics.
_NAN_TO_NULL = "if({0}::VARCHAR LIKE '%nan', NULL, {0}) AS {0}".format
NAN_TO_NULL_COLUMNS = ", ".join(
    _NAN_TO_NULL(name) for name, dtype in TRIP_RECORD.items() if dtype == "double"
)

IN_FILE_MONTH = """(pickup_datetime > (file_month || '-01')::TIMESTAMP
    AND pickup_datetime < (file_month || '-01')::TIMESTAMP + INTERVAL 1 MONTH)"""
DURATION_SECONDS = "(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6"

# One CTE per cleaning stage: trips, in_month, interim, counted, timed, measured and clean.
TRIPS_CTE = f"""
records AS (
    SELECT * REPLACE ({NAN_TO_NULL_COLUMNS})
        RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
    FROM raw_trips
), trips AS (
    SELECT *, {DURATION_SECONDS} AS trip_duration, trip_duration / 60 AS trip_duration_min,
        hour(pickup_datetime)::INT AS pickup_hour, (isodow(pickup_datetime) - 1)::INT AS dayofweek,
        (dayofweek >= 5)::INT AS is_weekend, (pickup_hour IN (7, 8, 9, 17, 18, 19))::INT AS is_rush_hour
    FROM records
), in_month AS (FROM trips WHERE {IN_FILE_MONTH}),
interim AS (FROM in_month WHERE trip_duration >= 0),
counted AS (FROM interim WHERE passenger_count IS NOT NULL),
timed AS (FROM counted WHERE trip_duration_min BETWEEN 1 AND 120),
measured AS (FROM timed WHERE trip_distance > 0 AND trip_distance <= 50),
clean AS (FROM measured WHERE passenger_count BETWEEN 1 AND 6)"""

ZONES_CTE = """
zones AS (
    SELECT locationid, nullif(nullif(COLUMNS(['borough', 'zone_name', 'service_zone']), 'N/A'), '')
    FROM zone_lookup
)"""

# Join clean trips to the zone lookup (enriched), then label-encode the boroughs (numbered).
ENRICHED_CTE = f"""{TRIPS_CTE}, {ZONES_CTE},
enriched AS (
    SELECT clean.*, p.borough AS pu_borough, p.service_zone AS pu_service_zone,
        d.borough AS do_borough, d.service_zone AS do_service_zone,
        coalesce('Airports' IN (p.service_zone, d.service_zone), false)::INT AS is_airport_trip
    FROM clean
    LEFT JOIN zones p ON p.locationid = pulocationid
    LEFT JOIN zones d ON d.locationid = dolocationid
), numbering AS (
    SELECT pu_borough AS name, (row_number() OVER (ORDER BY pu_borough) - 1)::INT AS id
    FROM enriched WHERE pu_borough IS NOT NULL GROUP BY pu_borough
), numbered AS (
    SELECT enriched.*, p.id AS pu_borough_id, d.id AS do_borough_id
    FROM enriched LEFT JOIN numbering p ON p.name = pu_borough LEFT JOIN numbering d ON d.name = do_borough
)"""

SPLIT_CTE = """
split AS (
    SELECT *, max(pickup_datetime) OVER () AS latest,
        CASE WHEN pickup_datetime > latest - INTERVAL 7 DAY THEN 'test'
             WHEN pickup_datetime > latest - INTERVAL 14 DAY THEN 'val' ELSE 'train' END AS split_name
    FROM trip_features
), train AS (FROM split WHERE split_name = 'train'),
val AS (FROM split WHERE split_name = 'val'),
test AS (FROM split WHERE split_name = 'test'),
held_out AS (FROM split WHERE split_name != 'train')"""

# Deduplicate live trips (reports), then drop rows with null features (complete) or invalid durations (live).
LIVE_CTE = f"""
reports AS (SELECT DISTINCT * REPLACE ({_NAN_TO_NULL("trip_distance")}) FROM live_trips),
complete AS (FROM reports WHERE COLUMNS({list(FEATURES)}) IS NOT NULL),
live AS (FROM complete WHERE trip_duration_min BETWEEN 1 AND 120)"""

CHAMPION_MAE = "(SELECT val_metrics.mae FROM saved_models WHERE standing = 'champion')"
ERROR_METRICS = """avg(abs(residual_min)) AS mae, sqrt(avg(residual_min ^ 2)) AS rmse,
    CASE WHEN min(actual_min) < max(actual_min) THEN 1 - avg(residual_min ^ 2) / var_pop(actual_min) END
    AS r2"""


def scored(
    source: str, model_filter: str = "standing = 'champion'", key: str = "trip_id"
) -> str:
    """Build the ``scored`` CTE, with ``model_output`` and ``predicted_min`` for each ``source`` row and model."""
    return f"""
chosen AS (FROM saved_models WHERE {model_filter}),
inputs AS (
    SELECT {key}, model_id,
        list_transform(features, lambda name: ({FEATURE_ARRAY})[list_position({list(FEATURES)}, name)]) AS x
    FROM {source}, chosen
), walk AS (
    SELECT {key}, model_id, tree_no, feature_no, threshold, left_no, right_no, leaf_value
    FROM inputs JOIN model_nodes USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT w.{key}, w.model_id, w.tree_no, n.feature_no, n.threshold, n.left_no, n.right_no, n.leaf_value
    FROM (
        SELECT {key}, model_id, tree_no, if(x[feature_no + 1] <= threshold, left_no, right_no) AS node_no
        FROM walk JOIN inputs USING ({key}, model_id) WHERE feature_no >= 0
    ) w JOIN model_nodes n USING (model_id, tree_no, node_no)
), scored AS (
    SELECT {source}.*, model_id, model_name, base_score + leaves AS model_output,
        if(log_transform, exp(model_output) - 1, model_output) AS predicted_min,
        trip_duration_min AS actual_min, actual_min - predicted_min AS residual_min
    FROM (SELECT {key}, model_id, sum(leaf_value ORDER BY tree_no) AS leaves FROM walk GROUP BY ALL)
    JOIN chosen USING (model_id) JOIN {source} USING ({key})
)"""


def build_histogram_cte(keys: str) -> str:
    """Build the ``histogram`` CTE from a ``binned`` table of grouping keys, value ``x`` and bin count ``n``."""
    return f"""
bounds AS (
    SELECT {keys}, n, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM binned WHERE x IS NOT NULL GROUP BY {keys}, n
), filled AS (
    SELECT {keys}, least(n - 1, floor(n * (x - lo) / (hi - lo)))::INT AS bin_no, count(*) AS trips
    FROM binned JOIN bounds USING ({keys}, n) WHERE x IS NOT NULL GROUP BY ALL
), histogram AS (
    SELECT {keys}, bin_no, lo + bin_no * (hi - lo) / n AS bin_start, coalesce(trips, 0) AS trips
    FROM (SELECT *, unnest(range(n))::INT AS bin_no FROM bounds) LEFT JOIN filled USING ({keys}, bin_no)
)"""


def build_drift_cte(source: str, period_expr: str = "0", slot_expr: str = "0") -> str:
    """Build the ``drift`` CTE (scores per period and feature) and the ``drifted`` CTE (summary per period)."""
    unpivot_exprs = f"unnest({list(FEATURES)}) AS feature, unnest({FEATURE_ARRAY}) AS x"
    return f"""
now AS (SELECT {period_expr} AS period, {slot_expr} AS slot, {unpivot_exprs} FROM {source}),
before AS (SELECT {slot_expr} AS slot, {unpivot_exprs} FROM trip_features),
tallies AS (
    SELECT period, slot, feature, x, count(*) AS a, 0 AS b FROM now GROUP BY period, slot, feature, x
    UNION ALL
    SELECT period, slot, feature, x, 0, b
    FROM (SELECT slot, feature, x, count(*) AS b FROM before GROUP BY ALL)
    JOIN (SELECT DISTINCT period, slot FROM now) USING (slot)
), shares AS (
    SELECT period, slot, feature, sum(a) / sum(sum(a)) OVER whole AS p, sum(b) / sum(sum(b)) OVER whole AS q,
        sum(sum(a)) OVER ordered / sum(sum(a)) OVER whole
            - sum(sum(b)) OVER ordered / sum(sum(b)) OVER whole AS gap,
        lead(x) OVER ordered - x AS width
    FROM tallies GROUP BY period, slot, feature, x
    WINDOW whole AS (PARTITION BY period, feature), ordered AS (PARTITION BY period, feature ORDER BY x)
), drift AS (
    SELECT period, feature,
        CASE WHEN feature = 'trip_distance' THEN coalesce(sum(abs(gap) * width), 0) / greatest(spread, 0.001)
        ELSE sqrt(greatest(0, sum(
            if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2))
        END AS drift_score
    FROM shares
    JOIN (SELECT slot, feature, stddev_pop(x) AS spread FROM before GROUP BY ALL) USING (slot, feature)
    GROUP BY period, feature, spread
), drifted AS (
    SELECT period, (count(*) FILTER (drift_score > 0.1))::INT AS drifted_features,
        coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (drift_score > 0.1), '') AS drifted_names
    FROM drift GROUP BY period
)"""
