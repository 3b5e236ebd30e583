"""DuckDB SQL reference queries for the model explanation jobs.

Shapley values are computed here from their definition, as a weighted sum over the subsets of the
features on each leaf's path.
"""

from tripclock.plans.shared_sql import FEATURE_LIST, LIVE_CTE, SPLIT_CTE, scored

# ``explained`` has one row per test trip, selected model and feature.
_SHAPLEY = """
descents AS (
    SELECT model_id, tree_no, 0 AS node_no,
        []::STRUCT(feature_no INT, above DOUBLE, up_to DOUBLE, share DOUBLE)[] AS tests
    FROM model_nodes SEMI JOIN chosen USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT d.model_id, d.tree_no, child.node_no, list_append(tests, {
        feature_no: n.feature_no, above: if(child.node_no = n.right_no, n.threshold, NULL),
        up_to: if(child.node_no = n.left_no, n.threshold, NULL), share: child.cover / n.cover})
    FROM descents d JOIN model_nodes n USING (model_id, tree_no, node_no)
    JOIN model_nodes child ON (child.model_id, child.tree_no) = (n.model_id, n.tree_no)
        AND child.node_no IN (n.left_no, n.right_no)
), paths AS (
    SELECT model_id, node_id, leaf_value, feature_no, max(above) AS above, min(up_to) AS up_to,
        product(share) AS share, count(*) OVER (PARTITION BY node_id)::INT AS players,
        1 << (row_number() OVER (PARTITION BY node_id ORDER BY feature_no) - 1) AS flag
    FROM (
        SELECT model_id, node_id, leaf_value, unnest(tests, recursive := true)
        FROM descents JOIN model_nodes USING (model_id, tree_no, node_no) WHERE left_no < 0
    ) GROUP BY model_id, node_id, leaf_value, feature_no
), worths AS (
    SELECT node_id, subset, bit_count(subset) AS size,
        leaf_value * product(if(subset & flag = 0, share, 1)) AS worth
    FROM (SELECT *, unnest(range(1 << players)) AS subset FROM paths) GROUP BY node_id, subset, leaf_value
), agreements AS (
    SELECT trip_id, node_id,
        bit_or(if(x[feature_no + 1] <= above OR x[feature_no + 1] > up_to, 0, flag)) AS agreed
    FROM inputs JOIN paths USING (model_id) GROUP BY ALL
), payoffs AS (
    SELECT model_id, node_id, agreed, feature_no, sum(worth / factorial(players) * if(subset & flag = 0,
        -factorial(size) * factorial(players - size - 1), factorial(size - 1) * factorial(players - size)))
        AS payoff
    FROM (SELECT DISTINCT node_id, agreed FROM agreements)
    JOIN worths USING (node_id) JOIN paths USING (node_id) WHERE subset & agreed = subset GROUP BY ALL
), bases AS (
    SELECT model_id, base_score + sum(tree_mean) AS base_value
    FROM (
        SELECT model_id, sum(leaf_value * cover) / max(cover) AS tree_mean
        FROM model_nodes GROUP BY model_id, tree_no
    ) JOIN chosen USING (model_id) GROUP BY model_id, base_score
), explained AS (
    SELECT *, coalesce(total, 0) AS attribution
    FROM (
        SELECT trip_id, model_id, unnest(features) AS feature, unnest(x) AS feature_value,
            unnest(range(len(x))) AS feature_no
        FROM inputs JOIN chosen USING (model_id)
    )
    NATURAL LEFT JOIN (
        SELECT trip_id, model_id, feature_no, sum(payoff) AS total
        FROM agreements JOIN payoffs USING (node_id, agreed) GROUP BY ALL
    )
    JOIN scored USING (trip_id, model_id) JOIN bases USING (model_id)
), importance AS (
    SELECT feature, avg(abs(attribution)) AS mean_abs_attribution,
        row_number() OVER (ORDER BY avg(abs(attribution)) DESC, feature)::INT AS importance_rank
    FROM explained GROUP BY feature
), hours AS (
    SELECT pickup_hour, (pickup_hour IN (7, 8, 9, 17, 18, 19))::INT AS is_rush_hour, count(*) AS trips,
        avg(attribution) AS mean_attribution, avg(actual_min) AS mean_actual_min
    FROM explained WHERE feature = 'pickup_hour' GROUP BY pickup_hour
), rates AS (
    SELECT ratecodeid, CASE ratecodeid WHEN 1 THEN 'Standard' WHEN 2 THEN 'JFK flat' WHEN 3 THEN 'Newark'
        WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Negotiated' WHEN 6 THEN 'Group'
        WHEN 99 THEN 'Unknown' ELSE 'Other' END AS rate_label,
        count(*) AS trips, avg(attribution) AS mean_attribution,
        avg(predicted_min) AS mean_predicted_min, avg(actual_min) AS mean_actual_min
    FROM explained WHERE feature = 'ratecodeid' GROUP BY ratecodeid
)"""
_CHAMPION = f"WITH RECURSIVE {SPLIT_CTE}, {scored('test')}, {_SHAPLEY}"

TRIP_ATTRIBUTIONS = f"""{_CHAMPION}
SELECT trip_id, base_value, list(attribution ORDER BY feature_no) AS attributions, model_output
FROM explained GROUP BY ALL"""

ATTRIBUTION_ADDITIVITY = f"""WITH RECURSIVE {SPLIT_CTE}, {scored("test", "true")}, {_SHAPLEY}
SELECT model_name, if(log_transform, 'log_minutes', 'minutes') AS output_unit, count(*) AS trips, base_value,
    avg(model_output) AS mean_output, avg(moved) AS mean_total_abs,
    max(abs(model_output - base_value - net)) AS max_gap
FROM (
    SELECT trip_id, model_id, base_value, model_output, sum(abs(attribution)) AS moved,
        sum(attribution) AS net
    FROM explained GROUP BY ALL
) JOIN chosen USING (model_id) GROUP BY ALL"""

GLOBAL_IMPORTANCE = f"{_CHAMPION} FROM importance"
ATTRIBUTION_BY_HOUR = f"{_CHAMPION} FROM hours"
ATTRIBUTION_BY_RATE_CODE = f"{_CHAMPION} FROM rates"

ATTRIBUTION_DISTRIBUTION = f"""{_CHAMPION}
SELECT trip_id, feature, feature_value,
    (feature_value - min(feature_value) OVER own)
        / nullif(max(feature_value) OVER own - min(feature_value) OVER own, 0) AS scaled_value, attribution
FROM explained WINDOW own AS (PARTITION BY feature)"""

ATTRIBUTION_DEPENDENCE = f"""{_CHAMPION}
SELECT feature, floor(feature_value)::BIGINT AS value_bin, count(*) AS trips,
    avg(attribution) AS mean_attribution, min(attribution) AS min_attribution,
    max(attribution) AS max_attribution
FROM explained WHERE feature IN ('trip_distance', 'pickup_hour', 'ratecodeid', 'dolocationid') GROUP BY ALL"""

ATTRIBUTION_BY_AIRPORT = f"""{_CHAMPION}
SELECT *, row_number() OVER (ORDER BY airport_mean DESC NULLS LAST, feature)::INT AS airport_rank
FROM (
    SELECT feature, avg(attribution) FILTER (is_airport_trip = 1) AS airport_mean,
        avg(attribution) FILTER (is_airport_trip = 0) AS standard_mean,
        count(*) FILTER (is_airport_trip = 1) AS airport_trips,
        count(*) FILTER (is_airport_trip = 0) AS standard_trips
    FROM explained GROUP BY feature
)"""

EXEMPLAR_WATERFALLS = f"""{_CHAMPION}, placed AS (
    SELECT *, row_number() OVER (ORDER BY pickup_datetime, trip_id) AS place,
        ratecodeid = 1 AND trip_distance < 2 AND is_airport_trip = 0
            AND predicted_min < quantile_cont(predicted_min, 0.25) OVER () - 1e-11 AS is_short,
        ratecodeid = 2 AND is_airport_trip = 1
            AND predicted_min > quantile_cont(predicted_min, 0.75) OVER () + 1e-11 AS is_long
    FROM scored
), exemplars(exemplar, place) AS (
    SELECT 'short_city', coalesce(min(place), 1) FROM placed WHERE is_short
    UNION ALL SELECT 'airport', coalesce(min(place), 2) FROM placed WHERE is_long
)
SELECT exemplar, feature, trip_id, row_number() OVER steps::INT AS step_no, feature_value, attribution,
    base_value + sum(attribution) OVER steps AS running_output
FROM exemplars JOIN placed USING (place) JOIN explained USING (trip_id)
WINDOW steps AS (PARTITION BY exemplar ORDER BY abs(attribution) DESC, feature)"""

EXPLAIN_CHAMPION_CHECKLIST = f"""{_CHAMPION}, checks(check_no, observed, compared_with) AS (
    SELECT 1, importance_rank::DOUBLE, 1::DOUBLE FROM importance WHERE feature = 'trip_distance'
    UNION ALL SELECT 2, importance_rank, 5 FROM importance WHERE feature = 'pickup_hour'
    UNION ALL SELECT 3, avg(mean_attribution) FILTER (is_rush_hour = 1),
        avg(mean_attribution) FILTER (is_rush_hour = 0) FROM hours
    UNION ALL SELECT 4, max(mean_attribution) FILTER (ratecodeid = 2),
        coalesce(max(mean_attribution) FILTER (ratecodeid = 1), 0) FROM rates
    UNION ALL SELECT 5, mean_abs_attribution, 0.2 FROM importance WHERE feature = 'is_airport_trip'
    UNION ALL SELECT 6, mean_abs_attribution, 0.5 FROM importance WHERE feature = 'passenger_count'
), verdicts AS (
    SELECT *, CASE check_no WHEN 1 THEN observed = compared_with WHEN 2 THEN observed <= compared_with
        WHEN 6 THEN observed < compared_with ELSE observed > compared_with END IS TRUE AS passed
    FROM checks
)
SELECT *, sum(passed::INT) OVER ()::INT AS checks_passed FROM verdicts"""

# Live and test trip IDs can collide, so map baseline trips to even IDs and live trips to odd IDs.
EXPLAIN_WEEKLY_SHIFT = f"""WITH RECURSIVE {SPLIT_CTE}, {LIVE_CTE}, compared AS (
    SELECT 2 * trip_id::HUGEINT AS trip_id, NULL::DATE AS week_start, {FEATURE_LIST}, trip_duration_min FROM test
    UNION ALL
    SELECT 2 * trip_id::HUGEINT + 1, date_trunc('week', pickup_datetime)::DATE, {FEATURE_LIST}, trip_duration_min
    FROM live
), {scored("compared")}, {_SHAPLEY}, means AS (
    SELECT week_start, feature, count(*) AS trips, avg(abs(attribution)) AS size, avg(attribution) AS effect,
        avg(if((SELECT log_transform FROM chosen), ln(1 + actual_min), actual_min)) AS mean_label
    FROM explained GROUP BY ALL
)
SELECT w.week_start, feature, w.trips, w.size AS importance, b.size AS baseline_importance,
    w.effect - b.effect AS attribution_shift,
    w.mean_label - b.mean_label - sum(attribution_shift) OVER (PARTITION BY w.week_start) AS unexplained_shift
FROM means w JOIN means b USING (feature) WHERE w.week_start IS NOT NULL AND b.week_start IS NULL"""
