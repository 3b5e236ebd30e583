"""Enrich trips with boroughs, service zones and the airport flag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tripclock.frames import broadcast_if_small, distinct_values
from tripclock.settings import AIRPORT_SERVICE_ZONES

SIDES = {"pu": "pickup", "do": "dropoff"}


def enrich_zones(
    trips: DataFrame,
    zones: DataFrame,
    boroughs: Sequence[str] | None = None,
    airport_zones: Sequence[str] = AIRPORT_SERVICE_ZONES,
) -> DataFrame:
    """Left-join the zone lookup on pickup and dropoff location, keeping trips with unknown zones.

    Adds ``is_airport_trip``, plus ``borough``, ``service_zone`` and ``zone_listed`` prefixed with
    ``pu_`` and ``do_``. If ``boroughs`` is given, also adds a prefixed ``borough_id``: the index in
    that list, or null for any other borough.
    """
    lookup_df = zones.selectExpr(
        "locationid", "borough", "service_zone", "true AS zone_listed"
    )
    if boroughs is not None:
        position = array_position(
            lit(list(boroughs)).cast("array<string>"), col("borough")
        )
        lookup_df = lookup_df.withColumn(
            "borough_id", when(position > 0, position - 1).cast("int")
        )
    lookup_df = broadcast_if_small(lookup_df)
    for side in SIDES:
        side_lookup_df = lookup_df.toDF(
            f"{side}locationid", *[f"{side}_{name}" for name in lookup_df.columns[1:]]
        )
        trips = trips.drop(*side_lookup_df.columns[1:]).join(
            side_lookup_df, f"{side}locationid", "left"
        )
    from_airport, to_airport = (
        col(f"{s}_service_zone").isin(*airport_zones) for s in SIDES
    )
    return trips.withColumn(
        "is_airport_trip", when(from_airport | to_airport, 1).otherwise(0)
    )


def get_pickup_boroughs(trips: DataFrame, zones: DataFrame) -> list[str]:
    """Return the distinct pickup boroughs in code-point order. Their indices are the borough ids."""
    pickup_zones_df = trips.selectExpr("pulocationid AS locationid").distinct()
    return distinct_values(pickup_zones_df.join(zones, "locationid"), "borough")


def count_trips_by_borough(enriched: DataFrame) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per borough and add ``borough_id``, null if it has no pickups."""
    route_counts_df = enriched.groupBy("pu_borough", "do_borough").count()
    unpivoted_df = route_counts_df.unpivot("count", None, "side", "borough").filter(
        "borough IS NOT NULL"
    )
    borough_counts_df = unpivoted_df.groupBy("borough").agg(
        expr("sum(IF(side = 'pu_borough', count, 0)) AS pickups"),
        expr("sum(IF(side = 'do_borough', count, 0)) AS dropoffs"),
    )
    borough_id_expr = "IF(pickups > 0, int(count_if(pickups > 0) OVER (ORDER BY borough)) - 1, NULL) AS borough_id"
    return borough_counts_df.selectExpr(
        "borough", borough_id_expr, "pickups", "dropoffs"
    )


def unmatched_zones(enriched: DataFrame) -> DataFrame:
    """Count trips without a borough per side, separating unknown ids from null boroughs in the lookup."""
    side_counts = [
        struct(
            lit(name).alias("side"),
            count("*").alias("trips"),
            count_if(isnull(f"{side}_zone_listed")).alias("unknown_zone"),
            count_if(isnull(f"{side}_borough")).alias("without_borough"),
        )
        for side, name in SIDES.items()
    ]
    counts_df = enriched.agg(array(*side_counts).alias("sides")).select(inline("sides"))
    blank_borough_expr = "without_borough - unknown_zone AS blank_borough"
    return counts_df.selectExpr(
        "side", "trips", "unknown_zone", blank_borough_expr, "without_borough"
    )
