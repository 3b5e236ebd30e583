"""Input table schemas and helpers for conforming source data to them."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tripclock.frames import require_columns

Schema = Mapping[str, str]

TIME_PREFIX = "tpep_"
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")

# The 19 columns of a raw trip record.
TRIP_RECORD = {
    "vendorid": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}
TRIPS = {"trip_id": "bigint", "file_month": "string", **TRIP_RECORD}
DELIVERED_TRIPS = {
    TIME_PREFIX + name if name in TIME_COLUMNS else name: dtype
    for name, dtype in TRIPS.items()
}
INTERIM_TRIPS = {**TRIPS, "trip_duration": "double"}

TRIP_FEATURES = {
    "trip_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_distance": "double",
    "passenger_count": "int",
    "ratecodeid": "int",
    "pickup_hour": "int",
    "dayofweek": "int",
    "is_weekend": "int",
    "is_rush_hour": "int",
    "pu_borough_id": "int",
    "do_borough_id": "int",
    "is_airport_trip": "int",
    "trip_duration_min": "double",
}
PROCESSED_TRIPS = {"trip_id": "bigint", "file_month": "string", **TRIP_FEATURES}
LIVE_TRIPS = {**TRIP_FEATURES, "reported_at": "timestamp_ntz"}

PREDICTION_REQUESTS = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "trip_id": "bigint",
    "payload": "string",
}
ZONES = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}
HOLIDAYS = {"holiday_date": "date", "holiday_name": "string"}

SAVED_MODELS = {
    "model_id": "bigint",
    "model_name": "string",
    "standing": "string",
    "model_family": "string",
    "trained_on": "string",
    "features": "array<string>",
    "boroughs": "array<string>",
    "log_transform": "boolean",
    "base_score": "double",
    "val_metrics": "struct<mae: double, rmse: double, r2: double>",
    "hyperparams": "string",
}
MODEL_NODES = {
    "model_id": "bigint",
    "tree_no": "bigint",
    "node_no": "bigint",
    "feature_no": "bigint",
    "threshold": "double",
    "left_no": "bigint",
    "right_no": "bigint",
    "leaf_value": "double",
    "cover": "bigint",
}

_TEXT_TIME = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def read_with_schema(spark: SparkSession, schema: Schema, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema, returning columns in schema order. The table may be empty."""
    return spark.read.schema(to_ddl(schema)).parquet(*paths).selectExpr(*schema)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names and strip the ``tpep_`` prefix from the timestamp columns."""
    return df.toDF(*[name.lower().removeprefix(TIME_PREFIX) for name in df.columns])


def detect_layout(columns: Iterable[str]) -> str:
    """Return 'current' if the pickup timestamp column has the ``tpep_`` prefix, otherwise 'legacy'."""
    return (
        "current"
        if TIME_PREFIX + TIME_COLUMNS[0] in map(str.lower, columns)
        else "legacy"
    )


def conform(
    df: DataFrame, schema: Schema, add_absent: bool = True, keep: Iterable[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns by name, replacing NaN with null.

    Missing columns are added as null, or omitted if ``add_absent`` is false. Columns in
    ``keep`` come first and pass through unchanged.
    """
    source_types = dict(df.dtypes)
    return df.selectExpr(
        *keep,
        *[
            f"{_build_cast_expr(name, source_types.get(name), dtype)} AS {name}"
            for name, dtype in schema.items()
            if add_absent or name in source_types
        ],
    )


def conform_trips(raw_trips: DataFrame) -> DataFrame:
    """Conform monthly trip records in any supported layout to the :data:`TRIPS` schema."""
    trips = normalize_columns(raw_trips)
    require_columns(
        trips, ("trip_id", "file_month", *TIME_COLUMNS), "reading trip records"
    )
    return conform(trips, TRIPS)


def _build_cast_expr(name: str, source_type: str | None, target_type: str) -> str:
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if source_type == "string" and target_type == "timestamp_ntz":
        return (
            f"IF({name} RLIKE r'{_TEXT_TIME}', TRY_CAST({name} AS timestamp_ntz), NULL)"
        )
    if source_type in ("float", "double"):
        return f"CAST(nanvl({name}, NULL) AS {target_type})"
    return f"CAST({name} AS {target_type})"
