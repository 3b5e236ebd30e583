"""Builders for small test inputs. All trips, zones, requests and models are synthetic."""

import itertools
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripclock.settings import FEATURES, RUSH_HOURS
from tripclock.sources import schemas

NAN = math.nan
JULY_START = datetime(2022, 7, 1)
AUGUST_START = datetime(2022, 8, 1)

ZONES = [
    dict(zip(schemas.ZONES, values))
    for values in [
        (1, "Centre", "Old Town", "Core Zone"),
        (2, "Centre", 'The "Quay", east ', "Core Zone"),
        (3, "Évora", "Skyport", "Airports"),
        (4, "Zed", "Far Airport", "ZED"),
        (5, "N/A", "N/A", "N/A"),
        (6, "Unknown", "", None),
        (7, "Isle", "Ferry\\Landing\r\nNorth", "Outer Zone"),
        (8, "centre ", " n/a", "airports"),
    ]
]
BOROUGHS = ["Centre", "Unknown", "Zed", "Évora"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NEWER_COLUMNS = ("congestion_surcharge", "airport_fee")
_LEGACY_TRIPS = {
    **{
        name: dtype
        for name, dtype in schemas.TRIPS.items()
        if name not in _NEWER_COLUMNS
    },
    **dict.fromkeys(schemas.TIME_COLUMNS, "string"),
    **dict.fromkeys(
        ["vendorid", "passenger_count", "ratecodeid", "payment_type"], "int"
    ),
}
_SCHEMAS = {
    "raw_trips": schemas.DELIVERED_TRIPS,
    "legacy_trips": dict(sorted(_LEGACY_TRIPS.items())),
    "zone_lookup": schemas.ZONES,
    "holiday_calendar": schemas.HOLIDAYS,
    "trip_features": schemas.TRIP_FEATURES,
    "live_trips": schemas.LIVE_TRIPS,
    "prediction_requests": schemas.PREDICTION_REQUESTS,
}
_trip_id_counter = itertools.count(1)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table using the named input table's schema, or infer one if none is defined."""
    columns = _SCHEMAS.get(name)
    schema = columns and pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **tables: list[dict] | pa.Table) -> str:
    """Write each table as one Parquet file."""
    for name, rows in tables.items():
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def write_feed_file(data_dir: str, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a feed. The file stays hidden until fully written."""
    feed_dir = Path(data_dir) / f"{name}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), feed_dir / ".landing")
    (feed_dir / ".landing").rename(feed_dir / f"part-{next(_trip_id_counter)}.parquet")


def make_raw_trip(
    pickup: datetime | None = datetime(2023, 1, 10, 12),
    seconds: float = 600,
    **overrides,
) -> dict:
    """Build a raw trip whose defaults pass every cleaning rule, then apply the overrides."""
    return {
        **dict.fromkeys(schemas.DELIVERED_TRIPS, 0.0),
        "trip_id": next(_trip_id_counter),
        "file_month": f"{pickup:%Y-%m}" if pickup else "2023-01",
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup and pickup + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        **overrides,
    }


def make_featured_trip(
    pickup: datetime = JULY_START, minutes: float = 10.0, **overrides
) -> dict:
    """Build a trip with model features, usable as a ``trip_features`` or ``live_trips`` row."""
    return {
        "trip_id": next(_trip_id_counter),
        "pickup_datetime": pickup,
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_distance": 2.0,
        "passenger_count": 1,
        "ratecodeid": 1,
        "pickup_hour": pickup.hour,
        "dayofweek": pickup.weekday(),
        "is_weekend": int(pickup.weekday() >= 5),
        "is_rush_hour": int(pickup.hour in RUSH_HOURS),
        "pu_borough_id": 0,
        "do_borough_id": 0,
        "is_airport_trip": 0,
        "trip_duration_min": minutes,
        "reported_at": pickup + timedelta(hours=1),
        **overrides,
    }


def generate_trips(
    count: int,
    start: datetime = JULY_START,
    days: int = 28,
    pace: float = 3.0,
    first_id: int = 10**6,
) -> list[dict]:
    """Generate trips whose duration depends on distance, rush hour and the airport flag.

    Pickups are skewed: about a third fall in a single zone.
    """
    rng, trips = random.Random(first_id), []
    for trip_id in range(first_id, first_id + count):
        pickup = start + timedelta(seconds=rng.randrange(days * 86_400))
        miles = min(0.2 + rng.expovariate(0.3), 20.0)
        is_airport = int(rng.random() < 0.15)
        minutes = (
            2
            + pace * miles * (1.3 if pickup.hour in RUSH_HOURS else 1)
            + 6 * is_airport
        )
        features = {
            "pulocationid": 1 if rng.random() < 1 / 3 else rng.randint(2, 40),
            "dolocationid": rng.randint(1, 40),
            "passenger_count": rng.choice([1, 1, 2, 6]),
            "ratecodeid": 2 if is_airport else rng.choice([1, 1, 1, 1, 6, 7, 99]),
            "pu_borough_id": rng.randint(0, 3),
            "is_airport_trip": is_airport,
        }
        noisy_minutes = min(max(minutes + rng.gauss(0, 1), 1.0), 120.0)
        trips.append(
            make_featured_trip(
                pickup, noisy_minutes, trip_id=trip_id, trip_distance=miles, **features
            )
        )
    return trips


def make_payload(trip: dict | None = None, **overrides) -> str:
    """Build the JSON payload for a trip duration prediction request."""
    trip = trip or make_featured_trip()
    return json.dumps({name: trip[name] for name in FEATURES} | overrides)


def make_request(
    body: str | None, received_at: datetime = AUGUST_START, trip_id: int | None = None
) -> dict:
    """Build a prediction request row."""
    return {
        "request_id": next(_trip_id_counter),
        "received_at": received_at,
        "trip_id": trip_id,
        "payload": body,
    }


# A tree is a leaf (value, cover) or a split (feature, threshold, left, right).
STUMPS = [
    ("trip_distance", 4.0, (10.0, 75), (26.0, 25)),
    ("pickup_hour", 16.5, (0.0, 75), (2.0, 25)),
    ("is_airport_trip", 0.5, (0.0, 75), (8.0, 25)),
    ("ratecodeid", 1.5, (0.0, 75), (1.0, 25)),
]
_EARLY_AIRPORT_SUBTREE = ("pickup_hour", 6.0, (5.0, 1), (7.7, 4))
DEEP_TREE = (
    "trip_distance",
    3.0,
    ("pickup_hour", 9.0, ("trip_distance", 1.0, (-3.1, 7), (-0.7, 20)), (0.3, 33)),
    (
        "dolocationid",
        20.0,
        (1.9, 11),
        ("is_airport_trip", 0.0, (2.3, 24), _EARLY_AIRPORT_SUBTREE),
    ),
)


def make_saved_model(
    name: str, role: str, trees: list, family: str = "boosted", **overrides
) -> dict:
    """Build a model catalogue entry with its trees embedded; see :func:`make_model_tables`."""
    return {
        "model_id": next(_trip_id_counter),
        "model_name": name,
        "standing": role,
        "model_family": family,
        "trained_on": "2022-06",
        "features": list(FEATURES),
        "boroughs": BOROUGHS,
        "log_transform": False,
        "base_score": 0.0,
        "val_metrics": {"mae": 4.0, "rmse": 5.0, "r2": 0.5},
        "hyperparams": '{"max_depth": 1, "learning_rate": 0.5}',
        "trees": trees,
        **overrides,
    }


def make_model_tables(*models: dict) -> dict[str, list[dict]]:
    """Build ``saved_models`` and ``model_nodes`` rows, defaulting to one champion model using :data:`STUMPS`."""
    models = models or [make_saved_model("stumps", "champion", STUMPS)]
    nodes = [
        {
            "node_id": next(_trip_id_counter),
            "model_id": model["model_id"],
            "tree_no": tree_no,
            **node,
        }
        for model in models
        for tree_no, tree in enumerate(model["trees"])
        for node in _flatten_tree(tree, model["features"], 0)
    ]
    entries = [
        {key: value for key, value in model.items() if key != "trees"}
        for model in models
    ]
    return {"saved_models": entries, "model_nodes": nodes[::-1]}


def _flatten_tree(tree: tuple, features: list[str], node_no: int) -> list[dict]:
    node = dict(
        node_no=node_no,
        feature_no=-1,
        threshold=0.0,
        left_no=-1,
        right_no=-1,
        leaf_value=0.0,
    )
    if len(tree) == 2:
        return [node | {"leaf_value": tree[0], "cover": tree[1]}]
    # Heap-style node numbers can have gaps, and the right child gets the lower number.
    left = _flatten_tree(tree[2], features, 2 * node_no + 2)
    right = _flatten_tree(tree[3], features, 2 * node_no + 1)
    split = {
        "feature_no": features.index(tree[0]),
        "threshold": tree[1],
        "left_no": left[0]["node_no"],
        "right_no": right[0]["node_no"],
        "cover": left[0]["cover"] + right[0]["cover"],
    }
    return [node | split, *left, *right]


def make_dirty_tables() -> dict[str, list[dict]]:
    """Build all input tables with realistic data quality issues at an exaggerated rate."""
    rng = random.Random(7)
    history = generate_trips(420)
    latest_pickup = max(trip["pickup_datetime"] for trip in history)
    history += [
        make_featured_trip(latest_pickup - timedelta(days=days)) for days in (7, 14)
    ]
    # Exclude training trips on Wednesdays before 06:00 so those windows have no baseline.
    history = [
        trip for trip in history if trip["dayofweek"] != 2 or trip["pickup_hour"] >= 6
    ]
    live = _make_dirty_reports(rng, history)
    requests = [
        make_request(
            make_payload(t), t["pickup_datetime"], rng.choice([t["trip_id"], None, 5])
        )
        for t in live
    ]
    requests = [request for request in requests if "NaN" not in request["payload"]]
    requests += [
        make_request(make_payload(), AUGUST_START, live[1]["trip_id"])
        for _ in range(100)
    ]
    # These payloads are intentionally malformed.
    requests += [
        make_request(body)
        for body in (None, "", "[]", make_payload()[:-9], make_payload(dayofweek="1"))
    ]
    log_tree = (
        "trip_distance",
        2.5,
        (-0.4, 3),
        ("pickup_hour", 12.0, (0.5, 1), (0.7, 2)),
    )
    feature_subset = ["pickup_hour", "trip_distance"]
    model_tables = make_model_tables(
        make_saved_model(
            "dummy_mean",
            "baseline",
            [(0.0, 9)],
            "mean",
            base_score=14.0,
            hyperparams="{}",
        ),
        make_saved_model("stumps.v2", "champion", [*STUMPS, DEEP_TREE]),
        make_saved_model(
            "plateau", "challenger", [*STUMPS, DEEP_TREE, *[(0.0, 1)] * 52, (-0.1, 1)]
        ),
        make_saved_model(
            "log",
            "baseline",
            [log_tree],
            log_transform=True,
            base_score=2.5,
            features=feature_subset,
        ),
    )
    return {
        "raw_trips": _make_dirty_records(rng),
        "legacy_trips": _make_dirty_legacy_records(),
        "zone_lookup": ZONES,
        "holiday_calendar": [
            {"holiday_date": date(2023, 3, 12), "holiday_name": name}
            for name in ("A", None)
        ],
        "trip_features": history,
        "live_trips": live + live[:30],
        "prediction_requests": requests + requests[-20:],
        **model_tables,
    }


def _make_dirty_records(rng: random.Random) -> list[dict]:
    edge_cases = {
        "seconds": [-30, -30, 0, 59.999999, 60, 7200, 7200.000001, 10_800, 90_000],
        "trip_distance": [0.0, -0.0, -1.0, 0.01, 30.0, 50.0, 50.01, 9e4, NAN, None],
        "passenger_count": [0, 2, 6, 7, NAN, None],
        "ratecodeid": [2, 3, 6, 7, 99, NAN, None],
        "store_and_fwd_flag": ["Y", "y", "", " ", None],
        "pulocationid": [2, 3, 4, 5, 6, 8, 999, None],
        "dolocationid": [1, 3, 4, 5, 6, 7, 8, 999, None],
        "vendorid": [2, 2, 6, None],
        "payment_type": [0, 2, 6, 7, None],
        "fare_amount": [-5.0, 0.0, 100.0, 250.0, NAN, None],
    }
    records = []
    for _ in range(600):
        start = rng.choice([datetime(2023, 1, 1), datetime(2023, 3, 1)])
        overrides = {
            "seconds": rng.uniform(60, 2400),
            "trip_distance": rng.uniform(0.1, 12),
        }
        overrides |= {
            name: rng.choice(values)
            for name, values in edge_cases.items()
            if rng.random() < 0.3
        }
        records.append(
            make_raw_trip(start + timedelta(days=rng.uniform(0, 31)), **overrides)
        )
    records += [make_raw_trip(datetime(2023, 1, 14, 8, 30)) for _ in range(300)]
    records += [make_raw_trip(datetime(2023, 3, 12, hour, 30), 3600) for hour in (1, 2)]
    records += [
        make_raw_trip(datetime(2023, 1, 5), trip_distance=miles)
        for miles in (NAN, None)
    ]
    edge_case_pickups = [
        None,
        datetime(2023, 1, 1),
        datetime(2023, 2, 1),
        datetime(2008, 12, 31),
    ]
    records += [
        make_raw_trip(pickup, file_month="2023-01") for pickup in edge_case_pickups
    ]
    month_end = datetime(2023, 2, 28, 23, 59, 59, 999_999)
    return [
        *records,
        make_raw_trip(tpep_dropoff_datetime=None),
        make_raw_trip(month_end),
    ]


def _make_dirty_legacy_records() -> list[dict]:
    # All timestamps except the first are intentionally malformed.
    timestamps = [
        "2018-11-05 08:15:00",
        "2018-11-05 8:15:00",
        "2018-11-05T08:15:00",
        "2018-11-05 08:15:00\n",
        "2018-11-05 08:15:00.5",
        "2018-11-05 24:00:00",
        "2018-11-05 08:15:60",
        "2018-11-31 08:15:00",
        "2018-11-05",
        "",
        None,
    ]
    common_fields = {
        "file_month": "2018-11",
        "dropoff_datetime": "2018-12-02 00:00:00",
        "extra": NAN,
    }
    return [
        make_raw_trip(pickup_datetime=timestamp, **common_fields)
        for timestamp in timestamps
    ]


def _make_dirty_reports(rng: random.Random, history: list[dict]) -> list[dict]:
    reports = generate_trips(260, AUGUST_START, days=9, pace=4.0, first_id=2 * 10**6)
    invalid_overrides = [
        {"trip_distance": NAN},
        {"trip_distance": 0.0},
        {"trip_distance": -2.0},
        {"trip_distance": 80.0},
        {"ratecodeid": None, "passenger_count": None},
        {"passenger_count": 0},
        {"trip_duration_min": None},
        {"trip_duration_min": NAN},
        {"trip_duration_min": 120.5},
    ]
    for report in reports[::7]:
        report |= rng.choice(invalid_overrides)
    reports += [
        make_featured_trip(AUGUST_START + timedelta(hours=6)) for _ in range(210)
    ]
    return [
        *reports,
        history[0] | {"trip_duration_min": 33.0},
        history[1] | {"pickup_datetime": AUGUST_START},
    ]
