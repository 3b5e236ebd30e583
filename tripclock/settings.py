"""Column names, limits and thresholds shared across jobs."""

from dataclasses import dataclass

# Model features, in input order. All are treated as numeric.
FEATURES = (
    "trip_distance",
    "passenger_count",
    "pickup_hour",
    "dayofweek",
    "pu_borough_id",
    "do_borough_id",
    "pulocationid",
    "dolocationid",
    "ratecodeid",
    "is_weekend",
    "is_rush_hour",
    "is_airport_trip",
)
CONTINUOUS_FEATURES = ("trip_distance",)
TARGET = "trip_duration_min"

RUSH_HOURS = (7, 8, 9, 17, 18, 19)
AIRPORT_SERVICE_ZONES = ("Airports",)
HOLDOUT_DAYS = 7
SEED = 42


@dataclass(frozen=True)
class CleaningLimits:
    """Bounds for a valid trip. All limits are inclusive except ``min_miles``.

    A pickup exactly at the start of its month is dropped unless ``keep_month_start`` is set.
    """

    min_minutes: float = 1.0
    max_minutes: float = 120.0
    min_miles: float = 0.0
    max_miles: float = 50.0
    min_passengers: int = 1
    max_passengers: int = 6
    keep_month_start: bool = False


@dataclass(frozen=True)
class MonitorSettings:
    """Monitoring thresholds that trigger retraining. Every threshold must be strictly exceeded.

    Attributes:
        drift_score: distance from the baseline above which a feature counts as drifted.
        drifted_pct: percent of drifted features above which the dataset counts as drifted.
        degradation_pct: percent by which the live error may exceed the validation error.
        window_hours: length of a monitoring window; must divide 24.
        min_window_trips: minimum sample size for a drift alert, since smaller windows show drift by chance.
    """

    drift_score: float = 0.1
    drifted_pct: float = 30.0
    degradation_pct: float = 15.0
    window_hours: int = 6
    min_window_trips: int = 200

    def __post_init__(self) -> None:
        if self.window_hours < 1 or 24 % self.window_hours:
            raise ValueError(f"window_hours must divide 24, got {self.window_hours}")
