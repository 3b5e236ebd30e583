"""Split trips by time, so that a model is always evaluated on trips later than its training data."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tripclock.frames import require_columns
from tripclock.functions.clock import timestamp_ntz_literal
from tripclock.functions.labels import decode_labels
from tripclock.functions.numeric import log_target, percent
from tripclock.operators.quantiles import describe
from tripclock.settings import HOLDOUT_DAYS, TARGET

SPLITS = ("train", "val", "test")


class EmptySplitError(ValueError):
    """Raised when the trips do not span enough time to populate a required split."""


def compute_split_cutoffs(
    latest_pickup: datetime | None, days: int = HOLDOUT_DAYS
) -> dict[str, datetime | None]:
    """Return the inclusive end timestamp of each split, given the latest pickup."""
    holdout_period = timedelta(days=days)
    return {
        "train": latest_pickup and latest_pickup - 2 * holdout_period,
        "val": latest_pickup and latest_pickup - holdout_period,
        "test": latest_pickup,
    }


@dataclass(frozen=True)
class TimeSplit:
    """Trips labelled with their ``split_name``, and the inclusive end timestamp of each split."""

    trips: DataFrame
    ends: dict[str, datetime | None]

    @classmethod
    def of(cls, trips: DataFrame, days: int = HOLDOUT_DAYS) -> "TimeSplit":
        """Assign the ``days`` up to the latest pickup to test, the prior ``days`` to val, the rest to train."""
        require_columns(trips, ["pickup_datetime"], "splitting by time")
        return cls.at(
            trips,
            compute_split_cutoffs(trips.agg(F.max("pickup_datetime")).first()[0], days),
        )

    @classmethod
    def at(cls, trips: DataFrame, cutoffs: dict[str, datetime | None]) -> "TimeSplit":
        """Split trips at the given inclusive cutoffs."""
        pickup_time = col("pickup_datetime")
        split_name = (
            when(pickup_time > timestamp_ntz_literal(cutoffs["val"]), "test")
            .when(pickup_time > timestamp_ntz_literal(cutoffs["train"]), "val")
            .otherwise("train")
        )
        return cls(trips.withColumn("split_name", split_name), cutoffs)

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self._between(through="train")

    @property
    def val(self) -> DataFrame:
        """The validation set, used for model selection."""
        return self._between(after="train", through="val")

    @property
    def test(self) -> DataFrame:
        """The test set, used only for evaluation."""
        return self._between(after="val")

    @property
    def held_out(self) -> DataFrame:
        """The validation and test sets combined."""
        return self._between(after="train")

    def sizes(self) -> dict[str, int]:
        """Return the row count of each split."""
        return dict.fromkeys(SPLITS, 0) | dict(
            self.trips.groupBy("split_name").count().collect()
        )

    def require_rows(self, *split_names: str) -> "TimeSplit":
        """Raise :class:`EmptySplitError` if any of the given splits (all by default) is empty."""
        sizes = self.sizes()
        empty_splits = [name for name in split_names or SPLITS if not sizes[name]]
        if empty_splits:
            raise EmptySplitError(
                f"no trips in the split(s) {', '.join(empty_splits)}; sizes are {sizes}"
            )
        return self

    def summary(self) -> DataFrame:
        """Return the cutoff, row count and label statistics of each non-empty split."""
        statistics = {
            "mean_min": "mean",
            "median_min": 0.5,
            "stddev_min": "stddev",
            "shortest_min": "min",
            "longest_min": "max",
        }
        stats_df = describe(
            self.trips, ["split_name"], TARGET, {"trips": "count", **statistics}
        )
        cutoffs = {
            name: timestamp_ntz_literal(cutoff) for name, cutoff in self.ends.items()
        }
        return stats_df.select(
            "split_name",
            decode_labels(col("split_name"), cutoffs).alias("ends_at"),
            "trips",
            percent(col("trips"), F.sum("trips").over(Window.partitionBy())).alias(
                "share_pct"
            ),
            *statistics,
            log_target(col("shortest_min")).alias("shortest_log"),
            log_target(col("longest_min")).alias("longest_log"),
        )

    def _between(
        self, after: str | None = None, through: str | None = None
    ) -> DataFrame:
        """Filter directly on pickup time, so predicate pushdown can skip files and row groups."""
        df = self.trips
        if after:
            df = df.filter(
                col("pickup_datetime") > timestamp_ntz_literal(self.ends[after])
            )
        if through:
            df = df.filter(
                col("pickup_datetime") <= timestamp_ntz_literal(self.ends[through])
            )
        return df
