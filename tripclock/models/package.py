"""Spark ML pipeline stages for feature engineering and trip duration prediction.

Together they predict the duration in minutes from data available at pickup. They can be chained with any other
stages. ``PipelineModel.save`` and ``PipelineModel.load`` cover all their state: trees, metadata, zones and rules.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tripclock.frames import require_columns
from tripclock.models.model import Model
from tripclock.models.scoring import (
    first_missing_feature,
    predicted_minutes,
    require_features,
)
from tripclock.models.store import ModelShelf
from tripclock.operators.features import with_calendar
from tripclock.operators.zones import enrich_zones
from tripclock.settings import AIRPORT_SERVICE_ZONES, FEATURES, RUSH_HOURS
from tripclock.sources import schemas
from tripclock.sources.folders import join_path
from tripclock.sources.zone_csv import require_unique_ids

# Booking columns required in addition to the pickup time.
BOOKING_COLUMNS = (
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "passenger_count",
    "ratecodeid",
)


class _PersistableStage(Transformer, MLReadable, MLWritable):
    """Base class for stages that persist tables alongside their params."""

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        """Save the state that is not stored in params."""
        raise NotImplementedError

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        """Load the state written by :meth:`save_tables`."""
        raise NotImplementedError


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        """Write the metadata last so that a partially saved stage cannot be loaded."""
        self.instance.save_tables(self.sparkSession, join_path(path, "data"))
        super().saveImpl(path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> _PersistableStage:
        stage = super().load(path)
        stage.load_tables(self.sparkSession, join_path(path, "data"))
        return stage


class TripFeatures(_PersistableStage):
    """Derives the twelve features using only the pickup time and :data:`BOOKING_COLUMNS`.

    No rows are dropped: a feature that cannot be derived is null. Features overwrite existing columns
    of the same name, and all other columns pass through.
    """

    pickupCol = Param(
        Params._dummy(),
        "pickupCol",
        "the column with the pickup time",
        TypeConverters.toString,
    )
    boroughs = Param(
        Params._dummy(),
        "boroughs",
        "the boroughs in the order of their ids",
        TypeConverters.toListString,
    )
    rushHours = Param(
        Params._dummy(),
        "rushHours",
        "the hours that count as rush hours",
        TypeConverters.toListInt,
    )
    airportZones = Param(
        Params._dummy(),
        "airportZones",
        "the service zones of airports",
        TypeConverters.toListString,
    )

    def __init__(self, zones: DataFrame | None = None, **params: object) -> None:
        super().__init__()
        self.zones = zones
        self._setDefault(
            pickupCol="tpep_pickup_datetime",
            boroughs=[],
            rushHours=list(RUSH_HOURS),
            airportZones=list(AIRPORT_SERVICE_ZONES),
        )
        self._set(**params)

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        self.zones.write.parquet(folder)

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        self.zones = schemas.read_with_schema(spark, schemas.ZONES, folder)

    def _transform(self, trips: DataFrame) -> DataFrame:
        pickup_col, boroughs, rush_hours, airport_zones = map(
            self.getOrDefault,
            (self.pickupCol, self.boroughs, self.rushHours, self.airportZones),
        )
        require_columns(trips, (pickup_col, *BOOKING_COLUMNS), "deriving the features")
        input_cols = {name: name for name in BOOKING_COLUMNS} | {
            "pickup_datetime": pickup_col
        }
        packed_df = _pack_row_with_inputs(trips, input_cols, schemas.TRIP_FEATURES)
        features_df = with_calendar(
            enrich_zones(packed_df, self.zones, boroughs, airport_zones), rush_hours
        )
        return _unpack_row_with_outputs(features_df, FEATURES)


class DurationModel(_PersistableStage):
    """Adds the predicted minutes or, for incomplete rows, the name of the first null or NaN feature."""

    predictionCol = Param(
        Params._dummy(),
        "predictionCol",
        "the column for the minutes",
        TypeConverters.toString,
    )
    missingCol = Param(
        Params._dummy(),
        "missingCol",
        "the column for the lacking feature",
        TypeConverters.toString,
    )

    def __init__(self, model: Model | None = None, **params: object) -> None:
        super().__init__()
        self.model = model
        self._setDefault(predictionCol="predicted_min", missingCol="missing_feature")
        self._set(**params)

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        ModelShelf(spark, folder).publish(self.model)

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        self.model = ModelShelf(spark, folder).load()

    def _transform(self, trips: DataFrame) -> DataFrame:
        require_features(trips, self.model)
        features = self.model.features
        missing = first_missing_feature(self.model)
        output_cols = {
            self.getOrDefault(self.missingCol): missing,
            self.getOrDefault(self.predictionCol): when(
                missing.isNull(), predicted_minutes(self.model)
            ),
        }
        packed_df = _pack_row_with_inputs(
            trips, dict(zip(features, features)), dict.fromkeys(features, "double")
        )
        return _unpack_row_with_outputs(
            packed_df.withColumns(output_cols), list(output_cols)
        )


def package_model(
    model: Model, zones: DataFrame, rush_hours: Sequence[int] = RUSH_HOURS
) -> PipelineModel:
    """Build a pipeline from the model and the feature rules and borough encoding it was trained with."""
    model.require_numbering()
    require_unique_ids(zones)
    feature_stage = TripFeatures(
        zones, boroughs=list(model.boroughs), rushHours=list(rush_hours)
    )
    return PipelineModel([feature_stage, DurationModel(model)])


def _pack_row_with_inputs(
    trips: DataFrame, input_cols: dict[str, str], schema: schemas.Schema
) -> DataFrame:
    """Select and cast a stage's inputs, nesting the original columns in a ``row`` struct to avoid name collisions."""
    df = trips.select(
        struct("*").alias("row"),
        *[col(source).alias(name) for name, source in input_cols.items()]
    )
    return schemas.conform(
        df, {name: schema[name] for name in input_cols}, keep=["row"]
    )


def _unpack_row_with_outputs(df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Flatten the ``row`` struct and append a stage's outputs, replacing columns of the same name."""
    passthrough = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in map(str.lower, output_cols)
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough], *output_cols
    )
