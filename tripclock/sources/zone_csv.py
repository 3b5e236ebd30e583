"""Read and write the zone lookup as a quoted CSV file with a header."""

from pyspark.sql import DataFrame, SparkSession

from tripclock.sources import schemas

# RFC 4180 quoting. Leading and trailing whitespace in names is significant.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TEXT_COLUMNS = ("borough", "zone_name", "service_zone")


def write_zone_csv(zones: DataFrame, path: str) -> None:
    """Write the lookup as CSV with every field quoted."""
    zones.select(*schemas.ZONES).write.csv(path, quoteAll=True, **_CSV_OPTIONS)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup by column position. Raise if a zone id is null or duplicated."""
    zones = spark.read.csv(
        path,
        schemas.to_ddl(schemas.ZONES),
        multiLine=True,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    require_unique_ids(zones)
    return blank_to_null(zones)


def require_unique_ids(zones: DataFrame) -> None:
    """Raise unless zone ids are non-null and unique, since duplicate join keys would fan out trips."""
    invalid_ids = (
        zones.groupBy("locationid").count().filter("locationid IS NULL OR count > 1")
    )
    invalid_row = invalid_ids.first()
    if invalid_row and invalid_row.locationid is None:
        raise ValueError("the zone lookup has a zone without an id")
    if invalid_row:
        raise ValueError(f"the zone lookup repeats zone id {invalid_row.locationid}")


def blank_to_null(zones: DataFrame) -> DataFrame:
    """Replace empty strings and exact 'N/A' values with null."""
    text_exprs = [
        f"IF({name} IN ('', 'N/A'), NULL, {name}) AS {name}" for name in _TEXT_COLUMNS
    ]
    return zones.selectExpr("locationid", *text_exprs)
