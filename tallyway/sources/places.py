"""Parse the place registry from CSV lines by field position."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, isnull, size, when
from pyspark.sql.types import DoubleType

from tallyway.functions.columns import evaluate_once
from tallyway.functions.csv_fields import parse_value, split_fields
from tallyway.workspace import repartition_small_table

# Zero-based positions of the place fields. All other fields are ignored.
ID_FIELD = 0
NAME_FIELD = 1
LON_FIELD = 12
LAT_FIELD = 13


def valid_places(lines: DataFrame) -> DataFrame:
    """Return places with finite coordinates. Ranges are not checked, and IDs and names are left unchanged."""
    return (
        _validate_place_lines(lines)
        .filter("reason IS NULL")
        .select("line_no", "place_id", "name", "lat", "lon")
    )


def rejected_place_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with a ``reason`` of ``too_few_fields`` or ``bad_coordinates``."""
    return (
        _validate_place_lines(lines)
        .filter("reason IS NOT NULL")
        .select("line_no", "reason", "raw_line")
    )


def _validate_place_lines(lines: DataFrame) -> DataFrame:
    place_columns = {
        "place_id": get("fields", ID_FIELD),
        "name": get("fields", NAME_FIELD),
        "lat": parse_value(get("fields", LAT_FIELD), DoubleType()),
        "lon": parse_value(get("fields", LON_FIELD), DoubleType()),
    }
    has_too_few_fields = size("fields") <= LAT_FIELD
    has_bad_coordinates = isnull("lat") | isnull("lon")
    reason = when(has_too_few_fields, "too_few_fields").when(
        has_bad_coordinates, "bad_coordinates"
    )
    fields_df = repartition_small_table(lines).withColumn(
        "fields", split_fields("raw_line")
    )
    return fields_df.withColumns(place_columns).withColumn(
        "reason", evaluate_once(reason)
    )
