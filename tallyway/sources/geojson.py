"""GeoJSON readers and writers for zone geometries and the zone and station map layers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    from_json,
    get_json_object,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract,
    struct,
    to_json,
    try_variant_get,
    when,
)

from tallyway.files import File
from tallyway.functions.columns import evaluate_once
from tallyway.functions.json_fields import as_integer, as_string, parse_object
from tallyway.functions.numbers import all_finite
from tallyway.operators.ranking import number_rows
from tallyway.sources.csv_files import read_lines
from tallyway.sources.store import Store
from tallyway.workspace import materialize

# Nesting order: polygon, ring, vertex, then longitude and latitude.
POLYGONS_TYPE = "array<array<array<array<double>>>>"

LAYERS = ("zone_layer", "station_layer")

ZONE_PROPERTIES_SCHEMA = "feature_no long, zone_id long, zone_name string, start_count long, end_count long, total long, bin int"
STATION_PROPERTIES_SCHEMA = (
    "station_name string, start_count long, end_count long, total long, label string"
)

# Matches the short, URN and URL forms of the WGS84 longitude/latitude CRS identifiers.
_WGS84_PATTERN = r"(?i)^(.*[:/])?(CRS:?84|EPSG[:/]([\d.]*[:/])?4326)$"


def parse_zones(features: DataFrame) -> DataFrame:
    """Parse rows of ``feature_no`` and ``feature`` JSON into zones.

    Features are dropped unless ``objectid`` is an integer or a string of digits. ``polygons`` is null
    unless the geometry is a Polygon or a MultiPolygon.
    """
    parsed = features.withColumn(
        "json",
        evaluate_once(parse_object("feature", "properties variant, geometry string")),
    )
    object_id, name, borough = (
        try_variant_get("json.properties", f"$.{key}", data_type)
        for key, data_type in (
            ("objectid", "variant"),
            ("zone", "string"),
            ("borough", "string"),
        )
    )
    digits = regexp_extract(as_string(object_id), r"\A\d+\z", 0)
    return parsed.select(
        "feature_no",
        coalesce(as_integer(object_id), digits.try_cast("long")).alias("zone_id"),
        name.alias("zone_name"),
        borough.alias("borough"),
        _parse_polygons(col("json.geometry")).alias("polygons"),
    ).filter("zone_id IS NOT NULL")


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read FeatureCollection files as ``feature_no`` and ``feature``. Raise ``ValueError`` for a non-WGS84 CRS.

    Each file is read by a single task, so prefer newline-delimited GeoJSON for very large zone datasets.
    """
    collections = spark.read.json(
        path, "crs string, features array<string>", multiLine=True, mode="FAILFAST"
    )
    features = materialize(
        collections.select(
            "_metadata.file_path",
            "crs",
            posexplode_outer("features").alias("index", "feature"),
        )
    )
    _require_wgs84(features, col("crs"))
    numbered, _ = number_rows(
        features.filter("index IS NOT NULL"), ["file_path", "index"]
    )
    return numbered.selectExpr("position + 1 AS feature_no", "feature")


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read newline-delimited GeoJSON, with the same output schema and CRS check as ``read_feature_collection``."""
    features = read_lines(spark, path).selectExpr(
        "line_no AS feature_no", "raw_line AS feature"
    )
    _require_wgs84(features)
    return features


@contextmanager
def exporting(store: Store) -> Iterator[None]:
    """Commit the enclosed writes, then list each layer's files in ``LAYER.manifest``, one relative path per line.

    Map tools only need the manifest to locate an export. Overwriting it publishes the new export
    without deleting any files.
    """
    with store.commit():
        yield
    for layer in set(LAYERS).intersection(store):
        [folder] = store.folders(layer)
        part_files = (
            name
            for name in File(store.spark, folder).names()
            if name.startswith("part-")
        )
        manifest = "".join(
            f"{folder.removeprefix(f'{store.path}/')}/{name}\n" for name in part_files
        )
        File(store.spark, f"{store.path}/{layer}.manifest").write_text(manifest)


def write_zone_layer(store: Store, zones: DataFrame) -> None:
    """Overwrite ``zone_layer`` with one Feature per line, including each zone's counts and ``bin``.

    Must be called inside an ``exporting`` block.
    """
    properties = struct(
        "feature_no", "zone_id", "zone_name", "start_count", "end_count", "total", "bin"
    )
    geometry = struct(
        lit("MultiPolygon").alias("type"), col("polygons").alias("coordinates")
    )
    store.replace(
        "zone_layer",
        zones.select(
            _to_feature_json(properties, when(isnotnull("polygons"), geometry))
        ),
        "text",
    )


def write_station_layer(store: Store, stations: DataFrame) -> None:
    """Overwrite ``station_layer`` with a labelled Point for each station that has finite coordinates.

    Must be called inside an ``exporting`` block.
    """
    counts = format_string(
        "starts: %d, ends: %d, total: %d", "start_count", "end_count", "total"
    )
    label = concat_ws(" | ", "station_name", counts).alias("label")
    properties = struct("station_name", "start_count", "end_count", "total", label)
    point = struct(lit("Point").alias("type"), array("lon", "lat").alias("coordinates"))
    store.replace(
        "station_layer",
        stations.filter(all_finite("lat", "lon")).select(
            _to_feature_json(properties, point)
        ),
        "text",
    )


def read_zone_layer(store: Store) -> DataFrame:
    """Read and parse the exported zone features."""
    feature = from_json(
        "value", f"properties struct<{ZONE_PROPERTIES_SCHEMA}>, geometry string"
    ).alias("feature")
    parsed = store.read("zone_layer").select(feature)
    return parsed.select(
        "feature.properties.*",
        _parse_polygons(col("feature.geometry")).alias("polygons"),
    )


def read_station_layer(store: Store) -> DataFrame:
    """Read and parse the exported station features."""
    schema = f"properties struct<{STATION_PROPERTIES_SCHEMA}>, geometry struct<coordinates array<double>>"
    parsed = store.read("station_layer").select(
        from_json("value", schema).alias("feature")
    )
    return parsed.select(
        "feature.properties.*", "feature.geometry.coordinates"
    ).selectExpr(
        "station_name",
        "coordinates[1] AS lat",
        "coordinates[0] AS lon",
        "start_count",
        "end_count",
        "total",
        "label",
    )


def _parse_polygons(geometry: Column) -> Column:
    """Parse geometry JSON as ``POLYGONS_TYPE``. A Polygon has one less nesting level, so it is wrapped in an array."""
    parsed = from_json(geometry, "type string, coordinates string")
    coordinates_json = when(
        parsed["type"] == "MultiPolygon", parsed["coordinates"]
    ).when(
        parsed["type"] == "Polygon", concat(lit("["), parsed["coordinates"], lit("]"))
    )
    return from_json(coordinates_json, POLYGONS_TYPE)


def _to_feature_json(properties: Column, geometry: Column) -> Column:
    feature = struct(
        lit("Feature").alias("type"),
        properties.alias("properties"),
        geometry.alias("geometry"),
    )
    return to_json(feature, {"ignoreNullFields": "false"}).alias("value")


def _require_wgs84(features: DataFrame, *file_crs: Column) -> None:
    crs_values = array(
        *file_crs,
        *(get_json_object("feature", path) for path in ("$.crs", "$.geometry.crs")),
    )
    declared_crs = features.select(explode(array_compact(crs_values)).alias("crs"))
    crs_name = coalesce(get_json_object("crs", "$.properties.name"), lit(""))
    unsupported = declared_crs.filter(~crs_name.rlike(_WGS84_PATTERN)).first()
    if unsupported:
        raise ValueError(
            f"Zones must be in WGS84 longitude and latitude, but the file declares {unsupported.crs}"
        )
