"""Point-in-polygon lookup as an equi-join between points and ring edges."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    ceil,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    posexplode_outer,
    sequence,
    size,
)

from tallyway.functions.columns import evaluate_once
from tallyway.functions.numbers import all_finite
from tallyway.operators.joins import lookup_join
from tallyway.workspace import materialize

BANDS_PER_COLUMN = 128
_CELL = ["width", "column", "band"]
_MIN_RING_SIZE = 1e-6


class ZoneIndex:
    """Spatial index of zone edges, keyed by grid cell.

    Uses ray casting: a point is inside a ring if an eastward ray crosses it an odd number of times. Cells are
    thin horizontal bands, so a point joins only the few edges near its latitude, regardless of the ring's size.
    Each ring uses a grid whose column width is its extent rounded up to a power of four, so large and
    small zones can share the index. A point probes one cell in each grid in use.
    """

    def __init__(self, zones: DataFrame):
        observation = Observation()
        self._edges = materialize(
            _index_edges_by_cell(zones).observe(
                observation, collect_set("width").alias("widths")
            )
        )
        self._widths = sorted(observation.get["widths"])

    def locate(self, points: DataFrame) -> DataFrame:
        """Join each distinct row to every zone that contains its ``lat`` and ``lon``.

        Adds ``feature_no`` and ``zone_id``. A zone contains a point that is strictly inside the shell of one of its
        polygons and neither in nor on that polygon's holes. Longitude and latitude are treated as planar coordinates.
        """
        # Deduplicate first: two identical rows would count every crossing twice and break the even-odd rule.
        probes = (
            points.filter(all_finite("lat", "lon"))
            .distinct()
            .withColumn("width", explode(lit(self._widths).cast("array<double>")))
            .withColumns(
                {"column": _grid_column(col("lon")), "band": _grid_band(col("lat"))}
            )
        )
        may_intersect = (
            "lat BETWEEN least(y1, y2) AND greatest(y1, y2) AND lon <= greatest(x1, x2)"
        )
        candidates = lookup_join(probes, self._edges, _CELL).filter(may_intersect)
        candidates = candidates.withColumn(
            "turn", expr("(x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)")
        )

        group_keys = [*points.columns, "feature_no", "zone_id"]
        rings = candidates.groupBy(*group_keys, "polygon", "ring").agg(
            expr(
                "count_if((y1 > lat) != (y2 > lat) AND (turn > 0) = (y2 > y1)) % 2 = 1"
            ).alias("enclosed"),
            expr("bool_or(turn = 0 AND lon >= least(x1, x2))").alias("on_border"),
        )
        polygons = rings.filter("enclosed OR on_border").groupBy(*group_keys, "polygon")
        matches = polygons.agg(
            expr("bool_and(ring = 0 AND NOT on_border)").alias("held")
        ).filter("held")
        return matches.select(*group_keys).distinct()

    def zone_ids(self, points: DataFrame) -> DataFrame:
        """Return a materialized lookup table from each distinct ``lat`` and ``lon`` to every containing ``zone_id``."""
        point_zones = self.locate(points.select("lat", "lon").distinct())
        return materialize(point_zones.drop("feature_no").distinct())


def _index_edges_by_cell(zones: DataFrame) -> DataFrame:
    """Assign each edge to the cells whose rays can intersect it: its bands, from the ring's west bound to the edge."""
    coordinates = expr(
        "struct(transform(vertices, v -> get(v, 0)) AS x, transform(vertices, v -> get(v, 1)) AS y)"
    )
    rings = (
        zones.select(
            "feature_no",
            "zone_id",
            posexplode_outer("polygons").alias("polygon", "rings"),
        )
        .select(
            "feature_no",
            "zone_id",
            "polygon",
            posexplode("rings").alias("ring", "vertices"),
        )
        .withColumn("vertices", evaluate_once(coordinates))
        .select("feature_no", "zone_id", "polygon", "ring", "vertices.x", "vertices.y")
    )
    extent = greatest(
        *(array_max(axis) - array_min(axis) for axis in "xy"), lit(_MIN_RING_SIZE)
    )
    next_vertices = (
        concat(F.slice(axis, 2, size(axis)), F.slice(axis, 1, 1)) for axis in "xy"
    )
    edges = (
        rings.withColumns(
            {"west": array_min("x"), "width": F.pow(4, ceil(log(4.0, extent)))}
        )
        .filter(all_finite("west", "width"))
        .select(
            "*",
            inline(arrays_zip("x", "y", *next_vertices)).alias("x1", "y1", "x2", "y2"),
        )
    )
    return (
        edges.withColumn(
            "column",
            explode(
                sequence(_grid_column(col("west")), _grid_column(greatest("x1", "x2")))
            ),
        )
        .withColumn(
            "band",
            explode(
                sequence(
                    _grid_band(least("y1", "y2")), _grid_band(greatest("y1", "y2"))
                )
            ),
        )
        .drop("x", "y", "west")
    )


def _grid_column(lon: Column) -> Column:
    return floor(lon / col("width"))


def _grid_band(lat: Column) -> Column:
    return floor(lat / col("width") * BANDS_PER_COLUMN)
