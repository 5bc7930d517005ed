"""Grid-based single-linkage clustering of places, without enumerating all linked pairs.

A dense area has quadratically many links, but its places fall into few grid cells. Cells are small enough that
all places in a cell are linked, so it is enough to check whether any link exists between each pair of nearby cells.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, struct

from tallyway.functions import sphere
from tallyway.operators.components import connected_components
from tallyway.operators.joins import lookup_join
from tallyway.workspace import materialize

SPLIT_FACTOR = 4
MAX_DIRECT_PAIRS = 14
# Unresolved cell pairs are compared point by point once none of them has more than this many place pairs.
DIRECT_PAIRS = 4096


def place_clusters(places: DataFrame, link_km: float = 0.1) -> DataFrame:
    """Assign each place to a cluster of places transitively connected by distances of at most ``link_km``.

    ``cluster_id`` is the cluster's lowest ``line_no`` and ``cluster_size`` is its number of places.
    """
    cell_width = sphere.chord(link_km) / math.sqrt(3) * 0.99
    if cell_width * 2**sphere.CURVE_BITS <= 2:
        raise ValueError("link_km must be at least 0.011")
    cube = sphere.cube(cell_width)
    points = places.withColumns(sphere.unit_vector())
    points = points.withColumn(
        "cell", sphere.curve_position([cube[axis] for axis in sphere.AXES])
    )
    cells = materialize(
        points.groupBy("cell").agg(
            _cell_summary().alias("outline"), F.min("line_no").alias("first")
        )
    )

    components = connected_components(
        _find_linked_cells(points, cells, cell_width, link_km)
    )
    cell_components = cells.join(
        components.withColumnRenamed("node", "cell"), "cell", "left"
    ).select(
        "cell",
        "first",
        "outline.places",
        coalesce("component", "cell").alias("component"),
    )
    clusters = cell_components.groupBy("component").agg(
        F.min("first").alias("cluster_id"), F.sum("places").alias("cluster_size")
    )
    cell_clusters = lookup_join(
        cell_components, materialize(clusters), ["component"]
    ).select("cell", "cluster_id", "cluster_size")
    return lookup_join(points, materialize(cell_clusters), ["cell"]).select(
        "line_no", "place_id", "cluster_id", "cluster_size"
    )


def _find_linked_cells(
    points: DataFrame, cells: DataFrame, cell_width: float, link_km: float
) -> DataFrame:
    """Return the pairs of cells ``a`` and ``b`` connected by at least one link.

    Two cells or subcells are linked if their representative points are, and are pruned if their bounding boxes
    are too far apart. Unresolved pairs are subdivided and checked again, ending with a point-by-point comparison.
    """
    pairs = _find_nearby_cells(cells, cell_width, link_km)
    parent_key = col("cell")
    edges = []
    for depth in range(1, MAX_DIRECT_PAIRS + 2):
        checked = materialize(_check_pair_links(pairs, link_km))
        edges.append(checked.filter("linked").select("link"))
        unresolved = checked.filter("NOT (a.one_spot AND b.one_spot)").join(
            edges[-1], "link", "left_anti"
        )
        max_pair_count = unresolved.agg(
            F.max(col("a.places").cast("double") * col("b.places"))
        ).first()[0]
        if max_pair_count is None:
            break
        compare_points = max_pair_count <= DIRECT_PAIRS or depth == MAX_DIRECT_PAIRS
        cube = sphere.cube(cell_width / SPLIT_FACTOR**depth).alias("cube")
        child_key = struct("lat", "lon") if compare_points else struct("cell", cube)
        pairs = _split_pairs(
            unresolved, points.withColumns({"whole": parent_key, "part": child_key})
        )
        parent_key = child_key
    return reduce(DataFrame.union, edges).select("link.a", "link.b")


def _find_nearby_cells(
    cells: DataFrame, cell_width: float, link_km: float
) -> DataFrame:
    """Return candidate cell pairs whose bounding boxes may be within ``link_km``. The grid bounds the pair count."""
    search_radius = sphere.chord(link_km) + cell_width * 1.01
    cell_centres = cells.withColumns(
        {
            axis: expr(f"(outline.{axis}_min + outline.{axis}_max) / 2")
            for axis in sphere.AXES
        }
    )
    probe_cells = cell_centres.select(
        explode(sphere.cubes_within(search_radius)), "cell", "outline"
    ).toDF("cube", "a_part", "a")
    indexed_cells = cell_centres.select(
        sphere.cube(2 * search_radius), "cell", "outline"
    ).toDF("cube", "b_part", "b")
    pairs = lookup_join(probe_cells, indexed_cells, ["cube"]).filter("a_part < b_part")
    return pairs.withColumn("link", expr("named_struct('a', a_part, 'b', b_part)"))


def _check_pair_links(pairs: DataFrame, link_km: float) -> DataFrame:
    is_linked = sphere.distance_between(col("a.witness"), col("b.witness")) <= link_km
    boxes_in_range = sphere.least_squared_chord("a", "b") <= sphere.chord(link_km) ** 2
    return pairs.filter(boxes_in_range).select(
        "link", "a_part", "b_part", "a", "b", is_linked.alias("linked")
    )


def _split_pairs(unresolved: DataFrame, points: DataFrame) -> DataFrame:
    """Expand each pair of parent cells into all pairs of their subcells."""
    parent_keys = materialize(
        unresolved.select(explode(array("a_part", "b_part")).alias("whole")).distinct()
    )
    candidate_points = lookup_join(points, parent_keys, ["whole"], "left_semi")
    subcells = materialize(
        candidate_points.groupBy("whole", "part").agg(_cell_summary().alias("outline"))
    )
    pairs = unresolved.selectExpr("link", "a_part AS a_whole", "b_part AS b_whole")
    for side in "ab":
        pairs = pairs.join(
            subcells.toDF(f"{side}_whole", f"{side}_part", side), f"{side}_whole"
        )
    return pairs


def _cell_summary() -> Column:
    """Aggregate places into a count, a representative point, a single-location flag and a bounding box."""
    point = struct("lat", "lon")
    return struct(
        count("*").alias("places"),
        F.min(point).alias("witness"),
        (F.min(point) == F.max(point)).alias("one_spot"),
        *sphere.box_around_points(),
    )
