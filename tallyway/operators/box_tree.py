"""Exact distance searches that prune by bounding box to avoid a cross join of all points.

Points are sorted along a space-filling curve and split into equal-sized leaves, which are grouped into
parent nodes in the same way, up to a root. Each level is a table. A search traverses two trees with one join per
level, keeping only the node pairs whose bounding boxes could still contain a result. Nodes are split by row
count rather than area, so dense regions and duplicate coordinates do not skew node sizes.

Points in the remaining leaves are compared by chord distance, which takes only a few multiplications. The
haversine distance is computed only for the candidates that pass this filter.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    least,
    lit,
    shiftright,
    struct,
    transform,
    when,
)

from tallyway.functions import sphere
from tallyway.functions.numbers import int_div
from tallyway.operators.joins import lookup_join
from tallyway.operators.ranking import top_k_per_group, kth_value, number_rows
from tallyway.workspace import materialize, target_partition_count

FANOUT = 16
ROOT_FANOUT = 256

# Relative tolerance for squared chords, since rounding could put a value on either side of a bound.
_MARGIN = 1 + 1e-14


class BoxTree:
    """A spatial index over rows with finite ``lat`` and ``lon``. Rows with the same ``label`` are never paired."""

    def __init__(self, points: DataFrame, label: Column):
        labelled_points = points.select(
            struct("*").alias("point"), label.alias("label")
        )
        # Recomputing the unit vectors is cheaper than carrying them through the sort.
        vector_cols = sphere.unit_vector("point.lat", "point.lon")
        keyed_points = (
            labelled_points.withColumns(vector_cols)
            .withColumns(_z_order_keys())
            .drop(*vector_cols)
        )
        sorted_points, num_points = number_rows(
            keyed_points, ["coarse", "fine", "point"]
        )
        self._tiers = [
            materialize(_build_leaves(sorted_points.withColumns(vector_cols)))
        ]
        while num_points > FANOUT ** len(self._tiers) * ROOT_FANOUT:
            self._tiers.append(materialize(_build_parents(self._tiers[-1], FANOUT)))

    @property
    def height(self) -> int:
        return len(self._tiers)

    def tier(self, level: int) -> DataFrame:
        """Return a level's ``node``, ``box`` and ``children``. Level 0 is the leaves; ``height`` and above, the root."""
        return (
            self._tiers[level]
            if level < self.height
            else _build_parents(self.tier(level - 1), ROOT_FANOUT)
        )


def find_closest_candidates(tree: BoxTree, k: int) -> DataFrame:
    """Return candidate pairs (``a``, ``b``), lower label first, that include the ``k`` closest pairs and all ties.

    The candidates also include the ``k`` closest pairs with distinct locations.
    """
    # Pairs within a leaf need no join, and usually give a much tighter bound than any pair of boxes.
    intra_leaf_bounds = materialize(
        _pairs_in_leaves(tree).filter("near > 0").select("far").orderBy("far").limit(k)
    )

    def build_filter(disjoint_pairs: DataFrame) -> Column:
        upper_bound = least(
            kth_value(intra_leaf_bounds, "far", k),
            kth_value(disjoint_pairs, "far", k),
            lit(math.inf),
        )
        return col("near") <= upper_bound * _MARGIN

    return _self_join_tree(tree, build_filter)


def find_farthest_candidates(tree: BoxTree, k: int) -> DataFrame:
    """Return candidate pairs (``a``, ``b``), lower label first, that include the ``k`` farthest pairs and all ties."""

    def build_filter(disjoint_pairs: DataFrame) -> Column:
        return col("far") * _MARGIN >= coalesce(
            kth_value(disjoint_pairs, "near", k, descending=True), lit(0.0)
        )

    return _self_join_tree(tree, build_filter)


def nearest(
    queries: BoxTree, targets: BoxTree, max_distance_km: float = math.inf
) -> DataFrame:
    """Join each query row ``a`` to the nearest target row ``b`` with a different label, adding ``distance_km``.

    Ties go to the target that sorts first, column by column. Queries with no target within ``max_distance_km`` are
    dropped.
    """
    max_squared_chord = lit(sphere.chord(max_distance_km) ** 2)

    def prune(box_pairs: DataFrame) -> DataFrame:
        covers_all_queries = "b.low < b.high OR b.low NOT BETWEEN a.low AND a.high"
        node_bounds = materialize(
            box_pairs.filter(covers_all_queries)
            .groupBy("a_node")
            .agg(F.min("far").alias("bound"))
        )
        bounded_pairs = lookup_join(
            box_pairs.filter(col("near") <= max_squared_chord * _MARGIN),
            node_bounds,
            ["a_node"],
            "left",
        )
        return bounded_pairs.filter(
            col("near") <= least("bound", max_squared_chord) * _MARGIN
        )

    # Leaf pairs carry only a summary of the target leaf. Each point is then joined to just the leaves it must search.
    leaf_pairs = materialize(
        _repartition_pairs(_traverse_trees(queries, targets, prune))
    )
    squared_chord_to_box = sphere.squared_chord_to_box("a", "b_box")
    query_leaves = queries.tier(0).selectExpr("node AS a_node", "children AS a")
    target_leaves = targets.tier(0).selectExpr("node AS b_node", "children AS b")
    target_box = col("box").dropFields("node", "low", "high").alias("b_box")
    sample_point = array(col("children")[0].dropFields("position", "point")).alias("b")
    target_summaries = materialize(
        targets.tier(0).select(col("node").alias("b_node"), target_box, sample_point)
    )

    def join_target_summaries(left_leaves: DataFrame, summary_col: str) -> DataFrame:
        pairs_with_summary = lookup_join(
            leaf_pairs, target_summaries.select("b_node", summary_col), ["b_node"]
        )
        return lookup_join(
            pairs_with_summary, left_leaves, ["a_node"], same_keys=leaf_pairs
        ).withColumn("a", explode("a"))

    def join_target_points(
        query_points: DataFrame, right_leaves: DataFrame
    ) -> DataFrame:
        return _point_pairs(
            lookup_join(
                query_points.drop("b_box"),
                right_leaves,
                ["b_node"],
                same_keys=leaf_pairs,
            )
        )

    # Each query's upper bound comes from the leaves whose boxes contain it, and from one point of every other leaf.
    query_coords = query_leaves.withColumn(
        "a", transform("a", lambda a: a.dropFields("point"))
    )
    target_coords = target_leaves.withColumn(
        "b", transform("b", lambda b: b.dropFields("position", "point"))
    )
    contained_queries = join_target_summaries(query_coords, "b_box").filter(
        squared_chord_to_box == 0
    )
    probes = join_target_points(contained_queries, target_coords), _point_pairs(
        join_target_summaries(query_coords, "b")
    )
    probes = DataFrame.union(
        *(pairs.select("a_node", "a.position", "far") for pairs in probes)
    )
    point_bounds = probes.groupBy("a_node", "position").agg(F.min("far").alias("bound"))
    # Attach the per-point bounds to each leaf as a map to avoid shuffling point pairs.
    leaf_bounds = point_bounds.groupBy("a_node").agg(
        expr("map_from_entries(collect_list((position, bound))) AS bounds")
    )
    bounded_queries = join_target_summaries(
        materialize(query_leaves.join(leaf_bounds, "a_node", "left")), "b_box"
    )
    bounded_queries = bounded_queries.withColumn(
        "bound", least(expr("bounds[a.position]"), max_squared_chord) * _MARGIN
    ).drop("bounds")
    candidates = (
        join_target_points(
            bounded_queries.filter(squared_chord_to_box <= col("bound")), target_leaves
        )
        .filter("near <= bound")
        .selectExpr("a.position", "a.point AS a", "b.point AS b")
        .withColumn("distance_km", sphere.distance_between(col("a"), col("b")))
    )
    nearest_matches = top_k_per_group(candidates, ["position"], ["distance_km", "b"], 1)
    return nearest_matches.filter(col("distance_km") <= max_distance_km).select(
        "a", "b", "distance_km"
    )


def _self_join_tree(
    tree: BoxTree, build_filter: Callable[[DataFrame], Column]
) -> DataFrame:
    """Self-join a tree, visiting each unordered pair once.

    ``build_filter`` receives rows of distance bounds, each guaranteed to hold for a distinct pair of non-coincident
    points, and returns a predicate for the pairs to keep.
    """

    def prune(box_pairs: DataFrame) -> DataFrame:
        box_pairs = box_pairs.filter("a_node <= b_node")
        return box_pairs.filter(build_filter(box_pairs.filter("near > 0")))

    leaf_pairs = _traverse_trees(tree, tree, prune, keep=("a", "b", "near", "far"))
    is_candidate = build_filter(leaf_pairs.filter("near > 0"))
    point_pairs = _pairs_in_leaves(tree).unionByName(
        _pairs_across_leaves(tree, leaf_pairs.filter("a_node < b_node"), is_candidate)
    )
    return point_pairs.filter(is_candidate).selectExpr(
        "if(a.label < b.label, a.point, b.point) AS a",
        "if(a.label < b.label, b.point, a.point) AS b",
    )


def _pairs_in_leaves(tree: BoxTree) -> DataFrame:
    point_leaf_pairs = tree.tier(0).select(
        explode("children").alias("a"), col("children").alias("b")
    )
    return _point_pairs(point_leaf_pairs).filter("a.position < b.position")


def _pairs_across_leaves(
    tree: BoxTree, leaf_pairs: DataFrame, is_candidate: Column
) -> DataFrame:
    """Return point pairs across the leaves with boxes ``a`` and ``b``, including all that satisfy ``is_candidate``.

    A point is joined to the other leaf only if its distance bounds to that leaf's box pass the filter. The wider leaf
    is the one exploded, since few of its points qualify.
    """
    a_is_wider = sphere.greatest_squared_chord(
        "a", "a"
    ) >= sphere.greatest_squared_chord("b", "b")
    wide_box, narrow_box = (
        when(a_is_wider, col(side)).otherwise(col(other_side))
        for side, other_side in ("ab", "ba")
    )
    target_box = narrow_box.dropFields("node", "low", "high").alias("b_box")
    oriented_pairs = leaf_pairs.select(
        wide_box["node"].alias("a_node"), narrow_box["node"].alias("b_node"), target_box
    )
    left_leaves, right_leaves = (
        tree.tier(0).selectExpr(f"node AS {side}_node", f"children AS {side}")
        for side in "ab"
    )
    candidate_points = (
        lookup_join(oriented_pairs, left_leaves, ["a_node"])
        .withColumn("a", explode("a"))
        .withColumn("a_box", sphere.box_around_point("a"))
        .withColumns(_box_bounds("a_box", "b_box"))
        .filter(is_candidate)
        .select("b_node", "a")
    )
    return _point_pairs(
        lookup_join(
            candidate_points, right_leaves, ["b_node"], same_keys=oriented_pairs
        ).select("a", "b")
    )


def _traverse_trees(
    left: BoxTree,
    right: BoxTree,
    prune: Callable[[DataFrame], DataFrame],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the materialized leaf pairs (``a_node``, ``b_node``) left after applying ``prune`` at every level.

    ``prune`` receives pairs of boxes ``a`` and ``b``, whose points have squared chords between ``near`` and ``far``.
    ``keep`` lists which of these four columns to include in the result.
    """
    spark = left.tier(0).sparkSession
    root_level = max(left.height, right.height)
    node_pairs = spark.range(1, numPartitions=1).selectExpr(
        "id AS a_node", "id AS b_node"
    )
    for level in range(root_level, 0, -1):
        box_pairs = (
            _expand_node_pairs(
                left,
                right,
                node_pairs if level == root_level else _repartition_pairs(node_pairs),
                level,
            )
            .select("a", explode("b").alias("b"))
            .filter("least(a.low, b.low) < greatest(a.high, b.high)")
            .withColumns(
                {
                    "a_node": col("a.node"),
                    "b_node": col("b.node"),
                    **_box_bounds("a", "b"),
                }
            )
        )
        node_pairs = materialize(
            prune(box_pairs).select("a_node", "b_node", *(keep if level == 1 else ()))
        )
    return node_pairs


def _repartition_pairs(node_pairs: DataFrame) -> DataFrame:
    return node_pairs.repartition(
        target_partition_count(node_pairs.sparkSession),
        "a_node",
        int_div("b_node", ROOT_FANOUT),
    )


def _box_bounds(a: str, b: str) -> dict[str, Column]:
    return {
        "near": sphere.least_squared_chord(a, b),
        "far": sphere.greatest_squared_chord(a, b),
    }


def _expand_node_pairs(
    left: BoxTree, right: BoxTree, node_pairs: DataFrame, level: int
) -> DataFrame:
    """Expand node pairs to one row per left child ``a``, with the right node's box ``b_box`` and children ``b``."""
    left_nodes = left.tier(level).selectExpr("node AS a_node", "children AS a")
    right_nodes = right.tier(level).selectExpr(
        "node AS b_node", "box AS b_box", "children AS b"
    )
    joined = lookup_join(
        lookup_join(node_pairs, left_nodes, ["a_node"]),
        right_nodes,
        ["b_node"],
        same_keys=node_pairs,
    )
    return joined.withColumn("a", explode("a"))


def _point_pairs(point_leaf_pairs: DataFrame) -> DataFrame:
    lower_bound, upper_bound = sphere.squared_chord_bounds("a", "b")
    return (
        point_leaf_pairs.withColumn("b", explode("b"))
        .filter("a.label != b.label")
        .withColumns({"near": lower_bound, "far": upper_bound})
    )


def _z_order_keys() -> dict[str, Column]:
    """Return two Z-order sort keys with a combined resolution of a few micrometres."""
    bits = sphere.CURVE_BITS
    cell_indices = [floor((col(axis) + 1) / 2 * (4**bits - 1)) for axis in sphere.AXES]
    return {
        "coarse": sphere.curve_position(
            [shiftright(index, bits) for index in cell_indices]
        ),
        "fine": sphere.curve_position(
            [index.bitwiseAND(2**bits - 1) for index in cell_indices]
        ),
    }


def _build_leaves(sorted_points: DataFrame) -> DataFrame:
    child = struct("position", "point", "label", *sphere.AXES, "slack")
    box = struct(
        "node",
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        *sphere.box_around_points(),
    )
    grouped = sorted_points.withColumn("node", int_div("position", FANOUT)).groupBy(
        "node"
    )
    return grouped.agg(box.alias("box"), collect_list(child).alias("children"))


def _build_parents(child_nodes: DataFrame, fanout: int) -> DataFrame:
    label_range = F.min("child.low").alias("low"), F.max("child.high").alias("high")
    box = struct("node", *label_range, *sphere.box_around_boxes("child"))
    grouped = child_nodes.select(
        int_div("node", fanout).alias("node"), col("box").alias("child")
    ).groupBy("node")
    return grouped.agg(box.alias("box"), collect_list("child").alias("children"))
