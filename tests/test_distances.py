"""Compare pruned searches with brute force, using a low fanout so a few hundred places span several tree levels."""

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyway.operators import box_tree
from tests.odd_tables import with_row_ids, make_place_line, make_trip, write_tables

CENTRES = [
    (55.75, 37.61),
    (-55.75, -142.39),
    (0.0, 179.999),
    (89.998, 0.0),
    (-33.0, 151.0),
]


@pytest.fixture(scope="module")
def world_dir(tmp_path_factory):
    """Write clusters at antipodal points, the antimeridian and a pole, skewed toward one ID and one location."""
    rng = random.Random(7)

    def sample_cluster_point() -> tuple[float, float]:
        lat, lon = rng.choice(CENTRES)
        return lat + rng.gauss(0, 0.002), (lon + rng.gauss(0, 0.003) + 180) % 360 - 180

    lines = [
        make_place_line(rng.choice(["chain", index]), *sample_cluster_point())
        for index in range(300)
    ]
    lines += [
        make_place_line(f"mall{index % 40}", 55.7501, 37.6101, f"Shop {index % 3}")
        for index in range(150)
    ]
    rng.shuffle(lines)
    trips = [
        make_trip(
            (f"A{index}", *sample_cluster_point()), (f"B{index}", 55.7502, 37.6102)
        )
        for index in range(60)
    ]
    return write_tables(
        tmp_path_factory.mktemp("world"),
        {"place_lines": with_row_ids(lines), "trips": trips},
    )


def scattered_places(spark, count: int):
    coord_exprs = (
        f"pmod(xxhash64(id, '{axis}'), 100000) / 1e5 AS {axis}"
        for axis in ("lat", "lon")
    )
    return spark.range(count).selectExpr(
        "id AS line_no",
        "string(id) AS place_id",
        "md5(string(id)) AS name",
        *coord_exprs,
    )


def test_places_are_sorted_without_unit_vectors(spark):
    with mock.patch.object(
        box_tree, "number_rows", wraps=box_tree.number_rows
    ) as number_rows_spy:
        box_tree.BoxTree(scattered_places(spark, 50), col("place_id"))
    assert number_rows_spy.call_args.args[0].columns == [
        "point",
        "label",
        "coarse",
        "fine",
    ]


def edge_case_places() -> list[tuple]:
    """Return places worldwide with null and duplicate IDs and names, duplicate rows, and equivalent coordinates."""
    rng = random.Random(11)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(90)]
    rows = [
        (rng.choice([None, "", str(index)]), rng.choice([None, "A"]), *point)
        for index, point in enumerate(points)
    ]
    return [
        *rows,
        *rows[::3],
        ("x", None, 0.0, 0.0),
        ("y", "", -0.0, 360.0),
        ("z", "B", 180.0, 180.0),
    ]


def two_single_id_clusters() -> list[tuple]:
    """Return two clusters with one ID each, so that no leaf contains a pair of distinct IDs."""
    return [
        (place_id, f"Shop {n}", lat + n / 997, n % 7 / 991)
        for place_id, lat in (("a", 10), ("b", 50))
        for n in range(40)
    ]
