import json
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyway.operators import flows
from tallyway.operators.polygons import ZoneIndex
from tallyway.plans import deliveries_sql, trips, trips_sql
from tallyway.sources import geojson
from tallyway.sources.store import Store
from tests.odd_tables import (
    ROWS,
    T0,
    make_feature,
    make_square_ring,
    make_trip,
    write_tables,
)
from tests.support import assert_same_table, sorted_rows, run_sql


def read_written_features(out_dir: Path | str, layer: str) -> list[dict]:
    files = [
        Path(out_dir, name)
        for name in Path(out_dir, f"{layer}.manifest").read_text().splitlines()
    ]
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_assign_zones_matches_only_points_strictly_inside_polygons(spark, odd_dir):
    zones_by_point = {
        (0.5, 1.0): [1],
        (1.5, 1.5): [None],
        (0.0, 2.0): [None],
        (0.0, 0.0): [None],
        (1.0, 1.5): [None],
        (2.5, 4.0): [None],
        (3.5, 3.5): [1, 2],
        (8.1, 8.1): [2],
        (8.5, 8.5): [2, 2],
        (6.0, 6.0): [None],
        (20.0005, 20.0005): [1],
        (1e300, -1e300): [None],
    }
    points_df = spark.createDataFrame(list(zones_by_point), "lon double, lat double")
    assigned_df = flows.assign_zones(
        points_df, trips.read_zones_geojson(spark, odd_dir)
    )
    expected = [
        (*point, zone)
        for point in sorted(zones_by_point)
        for zone in zones_by_point[point]
    ]
    assert sorted_rows(assigned_df, "lon", "lat", "zone_id") == expected


def test_locate_deduplicates_points(spark, odd_dir):
    duplicates_df = spark.createDataFrame([(0.5, 1.0)] * 2, "lon double, lat double")
    assert sorted_rows(
        ZoneIndex(trips.read_zones_geojson(spark, odd_dir)).locate(duplicates_df),
        "zone_id",
    ) == [(1,)]


def test_bike_relocations_match_worked_example(spark, tmp_path):
    trip_specs = [
        (1, 1, 2, 7),
        (2, 2, 3, 7),
        (3, 5, 6, 7),
        (3, 5, 6, 7),
        (4, 6, None, 7),
        (5, 1, 3, 7),
    ]
    trip_specs += [
        (0, 9, 3, 8),
        (9, 5, 1, 8),
        (10, 2, 2, 8),
        (1, 1, 2, None),
        (2, 3, 4, None),
    ]
    station = "Anywhere", 0.0, 0.0
    rows = [
        make_trip(station, station, (T0 + 60 * minute, T0 + 60 * minute + 30), ids)
        for minute, *ids in trip_specs
    ]
    relocations_df = trips.bike_relocations(
        spark, write_tables(tmp_path, {"fleet_trips": rows})
    )
    assert sorted_rows(relocations_df) == [(1, 2, 1), (3, 5, 2)]


def test_station_daily_needs_match_worked_example(spark, tmp_path):
    """The running balance is -2, -2 (simultaneous departure and arrival), -1, 0, 1, then resets at midnight."""
    day_start = 19_000 * 86_400
    station = ("A", 1.0, 2.0)
    null_station = (None, 1.0, 2.0)
    rows = [
        make_trip(station, null_station, (day_start + second, None))
        for second in (10, 10, 5000.5, 86_400)
    ]
    rows += [
        make_trip(null_station, station, (None, day_start + second))
        for second in (5000.5, 5000.75, 9000, 86_399.5)
    ]
    result_df = trips.station_daily_needs(
        spark, write_tables(tmp_path, {"trips": rows})
    )
    assert sorted_rows(result_df) == [
        (*station, day_start, 3, 4, 2, 1),
        (*station, day_start + 86_400, 1, 0, 1, 0),
    ]


@pytest.mark.parametrize(
    "busy_above",
    [100_000, 20, 1],
    ids=["no busy day", "one busy day", "many busy days"],
)
def test_station_daily_needs_are_independent_of_skew_threshold(
    spark, tmp_path, monkeypatch, busy_above
):
    """Cover duplicate rows, tied timestamps, nulls, stations sharing a name, signed zeros and a pre-epoch date."""
    monkeypatch.setattr("tallyway.operators.joins.ROWS_PER_SALT", busy_above)
    rng, hub = random.Random(3), ("Hub", 1.0, 2.0)
    stations = [
        hub,
        ("Hub", 1.0, 2.5),
        ("", 0.0, 0.0),
        ("", -0.0, 0.0),
        (None, 1.0, 2.0),
        ("B", None, np.nan),
    ]
    timestamps = [
        None,
        -0.5,
        -86_400,
        *(T0 + 86_400 + second for second in (0, 899.5, 900)),
    ]
    rows = [
        make_trip(*rng.choices(stations, k=2), rng.choices(timestamps, k=2))
        for _ in range(30)
    ]
    rows += [
        make_trip(hub, hub, [T0 + 60 * rng.randrange(60) for _ in range(2)])
        for _ in range(200)
    ]
    data_dir = write_tables(tmp_path, {"trips": rows + rows[::7]})
    assert_same_table(
        trips.station_daily_needs(spark, data_dir),
        run_sql(data_dir, trips_sql.STATION_DAILY_NEEDS),
    )


def test_departures_and_arrivals_are_not_merged_for_null_station_keys(spark, tmp_path):
    routes = ["AB", "AB", "BA", "AA", "CA", "BD", (None, None)]
    data_dir = write_tables(
        tmp_path,
        {
            "trips": [
                make_trip((start, 1.0, 2.0), (end, 1.0, 2.0)) for start, end in routes
            ]
        },
    )
    actual = sorted_rows(
        trips.station_flows(spark, data_dir), "station_name", "start_count", "end_count"
    )
    assert actual == [
        (None, 0, 1),
        (None, 1, 0),
        ("A", 3, 3),
        ("B", 2, 2),
        ("C", 1, 0),
        ("D", 0, 1),
    ]


@pytest.mark.parametrize("bins", [{0: 1, 9: 1, 10: 2, 69: 7, 70: 7}, {5: 1}])
def test_zone_bins_include_lower_bound(spark, bins):
    totals_df = spark.createDataFrame([(total,) for total in bins], "total long")
    assert dict(sorted_rows(flows.zone_classes(totals_df), "total", "bin")) == bins


def test_trip_report_publishes_all_tables(spark, odd_dir, tmp_path):
    trips.trip_zone_report(spark, odd_dir, str(tmp_path / "out"))
    store = Store(spark, str(tmp_path / "out"))
    loaded_trips_dir = write_tables(tmp_path, {"zone_features": ROWS["zone_features"]})
    pq.write_table(
        run_sql(odd_dir, deliveries_sql.LOADED_TRIPS), tmp_path / "trips.parquet"
    )
    for df, sql in [
        (store.read("busiest_stations"), trips_sql.BUSIEST_STATIONS),
        (store.read("summary"), trips_sql.TRIP_SUMMARY),
        (geojson.read_zone_layer(store), trips_sql.ZONE_LAYER),
        (geojson.read_station_layer(store), trips_sql.STATION_LAYER),
    ]:
        assert_same_table(df, run_sql(loaded_trips_dir, sql))
    features = read_written_features(tmp_path / "out", "zone_layer")
    assert len(features) == store.read("zone_layer").count()
    for feature in features:
        assert (
            set(feature) == {"type", "properties", "geometry"}
            and feature["type"] == "Feature"
        )


def test_export_overwrites_previous_output(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    trips.export_station_layer(spark, odd_dir, out_dir)
    station = ('"Only"', 0.1 + 0.2, -1e-7)
    data_dir = write_tables(tmp_path, {"trips": [make_trip(station, station)]})
    assert trips.export_station_layer(spark, data_dir, out_dir).count() == 1
    [feature] = read_written_features(out_dir, "station_layer")
    assert feature["geometry"] == {"type": "Point", "coordinates": [-1e-7, 0.1 + 0.2]}
    assert feature["properties"]["station_name"] == '"Only"'


@pytest.mark.parametrize(
    "crs",
    [None, "urn:ogc:def:crs:OGC:1.3:CRS84", "EPSG:4326", "urn:ogc:def:crs:EPSG::4326"],
)
def test_zones_are_read_from_feature_collection(spark, odd_dir, tmp_path, crs):
    features = [json.loads(text) for _, text in ROWS["zone_features"][:-2]]
    collection = {
        "type": "FeatureCollection",
        "features": features,
        "crs": crs and {"properties": {"name": crs}},
    }
    (tmp_path / "zone_features.geojson").write_text(json.dumps(collection, indent=1))
    file_df, table_df = (
        trips.read_zones_geojson(spark, str(folder)) for folder in (tmp_path, odd_dir)
    )
    assert_same_table(file_df.drop("feature_no"), table_df.drop("feature_no"))


def test_zones_are_read_from_newline_delimited_geojson(spark, odd_dir, tmp_path):
    (tmp_path / "zone_features.geojsonl").write_text(
        "\n".join(text for _, text in ROWS["zone_features"])
    )
    file_df, table_df = (
        trips.read_zones_geojson(spark, str(folder)) for folder in (tmp_path, odd_dir)
    )
    assert_same_table(file_df.drop("feature_no"), table_df.drop("feature_no"))


@pytest.mark.parametrize("name", ["urn:ogc:def:crs:EPSG::2263", "EPSG:43260"])
def test_non_wgs84_crs_is_rejected(spark, tmp_path, name):
    collection = {
        "crs": {"properties": {"name": name}},
        "features": [make_feature(1, "Polygon", [make_square_ring(0, 0, 9000)])],
    }
    (tmp_path / "zone_features.geojson").write_text(json.dumps(collection))
    with pytest.raises(ValueError, match="WGS84"):
        trips.read_zones_geojson(spark, str(tmp_path))


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_trip_distance_quantiles_are_within_one_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    distance_rows = run_sql(data_dir, trips_sql.TRIP_LENGTHS_BY_ZONE).to_pylist()
    distances_by_zone = {row["zone_id"]: np.array(row["km"]) for row in distance_rows}
    actual = trips.trip_distance_quantiles(spark, data_dir).collect()
    assert {row.zone_id: row.trips for row in actual} == {
        zone: len(km) for zone, km in distances_by_zone.items()
    }
    for row in actual:
        for percentile, km in ((50, row.median_km), (90, row.p90_km)):
            assert (
                100 * np.mean(distances_by_zone[row.zone_id] < km - 1e-9)
                <= percentile + 1
            )
            assert (
                100 * np.mean(distances_by_zone[row.zone_id] <= km + 1e-9)
                >= percentile - 1
            )
