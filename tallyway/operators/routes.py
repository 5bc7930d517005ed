"""Origin-destination analyses of trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from tallyway.functions.numbers import all_finite, epoch_seconds, floor_to
from tallyway.functions.sphere import haversine_km
from tallyway.operators.flows import STATION_COLUMNS, station_columns
from tallyway.operators.iteration import iterate, repeated_join
from tallyway.operators.joins import lookup_join
from tallyway.operators.polygons import ZoneIndex
from tallyway.operators.ranking import number_rows, with_previous_row
from tallyway.workspace import materialize

START_COLUMNS = ("start_name", "start_lat", "start_lon")
END_COLUMNS = ("end_name", "end_lat", "end_lon")
COORDINATE_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")

# Id of the virtual node that holds the PageRank component shared by all stations.
_COMMON = -1


def route_distances(trips: DataFrame) -> DataFrame:
    """Compute the trip count and haversine distance per directed route between stations with names and coordinates."""
    valid_trips = trips.filter(
        isnotnull("start_name")
        & isnotnull("end_name")
        & all_finite(*COORDINATE_COLUMNS)
    )
    return (
        valid_trips.groupBy(*START_COLUMNS, *END_COLUMNS)
        .agg(count("*").alias("trips"))
        .withColumn("distance_km", haversine_km(*COORDINATE_COLUMNS))
        .withColumn("total_km", col("trips") * col("distance_km"))
    )


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations per station pair, where a bike ends a trip at one station and starts its next at another.

    Relocations balance the stations' departures and arrivals. Stations are compared by id so that a rename does
    not count as a relocation. Trips are deduplicated, and ties on start time are broken by the earlier stop time.
    No relocation is inferred from an undocked start or end.
    """
    trip_columns = [
        "bike_id",
        "start_time",
        "stop_time",
        "start_station_id",
        "end_station_id",
    ]
    distinct_trips = (
        trips.select(trip_columns).dropna(subset=["bike_id", "start_time"]).distinct()
    )
    return (
        with_previous_row(distinct_trips, trip_columns)
        .filter(
            "previous.bike_id = bike_id AND previous.end_station_id != start_station_id"
        )
        .groupBy("previous.end_station_id", "start_station_id")
        .count()
        .toDF("from_station_id", "to_station_id", "relocations")
    )


def zone_to_zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the origin-destination matrix. Where zones overlap, a trip counts for every matching pair of zone ids."""
    route_counts = materialize(
        trips.filter(all_finite(*COORDINATE_COLUMNS))
        .groupBy(*COORDINATE_COLUMNS)
        .count()
    )
    points = route_counts.selectExpr(
        "stack(2, start_lat, start_lon, end_lat, end_lon) AS (lat, lon)"
    )
    zone_lookup = ZoneIndex(zones).zone_ids(points)
    with_zones = route_counts
    for endpoint in ("start", "end"):
        join_keys = [f"{endpoint}_lat", f"{endpoint}_lon"]
        with_zones = lookup_join(
            with_zones,
            zone_lookup.toDF(*join_keys, f"{endpoint}_zone_id"),
            join_keys,
            same_keys=route_counts,
        )
    return with_zones.groupBy("start_zone_id", "end_zone_id").agg(
        F.sum("count").alias("trips")
    )


def trip_distance_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile of haversine trip distance per start zone.

    The quantiles are approximated with mergeable sketches, with a rank error of at most 0.1 percentage points.
    """
    distances = trips.filter(all_finite(*COORDINATE_COLUMNS)).select(
        col("start_lat").alias("lat"),
        col("start_lon").alias("lon"),
        haversine_km(*COORDINATE_COLUMNS).alias("km"),
    )
    return (
        lookup_join(distances, ZoneIndex(zones).zone_ids(distances), ["lat", "lon"])
        .groupBy("zone_id")
        .agg(
            count("*").alias("trips"),
            percentile_approx("km", [0.5, 0.9], 1000).alias("found"),
        )
        .selectExpr("zone_id", "trips", "found[0] AS median_km", "found[1] AS p90_km")
    )


def zone_hourly_counts(trips: DataFrame, zone_index: ZoneIndex) -> DataFrame:
    """Count departures (by start time) and arrivals (by stop time) per ``zone_id`` and ``hour_start``."""
    endpoints = trips.selectExpr(
        "stack(2, start_lat, start_lon, start_time, 1, end_lat, end_lon, stop_time, 0) AS (lat, lon, time, starts)"
    )
    return (
        lookup_join(
            endpoints.filter("time IS NOT NULL"),
            zone_index.zone_ids(endpoints),
            ["lat", "lon"],
        )
        .groupBy("zone_id", floor_to(epoch_seconds("time"), 3600).alias("hour_start"))
        .agg(
            F.sum("starts").alias("start_count"),
            F.sum(1 - col("starts")).alias("end_count"),
        )
    )


def station_importance(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute station PageRank with edges weighted by trip count, indicating where bikes tend to accumulate.

    Random restarts and dangling nodes (stations without departures) contribute equally to every station. This shared
    component is tracked in one virtual node instead of being distributed, so each iteration needs only one join.
    """
    routes = materialize(
        route_distances(trips).select(*START_COLUMNS, *END_COLUMNS, "trips")
    )
    endpoints = routes.select(*station_columns("start"), "trips").union(
        routes.select(*station_columns("end"), lit(0))
    )
    stations, num_stations = number_rows(
        endpoints.groupBy(*STATION_COLUMNS).agg(F.sum("trips").alias("departures")),
        STATION_COLUMNS,
    )
    uniform_prob = 1 / max(num_stations, 1)

    indexed_routes = lookup_join(
        routes, stations.toDF(*START_COLUMNS, "departures", "source"), START_COLUMNS
    )
    indexed_routes = lookup_join(
        indexed_routes,
        stations.drop("departures").toDF(*END_COLUMNS, "target"),
        END_COLUMNS,
        same_keys=routes,
    )
    edges = indexed_routes.select(
        "source", "target", (damping * col("trips") / col("departures")).alias("weight")
    )
    dangling_edges = stations.filter("departures = 0").select(
        "position", lit(_COMMON), lit(damping * uniform_prob)
    )
    common_node = trips.sparkSession.range(_COMMON, _COMMON + 1, numPartitions=1).toDF(
        "source"
    )
    edges = edges.union(dangling_edges).union(
        common_node.select("source", "source", lit(0.0))
    )
    # Each station propagates the shared component in addition to its own score.
    common_edges = edges.groupBy("target").sum("weight").select(lit(_COMMON), "*")
    restart = when(col("target") == _COMMON, (1 - damping) * uniform_prob).otherwise(0)
    updated_rank = F.sum(col("weight") * col("value")) + restart

    with repeated_join(materialize(edges.union(common_edges)), "source") as join_edges:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            return (
                join_edges(ranks)
                .groupBy("target")
                .agg(updated_rank)
                .toDF("source", "value")
            )

        ranks = iterate(
            common_node.withColumn("value", lit(uniform_prob)),
            [update_ranks] * iterations,
        )
    score = (
        zeroifnull("value")
        + ranks.filter(col("source") == _COMMON).select("value").scalar()
    )
    return stations.join(ranks.toDF("position", "value"), "position", "left").select(
        *STATION_COLUMNS, score.alias("score")
    )
