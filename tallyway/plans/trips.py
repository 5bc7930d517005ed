"""Jobs for bike trip and city zone analytics."""

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators import flows, routes
from tallyway.sources import geojson
from tallyway.sources.csv_files import get_valid_rows, validate_lines
from tallyway.sources.folder import DataFolder
from tallyway.sources.layouts import TRIP_FIELDS
from tallyway.sources.store import Store
from tallyway.streaming import trips as trip_streams
from tallyway.workspace import materialize


def trip_zone_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the trip report from monthly trip files and zone geometries, and return the ranked zones."""
    data = DataFolder(spark, data_dir)
    trips = get_valid_rows(validate_lines(data.lines("trip_lines"), TRIP_FIELDS))
    return write_trip_report(trips, data.zones(), out_dir).read("ranked_zones")


def write_trip_report(
    trips: DataFrame, zones: DataFrame, out_dir: str | None = None
) -> Store:
    """Write ``ranked_zones``, ``zone_layer``, ``station_layer``, ``busiest_stations`` and ``summary`` in one commit.

    The trips are scanned once; all outputs are derived from the materialized station counts.
    """
    stations = materialize(flows.station_flows(trips))
    binned_zones = flows.zone_classes(flows.zone_flows(stations, zones))
    store = Store(trips.sparkSession, out_dir)
    with geojson.exporting(store):
        geojson.write_zone_layer(store, binned_zones)
        geojson.write_station_layer(store, stations)
        store.replace("ranked_zones", flows.ranked_zones(binned_zones))
        store.replace("busiest_stations", flows.busiest_stations(stations))
        store.replace("summary", flows.trip_summary(stations, binned_zones))
    return store


def read_zones_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read GeoJSON features as zones with typed properties, normalizing Polygons to MultiPolygon coordinates."""
    return DataFolder(spark, data_dir).zones()


def station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that start at each station."""
    return flows.station_departures(DataFolder(spark, data_dir).trips())


def station_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that end at each station."""
    return flows.station_arrivals(DataFolder(spark, data_dir).trips())


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure, arrival and total counts for each station."""
    return flows.station_flows(DataFolder(spark, data_dir).trips())


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by combined departures and arrivals."""
    return flows.busiest_stations(station_flows(spark, data_dir))


def station_daily_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to serve a day's trips without rebalancing."""
    return flows.station_daily_needs(DataFolder(spark, data_dir).trips())


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each station to the zones that contain it, keeping unmatched stations."""
    return flows.assign_zones(
        station_flows(spark, data_dir), read_zones_geojson(spark, data_dir)
    )


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure, arrival and total counts for each zone ID that has trips."""
    return flows.zone_totals(
        station_flows(spark, data_dir), read_zones_geojson(spark, data_dir)
    )


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure, arrival and total counts for every zone, including zones with no trips."""
    return _zones_with_counts(spark, data_dir).drop("polygons")


def ranked_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zones of the stored trips by total traffic, in descending order."""
    return flows.ranked_zones(_zones_with_counts(spark, data_dir))


def zone_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zones to seven equal-width traffic bins, and include the bin bounds for a map legend."""
    return flows.zone_classes(
        _zones_with_counts(spark, data_dir).select("feature_no", "zone_id", "total")
    )


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals: the number of active zones, stations and trips."""
    stations = materialize(station_flows(spark, data_dir))
    return flows.trip_summary(
        stations, flows.zone_flows(stations, read_zones_geojson(spark, data_dir))
    )


def export_zone_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the zone layer as GeoJSON features with counts and choropleth bins, and read it back."""
    store = Store(spark, out_dir)
    with geojson.exporting(store):
        geojson.write_zone_layer(
            store, flows.zone_classes(_zones_with_counts(spark, data_dir))
        )
    return geojson.read_zone_layer(store)


def export_station_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the station layer as labelled GeoJSON points, and read it back."""
    store = Store(spark, out_dir)
    with geojson.exporting(store):
        geojson.write_station_layer(store, station_flows(spark, data_dir))
    return geojson.read_station_layer(store)


def zone_to_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips for each origin-destination zone pair."""
    data = DataFolder(spark, data_dir)
    return routes.zone_to_zone_flows(data.trips(), data.zones())


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and great-circle distance in kilometres for each station-to-station route."""
    return routes.route_distances(DataFolder(spark, data_dir).trips())


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often bikes in ``fleet_trips`` moved between two stations without a recorded trip."""
    return routes.bike_relocations(DataFolder(spark, data_dir).fleet_trips())


def trip_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile trip distance in kilometres for each start zone."""
    data = DataFolder(spark, data_dir)
    return routes.trip_distance_quantiles(data.trips(), data.zones())


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations with PageRank over the route graph, weighted by trip count."""
    return routes.station_importance(DataFolder(spark, data_dir).trips())


def stream_zone_hourly_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate the trip stream into hourly departures, arrivals and net bike gain per zone."""
    data = DataFolder(spark, data_dir)
    return trip_streams.zone_hourly_flows(
        data.stream("trips"), data.zones(), out_dir
    ).catch_up()


def _zones_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.zone_flows(
        station_flows(spark, data_dir), read_zones_geojson(spark, data_dir)
    )
