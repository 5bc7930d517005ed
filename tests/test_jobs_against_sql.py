"""Compare every job expressible in SQL with its reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyway.plans import (
    baselines,
    baselines_sql,
    catalog,
    catalog_sql,
    chat,
    chat_sql,
    deliveries,
    deliveries_sql,
    trips,
    trips_sql,
)
from tests.support import assert_same_table, run_sql

SQL_BY_JOB = {
    trips.trip_zone_report: trips_sql.RANKED_ZONES_OF_FILES,
    trips.read_zones_geojson: trips_sql.TYPED_ZONES,
    trips.station_departures: trips_sql.STATION_DEPARTURES,
    trips.station_arrivals: trips_sql.STATION_ARRIVALS,
    trips.station_flows: trips_sql.STATION_FLOWS,
    trips.busiest_stations: trips_sql.BUSIEST_STATIONS,
    trips.station_daily_needs: trips_sql.STATION_DAILY_NEEDS,
    trips.assign_zones: trips_sql.STATIONS_IN_ZONES,
    trips.zone_totals: trips_sql.ZONE_TOTALS,
    trips.zone_flows: trips_sql.ZONE_FLOWS,
    trips.ranked_zones: trips_sql.RANKED_ZONES,
    trips.zone_classes: trips_sql.ZONE_CLASSES,
    trips.trip_summary: trips_sql.TRIP_SUMMARY,
    trips.export_zone_layer: trips_sql.ZONE_LAYER,
    trips.export_station_layer: trips_sql.STATION_LAYER,
    trips.zone_to_zone_flows: trips_sql.ZONE_TO_ZONE_FLOWS,
    trips.route_distances: trips_sql.ROUTE_DISTANCES,
    trips.bike_relocations: trips_sql.BIKE_RELOCATIONS,
    trips.station_importance: trips_sql.STATION_IMPORTANCE,
    trips.stream_zone_hourly_flows: trips_sql.ZONE_HOURLY_FLOWS,
    deliveries.read_csv_inferred: deliveries_sql.COLUMN_TYPES,
    deliveries.load_csv_typed: deliveries_sql.TYPED_CELLS,
    deliveries.load_trip_files: deliveries_sql.LOADED_TRIPS,
    deliveries.load_movie_files: deliveries_sql.UPSERTED_MOVIES,
    deliveries.load_rating_files: deliveries_sql.LOADED_RATINGS,
    deliveries.merge_new_ratings: deliveries_sql.MERGED_RATINGS,
    deliveries.refresh_station_flows: deliveries_sql.REFRESHED_STATION_FLOWS,
    chat.normalize_messages: chat_sql.NORMALIZED_MESSAGES,
    chat.publish_messages: chat_sql.PUBLISHED_MESSAGES,
    chat.relay_and_count_messages: chat_sql.RELAYED_RANKING,
    chat.read_message_stream: chat_sql.DECODED_MESSAGES,
    chat.rejected_topic_records: chat_sql.REJECTED_RECORDS,
    chat.first_deliveries: chat_sql.FIRST_DELIVERIES,
    chat.trailing_counts: chat_sql.TRAILING_COUNTS,
    chat.monitor_sender_activity: chat_sql.ACTIVITY_REPORTS,
    chat.sender_activity: chat_sql.SENDER_ACTIVITY,
    chat.sender_sessions: chat_sql.SENDER_SESSIONS,
    chat.sliding_counts: chat_sql.SLIDING_COUNTS,
    chat.channel_activity: chat_sql.CHANNEL_ACTIVITY,
    chat.message_lateness: chat_sql.MESSAGE_LATENESS,
    catalog.genre_leaderboards: catalog_sql.GENRE_LEADERBOARDS,
    catalog.explode_genres: catalog_sql.MOVIE_GENRES,
    catalog.genre_item_counts: catalog_sql.GENRE_ITEM_COUNTS,
    catalog.item_rating_stats: catalog_sql.ITEM_RATING_STATS,
    catalog.item_stats_with_titles: catalog_sql.ITEM_STATS_WITH_TITLES,
    catalog.most_rated: catalog_sql.MOST_RATED,
    catalog.least_rated: catalog_sql.LEAST_RATED,
    catalog.best_rated: catalog_sql.BEST_RATED,
    catalog.worst_rated: catalog_sql.WORST_RATED,
    catalog.ratings_quality_report: catalog_sql.RATINGS_QUALITY,
    catalog.stream_item_rating_stats: catalog_sql.ITEM_RATING_STATS,
    baselines.global_mean: baselines_sql.GLOBAL_MEAN,
    baselines.user_means: baselines_sql.USER_MEANS,
    baselines.item_means: baselines_sql.ITEM_MEANS,
    baselines.predict_baseline: baselines_sql.BASELINE_PREDICTIONS,
    baselines.mean_predictor_errors: baselines_sql.MEAN_PREDICTOR_ERRORS,
    baselines.cold_start_report: baselines_sql.COLD_STARTS,
    baselines.fit_rating_biases: baselines_sql.RATING_BIASES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, subtests, job):
    data_dirs = {"sample": small_dir, "awkward": odd_dir, "empty": empty_dir}
    with ThreadPoolExecutor() as pool:
        futures = {
            dataset: pool.submit(
                lambda path: job(spark, path).toArrow(), data_dirs[dataset]
            )
            for dataset in data_dirs
        }
    for dataset, future in futures.items():
        with subtests.test(dataset):
            assert_same_table(
                future.result(), run_sql(data_dirs[dataset], SQL_BY_JOB[job])
            )
