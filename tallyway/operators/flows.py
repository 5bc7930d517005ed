"""Trip counts per station and per zone.

Stations are keyed by exact name, latitude and longitude; station ids are ignored. If any key column is
null, departures and arrivals cannot be matched to the same station, so they stay in separate rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from tallyway.functions.numbers import all_finite, epoch_seconds, floor_to, int_div
from tallyway.operators.joins import SaltPlan, lookup_join
from tallyway.operators.polygons import ZoneIndex
from tallyway.operators.ranking import top_k
from tallyway.workspace import materialize, target_partition_count

STATION_COLUMNS = ("station_name", "lat", "lon")
COUNT_COLUMNS = ("start_count", "end_count", "total")
ZONE_COLUMNS = ("feature_no", "zone_id", "zone_name", "borough")


def station_columns(endpoint: str) -> list[Column]:
    """Return the station columns for a trip's ``start`` or ``end``, aliased to ``STATION_COLUMNS``."""
    return [
        col(f"{endpoint}_{field}").alias(name)
        for field, name in zip(("name", "lat", "lon"), STATION_COLUMNS)
    ]


def station_departures(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*station_columns("start")).agg(count("*").alias("start_count"))


def station_arrivals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*station_columns("end")).agg(count("*").alias("end_count"))


def station_flows(trips: DataFrame) -> DataFrame:
    """Count departures, arrivals and their total per station, in one scan and one shuffle."""
    endpoints = (
        struct(
            *station_columns(endpoint),
            lit(is_start).alias("start_count"),
            lit(1 - is_start).alias("end_count"),
        )
        for endpoint, is_start in (("start", 1), ("end", 0))
    )
    by_station = trips.select(inline(array(*endpoints))).groupBy(
        *STATION_COLUMNS, station_side()
    )
    sums = (F.sum(name).alias(name) for name in ("start_count", "end_count"))
    return by_station.agg(*sums, count("*").alias("total")).select(
        *STATION_COLUMNS, *COUNT_COLUMNS
    )


def station_side() -> Column:
    """Return a grouping key that separates departures (true) from arrivals if a station column is null, else null."""
    return when(
        isnull("station_name") | isnull("lat") | isnull("lon"), col("start_count") > 0
    )


def named_stations(trips: DataFrame) -> DataFrame:
    """Return the stations with a non-null name and finite coordinates."""
    return (
        station_flows(trips)
        .filter(isnotnull("station_name") & all_finite("lat", "lon"))
        .select(*STATION_COLUMNS)
    )


def busiest_stations(stations: DataFrame, k: int = 10) -> DataFrame:
    return top_k(stations, [desc("total"), *STATION_COLUMNS, desc("start_count")], k)


def station_daily_needs(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to serve all trips of a UTC day.

    Stations must have a name and coordinates. The requirements come from the minimum and maximum of the day's
    running balance of arrivals minus departures. A typical station-day takes one shuffle. Hot station-days are
    pre-aggregated into 15-minute buckets, so that no single task holds all of their trips.
    """
    endpoints = (
        struct(
            *station_columns(endpoint),
            col(time_col).alias("time"),
            lit(delta).alias("gain"),
        )
        for endpoint, time_col, delta in (
            ("start", "start_time", -1),
            ("end", "stop_time", 1),
        )
    )
    events = (
        trips.select(inline(array(*endpoints)))
        .dropna()
        .filter(all_finite("lat", "lon"))
    )
    quarter_hour, day = (
        floor_to(epoch_seconds("time"), seconds) for seconds in (900, 86_400)
    )
    initial_bounds = {"low": lit(0), "high": lit(0)}
    deltas = events.withColumns({"day": day, "moves": lit(1), **initial_bounds})
    salt_plan = SaltPlan.measure(deltas, [*STATION_COLUMNS, "day"])
    if salt_plan.hot is not None:
        skewed, unskewed = (
            deltas.join(broadcast(salt_plan.hot), salt_plan.on, how)
            for how in ("semi", "anti")
        )
        timestamp_totals = skewed.groupBy(*STATION_COLUMNS, "time").agg(
            count("*").alias("moves"), F.sum("gain").alias("gain")
        )
        buckets = _aggregate_running_balance(
            timestamp_totals.withColumns(initial_bounds), quarter_hour
        )
        deltas = unskewed.drop("day").unionByName(
            buckets.withColumn("time", timestamp_seconds("time"))
        )
    return _aggregate_running_balance(deltas, day).selectExpr(
        *STATION_COLUMNS,
        "time AS day_start",
        "(moves - gain) div 2 AS start_count",
        "(moves + gain) div 2 AS end_count",
        "greatest(-(gain + low), 0) AS bikes_needed",
        "greatest(gain + high, 0) AS docks_needed",
    )


def _aggregate_running_balance(deltas: DataFrame, period: Column) -> DataFrame:
    """Roll up balance deltas by station and ``period`` in one shuffle. Deltas with the same timestamp apply together.

    Each row has a net change (``gain``) and the balance's ``low`` and ``high``, relative to its closing balance.
    """
    # Spark cannot share a shuffle on double keys between a window and an aggregation, so both also key on this hash.
    group_hash = xxhash64(*STATION_COLUMNS, period)
    keys = ["group", *STATION_COLUMNS, "period"]
    # Sort before the shuffle: adjacent rows of a group compress to little more than their timestamps.
    partitioned = deltas.sortWithinPartitions(group_hash).repartition(
        target_partition_count(deltas.sparkSession), group_hash
    )
    running_balance = F.sum("gain").over(Window.partitionBy(*keys).orderBy("time"))
    by_period = (
        partitioned.withColumns({"group": group_hash, "period": period})
        .withColumn("after", running_balance)
        .groupBy(*keys)
    )
    bound_exprs = (
        "min(after + low) - sum(gain) AS low",
        "max(after + high) - sum(gain) AS high",
    )
    agg_exprs = map(expr, ("sum(moves) AS moves", "sum(gain) AS gain", *bound_exprs))
    return by_period.agg(*agg_exprs).drop("group").withColumnRenamed("period", "time")


def assign_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Spatially join points (``lat``, ``lon``) to every zone containing them. Unmatched points get a null zone."""
    points = materialize(points)
    matches = ZoneIndex(zones).locate(points.select("lat", "lon").distinct())
    zone_lookup = materialize(
        matches.join(zones.select(*ZONE_COLUMNS), ["feature_no", "zone_id"])
    )
    return lookup_join(points, zone_lookup, ["lat", "lon"], "left").select(
        *points.columns, *ZONE_COLUMNS
    )


def zone_totals(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum station counts by ``zone_id``. The spatial lookup runs per station rather than per trip."""
    return (
        ZoneIndex(zones)
        .locate(stations)
        .groupBy("zone_id")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )


def zone_flows(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every zone with its trip counts, including zeros. Zones that share an id each get the combined counts."""
    joined = zones.join(zone_totals(stations, zones), "zone_id", "left")
    return joined.fillna(0, list(COUNT_COLUMNS)).select(*zones.columns, *COUNT_COLUMNS)


def ranked_zones(flows: DataFrame) -> DataFrame:
    """Rank zones with trips, busiest first. One partition is enough, as the zone count does not grow with trips."""
    rank = row_number().over(Window.orderBy(desc("total"), "zone_id", "feature_no"))
    return flows.filter("total > 0").select(
        rank.alias("rank"), *ZONE_COLUMNS, *COUNT_COLUMNS
    )


def zone_classes(flows: DataFrame, bins: int = 7) -> DataFrame:
    """Add each zone's 1-based ``bin`` and its bounds, using equal-width bins from the minimum to the maximum total.

    Each bin includes its lower bound, and the last also includes its upper bound. Bins are assigned with integer
    arithmetic, so rounding errors cannot put a boundary value in the wrong bin.
    """
    flows = materialize(flows)
    min_max = flows.agg(
        struct(F.min("total").alias("low"), F.max("total").alias("high"))
    ).scalar()
    low = col("extremes.low")
    span = col("extremes.high") - col("extremes.low")
    bin_index = when(span > 0, int_div(bins * (col("total") - low), span)).otherwise(0)
    return (
        flows.withColumn("extremes", min_max)
        .withColumn("bin", least(bin_index + 1, lit(bins)).cast("int"))
        .withColumn("lower_bound", low + (col("bin") - 1) * span / bins)
        .withColumn("upper_bound", low + col("bin") * span / bins)
        .drop("extremes")
    )


def trip_summary(stations: DataFrame, flows: DataFrame) -> DataFrame:
    """Compute control totals. Every trip has two endpoints, so ``trips`` must equal the number of input trips."""
    totals = stations.agg(
        count("*").alias("stations"),
        int_div(zeroifnull(F.sum("total")), 2).alias("trips"),
    )
    return totals.select(
        flows.agg(count_if(col("total") > 0)).scalar().alias("active_zones"), "*"
    )


def places_per_zone(places: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the places in every zone. Zones that share an id are counted separately."""
    point_counts = places.groupBy("lat", "lon").count()
    zone_counts = (
        ZoneIndex(zones)
        .locate(point_counts)
        .groupBy("feature_no")
        .agg(F.sum("count").alias("place_count"))
    )
    return (
        zones.select(*ZONE_COLUMNS)
        .join(zone_counts, "feature_no", "left")
        .fillna(0, ["place_count"])
    )
