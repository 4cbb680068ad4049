"""Daily fleet metrics, latency summaries and regression-window hazard rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.columns import safe_ratio, utc_date
from fleetrisk.operators.facts import FACT_CTES

AGGREGATE = "AGGREGATE"

# Windows tables at most this many rows are broadcast; larger ones are joined by day buckets.


def safe_ride_rate(facts: DataFrame) -> DataFrame:
    """Percentage of trips without a critical event, per day."""
    return facts.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("safe_ride_flag")).alias("safe_trips"),
    ).withColumn("safe_ride_rate", F.lit(100.0) * F.col("safe_trips") / F.col("trips"))


def rare_event_rate(facts: DataFrame) -> DataFrame:
    """Rare events per 1,000 trips, per day."""
    return facts.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("rare_event_count").cast("long").alias("rare_events"),
    ).withColumn("rare_event_rate", F.lit(1000.0) * F.col("rare_events") / F.col("trips"))


def events_per_trip(facts: DataFrame) -> DataFrame:
    """Mean events per trip, per day (trips without events count)."""
    return facts.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_events").cast("long").alias("total_events"),
    ).withColumn("events_per_trip", F.col("total_events") / F.col("trips"))


def critical_events_per_trip(facts: DataFrame) -> DataFrame:
    """Critical events per trip per vehicle-day, plus fleet rows with vehicle_id 'AGGREGATE'.

    The fleet rows are re-aggregated from the vehicle-day partials, so the facts
    are scanned and shuffled once.
    """
    per_vehicle = facts.groupBy("vehicle_id", "date_key").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("critical_events").cast("long").alias("critical_events"),
    )
    fleet = per_vehicle.groupBy("date_key").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("critical_events").cast("long").alias("critical_events"),
    ).select(F.lit(AGGREGATE).alias("vehicle_id"), "date_key", "trips", "critical_events")
    return per_vehicle.unionByName(fleet).withColumn(
        "critical_events_per_trip", F.col("critical_events") / F.col("trips")
    )


def average_latency(facts: DataFrame, fact_events: DataFrame) -> DataFrame:
    """Per vehicle: mean event latency and mean of trip mean latencies."""
    trip_side = facts.groupBy("vehicle_id").agg(F.avg("avg_latency_ms").alias("trip_mean_latency_ms"))
    event_side = fact_events.groupBy("vehicle_id").agg(
        F.avg("latency_ms").alias("event_mean_latency_ms")
    )
    return trip_side.join(event_side, "vehicle_id", "left").select(
        "vehicle_id", "event_mean_latency_ms", "trip_mean_latency_ms"
    )


def latency_quantiles_approx(fact_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 event latency per vehicle (rank error <= events / accuracy)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return fact_events.filter(F.col("latency_ms").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q")
    ).select(
        "vehicle_id", "events",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"),
    )


def approx_daily_active_counts(clean_trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct vehicles, drivers and trips per start date."""
    return clean_trips.groupBy(utc_date("start_timestamp").alias("date_key")).agg(
        F.count(F.lit(1)).alias("trip_rows"),
        F.approx_count_distinct("vehicle_id", rsd).cast("long").alias("approx_vehicles"),
        F.approx_count_distinct("driver_id", rsd).cast("long").alias("approx_drivers"),
        F.approx_count_distinct("trip_id", rsd).cast("long").alias("approx_trips"),
    )


def tag_regression_periods(clean_trips: DataFrame, windows: DataFrame) -> DataFrame:
    """Tag each trip with the earliest-starting known regression window covering its start.

    Windows are expanded to the UTC days they cover, within the days that have trips, and
    joined on the trip's start day, so no trip meets more than its day's windows.
    """
    w = windows.select(
        F.col("window_id"), F.col("start_timestamp").alias("_w_start"),
        F.col("end_timestamp").alias("_w_end"), "hazard_multiplier",
    )
    trips = clean_trips.select("trip_id", "start_timestamp")
    covers = (F.col("start_timestamp") >= F.col("_w_start")) & (
        F.col("_w_end").isNull() | (F.col("start_timestamp") <= F.col("_w_end"))
    )
    trip_days = trips.agg(F.min(utc_date("start_timestamp")).alias("_first"),
                          F.max(utc_date("start_timestamp")).alias("_last"))
    days = w.filter("_w_start is not null").join(F.broadcast(trip_days)).withColumns({
        "_first": F.greatest("_first", utc_date("_w_start")),
        "_last": F.least("_last", utc_date("_w_end")),  # an open window has no end; least skips nulls
    }).filter("_first <= _last").withColumn("_day", F.explode(F.sequence("_first", "_last"))).drop("_first", "_last")
    joined = trips.withColumn("_trip_day", utc_date("start_timestamp")).join(
        days, (F.col("_trip_day") == F.col("_day")) & covers, "left"
    )
    best = F.min_by(F.struct("window_id", "hazard_multiplier"), F.struct("_w_start", "window_id"))
    return joined.groupBy("trip_id").agg(best.alias("_best")).select(
        "trip_id",
        F.col("_best.window_id").alias("window_id"),
        F.col("_best.window_id").isNotNull().alias("in_regression"),
        F.coalesce(F.col("_best.hazard_multiplier"), F.lit(1.0)).alias("hazard_multiplier"),
    )


def period_hazard_rates(facts: DataFrame, tags: DataFrame) -> DataFrame:
    """Critical events per trip inside and outside regression windows, per vehicle and fleet."""
    tagged = facts.select("trip_id", "vehicle_id", "critical_events").join(
        tags.select("trip_id", "in_regression"), "trip_id", "left"
    )
    inside = F.coalesce(F.col("in_regression"), F.lit(False))
    per_vehicle = tagged.groupBy("vehicle_id").agg(
        F.count_if(~inside).alias("baseline_trips"),
        F.sum(F.when(~inside, F.col("critical_events")).otherwise(0)).cast("long")
        .alias("baseline_critical_events"),
        F.count_if(inside).alias("regression_trips"),
        F.sum(F.when(inside, F.col("critical_events")).otherwise(0)).cast("long")
        .alias("regression_critical_events"),
    )
    sums = ["baseline_trips", "baseline_critical_events", "regression_trips",
            "regression_critical_events"]
    fleet = per_vehicle.agg(*[F.sum(c).cast("long").alias(c) for c in sums]).select(
        F.lit(AGGREGATE).alias("vehicle_id"), *sums
    )
    both = per_vehicle.unionByName(fleet)
    base = safe_ratio("baseline_critical_events", "baseline_trips")
    reg = safe_ratio("regression_critical_events", "regression_trips")
    return both.select(
        "vehicle_id", *sums,
        base.alias("baseline_rate"), reg.alias("regression_rate"),
        safe_ratio(reg, base).alias("hazard_ratio"),
    )


# Reference SQL (DuckDB).
SAFE_RIDE_RATE_SQL = FACT_CTES + """
SELECT date_key, count(*) AS trips, count(*) FILTER (WHERE safe_ride_flag) AS safe_trips,
       100.0 * count(*) FILTER (WHERE safe_ride_flag) / count(*) AS safe_ride_rate
FROM fact_trip_safety GROUP BY date_key
"""

RARE_EVENT_RATE_SQL = FACT_CTES + """
SELECT date_key, count(*) AS trips, CAST(sum(rare_event_count) AS BIGINT) AS rare_events,
       1000.0 * sum(rare_event_count) / count(*) AS rare_event_rate
FROM fact_trip_safety GROUP BY date_key
"""

EVENTS_PER_TRIP_SQL = FACT_CTES + """
SELECT date_key, count(*) AS trips, CAST(sum(total_events) AS BIGINT) AS total_events,
       sum(total_events) / count(*) AS events_per_trip
FROM fact_trip_safety GROUP BY date_key
"""

CRITICAL_EVENTS_PER_TRIP_SQL = FACT_CTES + """
SELECT vehicle_id, date_key, count(*) AS trips,
       CAST(sum(critical_events) AS BIGINT) AS critical_events,
       sum(critical_events) / count(*) AS critical_events_per_trip
FROM fact_trip_safety GROUP BY vehicle_id, date_key
UNION ALL
SELECT 'AGGREGATE', date_key, count(*), CAST(sum(critical_events) AS BIGINT),
       sum(critical_events) / count(*)
FROM fact_trip_safety GROUP BY date_key
"""

AVERAGE_LATENCY_SQL = FACT_CTES + """
SELECT t.vehicle_id, e.event_mean_latency_ms, t.trip_mean_latency_ms
FROM (SELECT vehicle_id, avg(avg_latency_ms) AS trip_mean_latency_ms
      FROM fact_trip_safety GROUP BY vehicle_id) t
LEFT JOIN (SELECT vehicle_id, avg(latency_ms) AS event_mean_latency_ms
           FROM fact_events GROUP BY vehicle_id) e USING (vehicle_id)
"""

TAG_REGRESSION_PERIODS_SQL = FACT_CTES + """
SELECT t.trip_id,
       arg_min(w.window_id, (w.start_timestamp, w.window_id)) AS window_id,
       count(w.window_id) > 0 AS in_regression,
       coalesce(arg_min(w.hazard_multiplier, (w.start_timestamp, w.window_id)), 1.0)
         AS hazard_multiplier
FROM clean_trips t
LEFT JOIN regression_windows w
  ON t.start_timestamp >= w.start_timestamp
 AND (w.end_timestamp IS NULL OR t.start_timestamp <= w.end_timestamp)
GROUP BY t.trip_id
"""

PERIOD_HAZARD_RATES_SQL = FACT_CTES + """,
tags AS (
  SELECT t.trip_id, count(w.window_id) > 0 AS in_regression
  FROM clean_trips t LEFT JOIN regression_windows w
    ON t.start_timestamp >= w.start_timestamp
   AND (w.end_timestamp IS NULL OR t.start_timestamp <= w.end_timestamp)
  GROUP BY t.trip_id),
per_vehicle AS (
  SELECT f.vehicle_id,
         CAST(count(*) FILTER (WHERE NOT g.in_regression) AS BIGINT) AS baseline_trips,
         CAST(coalesce(sum(f.critical_events) FILTER (WHERE NOT g.in_regression), 0) AS BIGINT)
           AS baseline_critical_events,
         CAST(count(*) FILTER (WHERE g.in_regression) AS BIGINT) AS regression_trips,
         CAST(coalesce(sum(f.critical_events) FILTER (WHERE g.in_regression), 0) AS BIGINT)
           AS regression_critical_events
  FROM fact_trip_safety f JOIN tags g USING (trip_id) GROUP BY f.vehicle_id),
both_levels AS (
  SELECT * FROM per_vehicle
  UNION ALL
  SELECT 'AGGREGATE', CAST(sum(baseline_trips) AS BIGINT), CAST(sum(baseline_critical_events) AS BIGINT),
         CAST(sum(regression_trips) AS BIGINT), CAST(sum(regression_critical_events) AS BIGINT)
  FROM per_vehicle)
SELECT *,
       CASE WHEN baseline_trips > 0 THEN baseline_critical_events / baseline_trips END AS baseline_rate,
       CASE WHEN regression_trips > 0 THEN regression_critical_events / regression_trips END
         AS regression_rate,
       CASE WHEN baseline_trips > 0 AND regression_trips > 0 AND baseline_critical_events > 0
            THEN (regression_critical_events / regression_trips)
                 / (baseline_critical_events / baseline_trips) END AS hazard_ratio
FROM both_levels
"""
