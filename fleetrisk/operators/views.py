"""Analytical views over the trip and event facts.

Groupings run with map-side partial aggregation. Views that combine facts
with a dimension aggregate the facts first, so the join sees one row per key
instead of one row per trip or event, and no event is paired with every
dimension row of its type (the pair counts follow from the two per-key counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.columns import sunday_week, utc_date
from fleetrisk.operators.facts import FACT_CTES


def _fleet_measures() -> list:
    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.count_distinct("vehicle_id").alias("active_vehicles"),
        F.sum("total_events").cast("long").alias("total_events"),
        F.sum("critical_events").cast("long").alias("total_critical_events"),
        F.sum("safety_interventions").cast("long").alias("total_interventions"),
        F.avg("safety_score").alias("avg_safety_score"),
        F.count_if(F.col("safe_ride_flag")).alias("safe_rides"),
        F.count_if(F.col("has_rare_event")).alias("trips_with_rare_events"),
        F.sum("rare_event_count").cast("long").alias("total_rare_events"),
    ]


def daily_safety_summary(facts: DataFrame) -> DataFrame:
    """Fleet safety per trip date."""
    return facts.groupBy("date_key").agg(*_fleet_measures()).select(
        "date_key",
        F.col("total_trips").cast("long").alias("total_trips"),
        F.col("active_vehicles").cast("long").alias("active_vehicles"),
        "total_events", "total_critical_events", "total_interventions", "avg_safety_score",
        "safe_rides", "trips_with_rare_events", "total_rare_events",
    )


def vehicle_safety_trends(facts: DataFrame) -> DataFrame:
    """Per vehicle and trip date: trips, mean score, critical events, mean of trip latencies."""
    return facts.groupBy("vehicle_id", "date_key").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.avg("safety_score").alias("avg_safety_score"),
        F.sum("critical_events").cast("long").alias("total_critical_events"),
        F.avg("avg_latency_ms").alias("avg_latency_ms"),
    )


def weekly_safety_trends(facts: DataFrame) -> DataFrame:
    """Fleet safety per calendar year and Sunday-based week, newest first."""
    grouped = facts.groupBy(
        F.year("date_key").cast("long").alias("year"), sunday_week("date_key").alias("week")
    ).agg(*_fleet_measures(), F.count(F.lit(1)).alias("_rows"),
          F.avg("avg_latency_ms").alias("avg_latency_ms"),
          F.max("max_latency_ms").alias("max_latency_ms"))
    return grouped.select(
        "year", "week",
        F.col("total_trips").cast("long").alias("total_trips"),
        F.col("active_vehicles").cast("long").alias("active_vehicles"),
        "total_events", "total_critical_events", "total_interventions", "avg_safety_score",
        "safe_rides",
        (F.col("safe_rides") / F.col("_rows")).alias("safe_ride_rate"),
        "trips_with_rare_events", "total_rare_events", "avg_latency_ms", "max_latency_ms",
    ).orderBy(F.col("year").desc(), F.col("week").desc())


def vehicle_safety_performance(facts: DataFrame, dim_vehicles: DataFrame) -> DataFrame:
    """Lifetime safety per current vehicle with its model and firmware."""
    per_vehicle = facts.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_trips"),
        F.avg("safety_score").alias("avg_safety_score"),
        F.sum("critical_events").cast("long").alias("total_critical_events"),
        F.sum("total_events").cast("long").alias("total_events"),
        F.sum("safety_interventions").cast("long").alias("total_interventions"),
        F.avg("avg_latency_ms").alias("avg_latency_ms"),
        (F.count_if(F.col("safe_ride_flag")) / F.count(F.lit(1))).alias("safe_ride_rate"),
        F.count_if(F.col("has_rare_event")).alias("trips_with_rare_events"),
        F.min("date_key").alias("first_trip_date"),
        F.max("date_key").alias("last_trip_date"),
    )
    current = dim_vehicles.filter(F.col("is_current")).select(
        "vehicle_id", "vehicle_model", "firmware_version"
    )
    return per_vehicle.join(current, "vehicle_id", "inner").select(
        "vehicle_id", "vehicle_model", "firmware_version", "total_trips", "avg_safety_score",
        "total_critical_events", "total_events", "total_interventions", "avg_latency_ms",
        "safe_ride_rate", "trips_with_rare_events", "first_trip_date", "last_trip_date",
    )


def rare_event_analysis(fact_events: DataFrame, dim_event_types: DataFrame) -> DataFrame:
    """Rare events by type, dimension category and severity, and event date.

    Each event counts once per dimension row of its type. Per (type, date) the
    events are aggregated once; per (type, category, severity) the dimension rows
    are counted; the pair count is the product and pair means equal event means.
    """
    events = fact_events.filter(F.col("is_rare_event")).groupBy(
        "event_type_key", utc_date("event_timestamp").alias("event_date")
    ).agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_distinct("trip_id").cast("long").alias("affected_trips"),
        F.count_distinct("vehicle_id").cast("long").alias("affected_vehicles"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.avg("confidence_score").alias("avg_confidence_score"),
        F.avg("time_since_trip_start_seconds").alias("avg_time_since_trip_start"),
    )
    dims = dim_event_types.groupBy("event_type_key", "event_category", "event_severity").agg(
        F.count(F.lit(1)).alias("_dim_rows")
    )
    return events.join(dims, "event_type_key", "inner").select(
        "event_type_key", "event_category", "event_severity", "event_date",
        (F.col("_events") * F.col("_dim_rows")).cast("long").alias("event_count"),
        "affected_trips", "affected_vehicles", "avg_latency_ms", "avg_confidence_score",
        "avg_time_since_trip_start",
    ).orderBy(F.col("event_date").desc(), F.col("event_count").desc())


def event_type_distribution(fact_events: DataFrame, dim_event_types: DataFrame) -> DataFrame:
    """Events by dimension attributes (nulls grouped together), largest groups first."""
    events = fact_events.groupBy("event_type_key").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_distinct("trip_id").cast("long").alias("affected_trips"),
        F.count_distinct("vehicle_id").cast("long").alias("affected_vehicles"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.avg("confidence_score").alias("avg_confidence_score"),
        F.min("event_timestamp").alias("first_occurrence"),
        F.max("event_timestamp").alias("last_occurrence"),
    )
    dims = dim_event_types.groupBy(
        "event_type_key", "event_category", "event_severity", "is_critical", "is_rare_event"
    ).agg(F.count(F.lit(1)).alias("_dim_rows"))
    return dims.join(events, "event_type_key", "inner").select(
        "event_type_key", "event_category", "event_severity", "is_critical", "is_rare_event",
        (F.col("_events") * F.col("_dim_rows")).cast("long").alias("total_events"),
        "affected_trips", "affected_vehicles", "avg_latency_ms", "avg_confidence_score",
        "first_occurrence", "last_occurrence",
    ).orderBy(F.col("total_events").desc())


# Reference SQL (DuckDB), written as the plain pairwise join of the definitions.
DIM_EVENT_TYPES_CTE = """,
dim_event_types AS (
  SELECT DISTINCT event_type AS event_type_key, event_type, event_category, event_severity,
         event_severity = 'critical' AS is_critical,
         (starts_with(event_type, 'RARE') OR fault_code = 'RARE_FAULT') AS is_rare_event,
         event_description AS description
  FROM clean_events),
dim_vehicles AS (
  SELECT vehicle_id,
         'Model_' || CAST(CAST(('0x' || substr(md5(vehicle_id), 1, 15)) AS BIGINT) % 10 AS VARCHAR)
           AS vehicle_model,
         'FW_' || CAST(CAST(('0x' || substr(md5(vehicle_id), 1, 15)) AS BIGINT) % 3 AS VARCHAR)
           AS firmware_version,
         true AS is_current
  FROM (SELECT DISTINCT vehicle_id FROM clean_trips))
"""

DAILY_SAFETY_SUMMARY_SQL = FACT_CTES + """
SELECT date_key,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS total_trips,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS active_vehicles,
       CAST(sum(total_events) AS BIGINT) AS total_events,
       CAST(sum(critical_events) AS BIGINT) AS total_critical_events,
       CAST(sum(safety_interventions) AS BIGINT) AS total_interventions,
       avg(safety_score) AS avg_safety_score,
       CAST(count(*) FILTER (WHERE safe_ride_flag) AS BIGINT) AS safe_rides,
       CAST(count(*) FILTER (WHERE has_rare_event) AS BIGINT) AS trips_with_rare_events,
       CAST(sum(rare_event_count) AS BIGINT) AS total_rare_events
FROM fact_trip_safety GROUP BY date_key
"""

VEHICLE_SAFETY_TRENDS_SQL = FACT_CTES + """
SELECT vehicle_id, date_key,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS trips,
       avg(safety_score) AS avg_safety_score,
       CAST(sum(critical_events) AS BIGINT) AS total_critical_events,
       avg(avg_latency_ms) AS avg_latency_ms
FROM fact_trip_safety GROUP BY vehicle_id, date_key
"""

WEEKLY_SAFETY_TRENDS_SQL = FACT_CTES + """
SELECT CAST(year(date_key) AS BIGINT) AS year,
       CAST(strftime(date_key, '%U') AS BIGINT) AS week,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS total_trips,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS active_vehicles,
       CAST(sum(total_events) AS BIGINT) AS total_events,
       CAST(sum(critical_events) AS BIGINT) AS total_critical_events,
       CAST(sum(safety_interventions) AS BIGINT) AS total_interventions,
       avg(safety_score) AS avg_safety_score,
       CAST(count(*) FILTER (WHERE safe_ride_flag) AS BIGINT) AS safe_rides,
       count(*) FILTER (WHERE safe_ride_flag) / count(*) AS safe_ride_rate,
       CAST(count(*) FILTER (WHERE has_rare_event) AS BIGINT) AS trips_with_rare_events,
       CAST(sum(rare_event_count) AS BIGINT) AS total_rare_events,
       avg(avg_latency_ms) AS avg_latency_ms,
       max(max_latency_ms) AS max_latency_ms
FROM fact_trip_safety GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC
"""

VEHICLE_SAFETY_PERFORMANCE_SQL = FACT_CTES + DIM_EVENT_TYPES_CTE + """
SELECT f.vehicle_id, v.vehicle_model, v.firmware_version,
       CAST(count(DISTINCT f.trip_id) AS BIGINT) AS total_trips,
       avg(f.safety_score) AS avg_safety_score,
       CAST(sum(f.critical_events) AS BIGINT) AS total_critical_events,
       CAST(sum(f.total_events) AS BIGINT) AS total_events,
       CAST(sum(f.safety_interventions) AS BIGINT) AS total_interventions,
       avg(f.avg_latency_ms) AS avg_latency_ms,
       count(*) FILTER (WHERE f.safe_ride_flag) / count(*) AS safe_ride_rate,
       CAST(count(*) FILTER (WHERE f.has_rare_event) AS BIGINT) AS trips_with_rare_events,
       min(f.date_key) AS first_trip_date, max(f.date_key) AS last_trip_date
FROM fact_trip_safety f JOIN dim_vehicles v ON f.vehicle_id = v.vehicle_id AND v.is_current
GROUP BY f.vehicle_id, v.vehicle_model, v.firmware_version
"""

RARE_EVENT_ANALYSIS_SQL = FACT_CTES + DIM_EVENT_TYPES_CTE + """
SELECT f.event_type_key, d.event_category, d.event_severity,
       CAST(timezone('UTC', f.event_timestamp) AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT f.trip_id) AS BIGINT) AS affected_trips,
       CAST(count(DISTINCT f.vehicle_id) AS BIGINT) AS affected_vehicles,
       avg(f.latency_ms) AS avg_latency_ms,
       avg(f.confidence_score) AS avg_confidence_score,
       avg(f.time_since_trip_start_seconds) AS avg_time_since_trip_start
FROM fact_events f JOIN dim_event_types d ON f.event_type_key = d.event_type_key
WHERE f.is_rare_event
GROUP BY 1, 2, 3, 4 ORDER BY event_date DESC, event_count DESC
"""

EVENT_TYPE_DISTRIBUTION_SQL = FACT_CTES + DIM_EVENT_TYPES_CTE + """
SELECT d.event_type_key, d.event_category, d.event_severity, d.is_critical, d.is_rare_event,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT f.trip_id) AS BIGINT) AS affected_trips,
       CAST(count(DISTINCT f.vehicle_id) AS BIGINT) AS affected_vehicles,
       avg(f.latency_ms) AS avg_latency_ms,
       avg(f.confidence_score) AS avg_confidence_score,
       min(f.event_timestamp) AS first_occurrence,
       max(f.event_timestamp) AS last_occurrence
FROM fact_events f JOIN dim_event_types d ON f.event_type_key = d.event_type_key
GROUP BY 1, 2, 3, 4, 5 ORDER BY total_events DESC
"""


def driver_safety_performance(facts: DataFrame, dim_drivers: DataFrame) -> DataFrame:
    """Lifetime safety per current driver: trips, vehicles driven, score, criticals, safe rides.

    Facts are aggregated per driver before the join with the one-row-per-driver
    dimension, so the join never sees trip rows.
    """
    per_driver = facts.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_trips"),
        F.count_distinct("vehicle_id").cast("long").alias("vehicles_driven"),
        F.avg("safety_score").alias("avg_safety_score"),
        F.sum("critical_events").cast("long").alias("total_critical_events"),
        (F.count_if(F.col("safe_ride_flag")) / F.count(F.lit(1))).alias("safe_ride_rate"),
        F.min("date_key").alias("first_trip_date"),
        F.max("date_key").alias("last_trip_date"),
    )
    current = dim_drivers.filter(F.col("is_current")).select(
        "driver_id", "driver_category", "driver_experience_years")
    return per_driver.join(current, "driver_id", "inner").select(
        "driver_id", "driver_category", "driver_experience_years", "total_trips",
        "vehicles_driven", "avg_safety_score", "total_critical_events", "safe_ride_rate",
        "first_trip_date", "last_trip_date",
    )


DRIVER_SAFETY_PERFORMANCE_SQL = FACT_CTES + """
SELECT f.driver_id,
       CASE CAST(('0x' || substr(md5(f.driver_id), 1, 15)) AS BIGINT) % 3
            WHEN 0 THEN 'professional' WHEN 1 THEN 'consumer' ELSE 'test' END AS driver_category,
       CAST(2 + CAST(('0x' || substr(md5(f.driver_id), 1, 15)) AS BIGINT) % 20 AS BIGINT)
         AS driver_experience_years,
       CAST(count(DISTINCT f.trip_id) AS BIGINT) AS total_trips,
       CAST(count(DISTINCT f.vehicle_id) AS BIGINT) AS vehicles_driven,
       avg(f.safety_score) AS avg_safety_score,
       CAST(sum(f.critical_events) AS BIGINT) AS total_critical_events,
       count(*) FILTER (WHERE f.safe_ride_flag) / count(*) AS safe_ride_rate,
       min(f.date_key) AS first_trip_date, max(f.date_key) AS last_trip_date
FROM fact_trip_safety f WHERE f.driver_id IS NOT NULL
GROUP BY f.driver_id
"""
