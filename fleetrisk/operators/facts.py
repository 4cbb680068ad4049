"""Trip and event facts.

`fact_trip_safety` aggregates events and transitions per trip *before* joining
them to trips, so neither side multiplies the other and the join inputs are
already hash-partitioned on `trip_id` (the joins add no extra exchange).
`fact_events` numbers each trip's events with one window that shares the
join's partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.columns import (
    MICROS_PER_HOUR,
    rare_flag,
    safety_score,
    ts_literal,
    utc_date,
    whole_seconds_between,
)

FACT_TRIP_SAFETY_COLUMNS = [
    "trip_id", "vehicle_id", "driver_id", "date_key", "start_timestamp", "end_timestamp",
    "trip_duration_seconds", "trip_distance_km", "operating_mode", "total_events",
    "critical_events", "safety_interventions", "mode_transitions", "max_latency_ms",
    "avg_latency_ms", "has_rare_event", "rare_event_count", "safe_ride_flag", "safety_score",
    "load_timestamp",
]

FACT_EVENTS_COLUMNS = [
    "event_id", "trip_id", "vehicle_id", "driver_id", "date_key", "event_timestamp",
    "event_type_key", "event_severity", "intervention_type", "latency_ms", "confidence_score",
    "is_rare_event", "time_since_trip_start_seconds", "time_since_last_event_seconds",
    "events_in_trip_before", "load_timestamp",
]


def trip_event_rollup(clean_events: DataFrame) -> DataFrame:
    """Per trip id: event count, critical and intervention counts, latency max/mean, rare flags.

    Partial aggregation runs map-side, so only one row per trip and map task is shuffled.
    """
    rare = rare_flag()
    return clean_events.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("event_severity") == "critical").alias("critical_events"),
        F.count_if(F.col("event_type") == "safety_intervention").alias("safety_interventions"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.bool_or(rare).alias("has_rare_event"),
        F.count_if(rare).alias("rare_event_count"),
    )


def trip_transition_counts(clean_transitions: DataFrame) -> DataFrame:
    """Per trip id: number of clean mode transitions (self-transitions included)."""
    return clean_transitions.groupBy("trip_id").agg(F.count(F.lit(1)).alias("mode_transitions"))


def fact_trip_safety(clean_trips: DataFrame, clean_events: DataFrame,
                     clean_transitions: DataFrame, run_timestamp: dt.datetime) -> DataFrame:
    """One safety row per clean trip with event and transition counts and the safety score."""
    events = trip_event_rollup(clean_events)
    transitions = trip_transition_counts(clean_transitions)
    trips = clean_trips.select(
        "trip_id", "vehicle_id", "driver_id", "start_timestamp", "end_timestamp",
        "trip_duration_seconds", "trip_distance_km", "operating_mode",
    )
    joined = trips.join(events, "trip_id", "left").join(transitions, "trip_id", "left")
    total = F.coalesce(F.col("event_count"), F.lit(0)).cast("long")
    critical = F.coalesce(F.col("critical_events"), F.lit(0)).cast("long")
    return joined.select(
        "trip_id", "vehicle_id", "driver_id",
        utc_date("start_timestamp").alias("date_key"),
        "start_timestamp", "end_timestamp", "trip_duration_seconds", "trip_distance_km",
        "operating_mode",
        total.alias("total_events"),
        critical.alias("critical_events"),
        F.coalesce(F.col("safety_interventions"), F.lit(0)).cast("long").alias("safety_interventions"),
        F.coalesce(F.col("mode_transitions"), F.lit(0)).cast("long").alias("mode_transitions"),
        "max_latency_ms", "avg_latency_ms",
        (F.coalesce(F.col("rare_event_count"), F.lit(0)) > 0).alias("has_rare_event"),
        F.coalesce(F.col("rare_event_count"), F.lit(0)).cast("long").alias("rare_event_count"),
        (critical == 0).alias("safe_ride_flag"),
        safety_score(critical, total).alias("safety_score"),
        ts_literal(run_timestamp).alias("load_timestamp"),
    )


def fact_events(clean_trips: DataFrame, clean_events: DataFrame, run_timestamp: dt.datetime) -> DataFrame:
    """One row per clean event of a known trip, with its position and gaps inside the trip.

    Events are ordered by time then id inside their trip. They are dealt out by trip and hour and numbered
    within the hour, so no task sorts a whole trip, however many events it has. A small table of the hours then
    shifts each by the events of earlier ones, and gives its first event the last one before it.
    """
    trips = clean_trips.select(
        "trip_id", F.col("driver_id"), F.col("start_timestamp").alias("_trip_start")
    )
    hour = F.floor(F.unix_micros("event_timestamp") / F.lit(MICROS_PER_HOUR)).alias("_hour")
    events = clean_events.select(
        "event_id", "trip_id", "vehicle_id", "event_timestamp", "event_type", "event_severity",
        "intervention_type", "latency_ms", "confidence_score", "fault_code", hour,
    ).join(trips, "trip_id", "inner").repartition("trip_id", "_hour")

    along = Window.partitionBy("trip_id").orderBy("_hour")
    hours = clean_events.select("trip_id", "event_timestamp", hour).groupBy("trip_id", "_hour").agg(
        F.count(F.lit(1)).alias("_size"), F.max("event_timestamp").alias("_last")).select(
        "trip_id", "_hour", F.lag("_last").over(along).alias("_before"),
        (F.sum("_size").over(along) - F.col("_size")).alias("_offset"))
    within = Window.partitionBy("trip_id", "_hour").orderBy("event_timestamp", "event_id")
    placed = events.withColumns({
        "_prev": F.lag("event_timestamp").over(within), "_pos": F.row_number().over(within) - 1,
    }).join(hours, ["trip_id", "_hour"]).withColumns({
        "_prev": F.coalesce("_prev", "_before", "_trip_start"), "_pos": F.col("_pos") + F.col("_offset")})
    return placed.select(
        "event_id", "trip_id", "vehicle_id", "driver_id",
        utc_date("event_timestamp").alias("date_key"),
        "event_timestamp",
        F.col("event_type").alias("event_type_key"),
        "event_severity", "intervention_type", "latency_ms", "confidence_score",
        rare_flag().alias("is_rare_event"),
        whole_seconds_between("_trip_start", "event_timestamp").cast("double")
        .alias("time_since_trip_start_seconds"),
        whole_seconds_between("_prev", "event_timestamp").cast("double")
        .alias("time_since_last_event_seconds"),
        F.col("_pos").cast("long").alias("events_in_trip_before"),
        ts_literal(run_timestamp).alias("load_timestamp"),
    )


# Reference SQL (DuckDB) for the clean staging rows and the facts. The staging
# tables are registered as views under their own names.
CLEAN_STAGING_CTES = """
clean_trips AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id
        ORDER BY ingestion_timestamp DESC, source_file DESC NULLS LAST,
                 ((trip_id IS NOT NULL)::INT
                 + (vehicle_id IS NOT NULL)::INT
                 + (driver_id IS NOT NULL)::INT
                 + (start_timestamp IS NOT NULL)::INT
                 + (end_timestamp IS NOT NULL)::INT
                 + (start_location_lat IS NOT NULL)::INT
                 + (start_location_lon IS NOT NULL)::INT
                 + (end_location_lat IS NOT NULL)::INT
                 + (end_location_lon IS NOT NULL)::INT
                 + (trip_distance_km IS NOT NULL)::INT
                 + (trip_duration_seconds IS NOT NULL)::INT
                 + (operating_mode IS NOT NULL)::INT
                 + (weather_condition IS NOT NULL)::INT
                 + (road_type IS NOT NULL)::INT
                 + (ingestion_timestamp IS NOT NULL)::INT
                 + (source_file IS NOT NULL)::INT) DESC) AS _rank
    FROM staging_trips
    WHERE trip_id IS NOT NULL AND vehicle_id IS NOT NULL AND start_timestamp IS NOT NULL
      AND ingestion_timestamp IS NOT NULL) WHERE _rank = 1),
clean_events AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
        ORDER BY ingestion_timestamp DESC, source_file DESC NULLS LAST,
                 ((event_id IS NOT NULL)::INT
                 + (trip_id IS NOT NULL)::INT
                 + (vehicle_id IS NOT NULL)::INT
                 + (event_timestamp IS NOT NULL)::INT
                 + (event_type IS NOT NULL)::INT
                 + (event_severity IS NOT NULL)::INT
                 + (event_category IS NOT NULL)::INT
                 + (event_subcategory IS NOT NULL)::INT
                 + (intervention_type IS NOT NULL)::INT
                 + (fault_code IS NOT NULL)::INT
                 + (latency_ms IS NOT NULL)::INT
                 + (confidence_score IS NOT NULL)::INT
                 + (ingestion_timestamp IS NOT NULL)::INT
                 + (source_file IS NOT NULL)::INT) DESC) AS _rank
    FROM staging_events
    WHERE event_id IS NOT NULL AND trip_id IS NOT NULL AND vehicle_id IS NOT NULL
      AND event_timestamp IS NOT NULL AND event_type IS NOT NULL
      AND ingestion_timestamp IS NOT NULL) WHERE _rank = 1),
clean_transitions AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY transition_id
        ORDER BY ingestion_timestamp DESC, source_file DESC NULLS LAST,
                 ((transition_id IS NOT NULL)::INT
                 + (trip_id IS NOT NULL)::INT
                 + (vehicle_id IS NOT NULL)::INT
                 + (transition_timestamp IS NOT NULL)::INT
                 + (from_mode IS NOT NULL)::INT
                 + (to_mode IS NOT NULL)::INT
                 + (transition_reason IS NOT NULL)::INT
                 + (transition_duration_seconds IS NOT NULL)::INT
                 + (ingestion_timestamp IS NOT NULL)::INT
                 + (source_file IS NOT NULL)::INT) DESC) AS _rank
    FROM staging_mode_transitions
    WHERE transition_id IS NOT NULL AND trip_id IS NOT NULL AND vehicle_id IS NOT NULL
      AND transition_timestamp IS NOT NULL AND from_mode IS NOT NULL AND to_mode IS NOT NULL
      AND ingestion_timestamp IS NOT NULL) WHERE _rank = 1)
"""

TRIP_EVENT_ROLLUP_CTE = """
trip_event_rollup AS (
  SELECT trip_id,
         count(*) AS event_count,
         count(*) FILTER (WHERE event_severity = 'critical') AS critical_events,
         count(*) FILTER (WHERE event_type = 'safety_intervention') AS safety_interventions,
         max(latency_ms) AS max_latency_ms,
         avg(latency_ms) AS avg_latency_ms,
         bool_or(starts_with(event_type, 'RARE') OR fault_code = 'RARE_FAULT') AS has_rare_event,
         count(*) FILTER (WHERE starts_with(event_type, 'RARE') OR fault_code = 'RARE_FAULT')
           AS rare_event_count
  FROM clean_events GROUP BY trip_id)
"""

TRIP_TRANSITION_COUNTS_CTE = """
trip_transition_counts AS (
  SELECT trip_id, count(*) AS mode_transitions FROM clean_transitions GROUP BY trip_id)
"""

FACT_TRIP_SAFETY_CTE = """
fact_trip_safety AS (
  SELECT t.trip_id, t.vehicle_id, t.driver_id,
         CAST(timezone('UTC', t.start_timestamp) AS DATE) AS date_key,
         t.start_timestamp, t.end_timestamp, t.trip_duration_seconds, t.trip_distance_km,
         t.operating_mode,
         coalesce(e.event_count, 0) AS total_events,
         coalesce(e.critical_events, 0) AS critical_events,
         coalesce(e.safety_interventions, 0) AS safety_interventions,
         coalesce(m.mode_transitions, 0) AS mode_transitions,
         e.max_latency_ms, e.avg_latency_ms,
         coalesce(e.rare_event_count, 0) > 0 AS has_rare_event,
         coalesce(e.rare_event_count, 0) AS rare_event_count,
         coalesce(e.critical_events, 0) = 0 AS safe_ride_flag,
         CAST(greatest(0, 100 - 20 * coalesce(e.critical_events, 0)
                          - 2 * coalesce(e.event_count, 0)) AS DOUBLE) AS safety_score,
         TIMESTAMPTZ '2025-06-02 00:00:00+00' AS load_timestamp
  FROM clean_trips t
  LEFT JOIN trip_event_rollup e USING (trip_id)
  LEFT JOIN trip_transition_counts m USING (trip_id))
"""

FACT_EVENTS_CTE = """
fact_events AS (
  SELECT e.event_id, e.trip_id, e.vehicle_id, t.driver_id,
         CAST(timezone('UTC', e.event_timestamp) AS DATE) AS date_key,
         e.event_timestamp, e.event_type AS event_type_key, e.event_severity,
         e.intervention_type, e.latency_ms, e.confidence_score,
         (starts_with(e.event_type, 'RARE') OR e.fault_code = 'RARE_FAULT') AS is_rare_event,
         CAST(trunc((epoch_us(e.event_timestamp) - epoch_us(t.start_timestamp)) / 1000000.0)
              AS DOUBLE) AS time_since_trip_start_seconds,
         CAST(trunc((epoch_us(e.event_timestamp) - epoch_us(coalesce(
              lag(e.event_timestamp) OVER w, t.start_timestamp))) / 1000000.0) AS DOUBLE)
              AS time_since_last_event_seconds,
         CAST(row_number() OVER w - 1 AS BIGINT) AS events_in_trip_before,
         TIMESTAMPTZ '2025-06-02 00:00:00+00' AS load_timestamp
  FROM clean_events e JOIN clean_trips t USING (trip_id)
  WINDOW w AS (PARTITION BY e.trip_id ORDER BY e.event_timestamp, e.event_id))
"""

FACT_CTES = ("WITH " + CLEAN_STAGING_CTES + "," + TRIP_EVENT_ROLLUP_CTE + ","
             + TRIP_TRANSITION_COUNTS_CTE + "," + FACT_TRIP_SAFETY_CTE + "," + FACT_EVENTS_CTE)

FACT_TRIP_SAFETY_SQL = FACT_CTES + """
SELECT * FROM fact_trip_safety
"""

FACT_EVENTS_SQL = FACT_CTES + """
SELECT * FROM fact_events
"""

TRIP_EVENT_ROLLUP_SQL = FACT_CTES + """
SELECT * FROM trip_event_rollup
"""

TRIP_TRANSITION_COUNTS_SQL = FACT_CTES + """
SELECT * FROM trip_transition_counts
"""
