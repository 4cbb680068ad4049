"""Exposure and events per driving mode, from each trip's timeline of mode changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.columns import safe_ratio
from fleetrisk.operators.changepoint import AGGREGATE
from fleetrisk.operators.facts import FACT_CTES


def mode_name(c: str) -> Column:
    """Driving mode without differences of case and outer spaces."""
    return F.lower(F.trim(c))


def driving_stretches(trips: DataFrame, transitions: DataFrame) -> DataFrame:
    """Stretches of one driving mode each: (trip_id, vehicle_id, at, until, transition_id, mode).

    Mode changes strictly between a trip's start and end cut it. The first stretch has the mode that the
    first change left, or the trip's own if there is none. Trips that don't end after their start have none.
    """
    driven = trips.filter("end_timestamp > start_timestamp").select(
        "trip_id", "vehicle_id", F.col("start_timestamp").alias("at"), F.col("end_timestamp").alias("trip_end"),
        mode_name("operating_mode").alias("own_mode"))
    changes = transitions.select("trip_id", F.col("transition_timestamp").alias("at"), "transition_id",
                                 F.struct(mode_name("from_mode").alias("mode")).alias("left"),
                                 F.struct(mode_name("to_mode").alias("mode")).alias("entered"))
    cuts = changes.join(driven.withColumnRenamed("at", "trip_start").drop("own_mode"), "trip_id").filter(
        "at > trip_start and at < trip_end").drop("trip_start")
    order = Window.partitionBy("trip_id").orderBy("at", "transition_id")  # the start, without an id, comes first
    first = F.coalesce(F.lead("left").over(order)["mode"], F.when(F.lead("at").over(order).isNull(), F.col("own_mode")))
    return driven.unionByName(cuts, allowMissingColumns=True).select(
        "trip_id", "vehicle_id", "at", F.coalesce(F.lead("at").over(order), "trip_end").alias("until"), "transition_id",
        F.when(F.col("transition_id").isNull(), first).otherwise(F.col("entered.mode")).alias("mode"), "trip_end")


def mode_hazard_rates(trips: DataFrame, transitions: DataFrame, events: DataFrame) -> DataFrame:
    """Hours driven, critical events and safety interventions per vehicle and driving mode, and for the fleet.

    Stretches and events of a trip are put in one order of time, so each event takes the mode of the last
    stretch that began before it. An event at the trip's end counts to the last stretch; events outside their
    trip are left out. Null modes are a mode of their own; modes without driving time have no row.
    """
    stretches = driving_stretches(trips, transitions)
    marks = stretches.select("trip_id", "at", F.lit(0).alias("kind"), "transition_id",
                             F.struct("vehicle_id", "mode", "trip_end").alias("stretch"),
                             ((F.unix_micros("until") - F.unix_micros("at")) / F.lit(3.6e9)).alias("hours"))
    happened = events.select(
        "trip_id", F.col("event_timestamp").alias("at"), F.lit(1).alias("kind"),
        F.when(F.col("event_severity") == "critical", 1).otherwise(0).alias("critical"),
        F.when(F.col("event_type") == "safety_intervention", 1).otherwise(0).alias("intervention")
    ).filter("critical + intervention > 0")
    order = Window.partitionBy("trip_id").orderBy("at", "kind", "transition_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = marks.unionByName(happened, allowMissingColumns=True).withColumn(
        "stretch", F.last("stretch", ignorenulls=True).over(order)).filter("at <= stretch.trip_end")
    per_vehicle = placed.groupBy("stretch.vehicle_id", "stretch.mode").agg(
        F.sum("hours").alias("hours"), F.coalesce(F.sum("critical"), F.lit(0)).alias("critical_events"),
        F.coalesce(F.sum("intervention"), F.lit(0)).alias("safety_interventions")).filter("hours > 0")
    fleet = per_vehicle.groupBy("mode").agg(*(F.sum(c).alias(c) for c in (
        "hours", "critical_events", "safety_interventions"))).withColumn("vehicle_id", F.lit(AGGREGATE))
    return per_vehicle.unionByName(fleet).withColumns({
        "critical_events_per_hour": safe_ratio("critical_events", "hours"),
        "interventions_per_hour": safe_ratio("safety_interventions", "hours")})


MODE_HAZARD_RATES_SQL = FACT_CTES + """,
driven AS (SELECT * FROM clean_trips WHERE end_timestamp > start_timestamp),
cuts AS (
  SELECT t.trip_id, t.vehicle_id, c.transition_timestamp AS since, t.end_timestamp AS trip_end, c.transition_id,
         lower(trim(c.from_mode)) AS was, lower(trim(c.to_mode)) AS mode
  FROM driven t JOIN clean_transitions c USING (trip_id)
  WHERE c.transition_timestamp > t.start_timestamp AND c.transition_timestamp < t.end_timestamp),
firsts AS (SELECT trip_id, arg_min(struct_pack(m := was), (since, transition_id)) AS was FROM cuts GROUP BY trip_id),
marks AS (
  SELECT trip_id, vehicle_id, since, trip_end, transition_id, mode FROM cuts
  UNION ALL
  SELECT t.trip_id, t.vehicle_id, t.start_timestamp, t.end_timestamp, NULL,
         CASE WHEN f.trip_id IS NULL THEN lower(trim(t.operating_mode)) ELSE f.was.m END
  FROM driven t LEFT JOIN firsts f USING (trip_id)),
stretches AS (
  SELECT *, coalesce(lead(since) OVER (PARTITION BY trip_id ORDER BY since, transition_id NULLS FIRST), trip_end) AS until FROM marks),
counted AS (
  SELECT s.vehicle_id, s.mode, count(*) FILTER (e.event_severity = 'critical') AS critical,
         count(*) FILTER (e.event_type = 'safety_intervention') AS interventions
  FROM stretches s JOIN clean_events e ON e.trip_id = s.trip_id AND e.event_timestamp >= s.since
   AND (e.event_timestamp < s.until OR (s.until = s.trip_end AND e.event_timestamp = s.trip_end))
  GROUP BY ALL),
driving AS (
  SELECT vehicle_id, mode, sum(epoch_us(until) - epoch_us(since)) / 3.6e9 AS hours FROM stretches GROUP BY ALL HAVING hours > 0),
per_vehicle AS (
  SELECT d.vehicle_id, d.mode, hours, coalesce(critical, 0) AS critical, coalesce(interventions, 0) AS interventions
  FROM driving d LEFT JOIN counted c ON c.vehicle_id = d.vehicle_id AND c.mode IS NOT DISTINCT FROM d.mode),
both_levels AS (
  SELECT * FROM per_vehicle
  UNION ALL SELECT 'AGGREGATE', mode, sum(hours), sum(critical), sum(interventions) FROM per_vehicle GROUP BY mode)
SELECT vehicle_id, mode, hours, CAST(critical AS BIGINT) AS critical_events, CAST(interventions AS BIGINT) AS safety_interventions,
       critical / hours AS critical_events_per_hour, interventions / hours AS interventions_per_hour
FROM both_levels
"""
