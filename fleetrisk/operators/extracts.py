"""Dashboard extracts computed from the facts and model outputs, and their CSV export."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrisk.functions.columns import iso_weekday, round_half_away, utc_date
from fleetrisk.operators.changepoint import AGGREGATE
from fleetrisk.operators.facts import FACT_CTES


def extract_fleet_overview(facts: DataFrame) -> DataFrame:
    """Fleet safety per day with ISO week, Monday-based weekday and rounded rates."""
    d = F.col("date_key")
    per_day = facts.groupBy("date_key").agg(
        F.count(F.lit(1)).cast("long").alias("total_trips"),
        F.count_distinct("vehicle_id").cast("long").alias("active_vehicles"),
        F.sum("total_events").cast("long").alias("total_events"),
        F.sum("critical_events").cast("long").alias("critical_events"),
        F.sum("safety_interventions").cast("long").alias("safety_interventions"),
        F.sum("rare_event_count").cast("long").alias("rare_events"),
        F.count_if(F.col("safe_ride_flag")).alias("safe_rides"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg("safety_score").alias("_score"),
        F.avg("avg_latency_ms").alias("_lat"),
        F.max("max_latency_ms").alias("_max_lat"),
    )
    return per_day.select(
        d.alias("date"), F.year(d).cast("long").alias("year"), F.month(d).cast("long").alias("month"),
        F.weekofyear(d).cast("long").alias("week"), iso_weekday(d).alias("day_of_week"),
        "total_trips", "active_vehicles", "total_events", "critical_events", "safety_interventions",
        "rare_events", "safe_rides",
        round_half_away(F.col("safe_rides") / F.col("_rows"), 4).alias("safe_ride_rate"),
        round_half_away("_score", 2).alias("safety_score"),
        round_half_away("_lat", 2).alias("avg_latency_ms"),
        round_half_away("_max_lat", 2).alias("max_latency_ms"),
    )


def extract_rare_events(fact_events: DataFrame) -> DataFrame:
    """Every rare event with its failure mode and the mode's category token."""
    mode = F.col("event_type_key")
    category = F.when(mode.contains("_"), F.split(mode, "_").getItem(1)).otherwise(F.lit("UNKNOWN"))
    return fact_events.filter(F.col("is_rare_event")).select(
        "event_id", F.col("date_key").alias("date"), "vehicle_id", "trip_id",
        mode.alias("failure_mode"), category.alias("event_category"),
        "latency_ms", "intervention_type", "confidence_score",
    )


def extract_changepoint_timeline(series: DataFrame, detected: DataFrame) -> DataFrame:
    """Fleet critical-event rate per day with the detected change from its onset onwards."""
    fleet = series.filter(F.col("series_id") == AGGREGATE)
    change = detected.filter(F.col("series_id") == AGGREGATE).select(
        utc_date("changepoint_timestamp").alias("_onset"),
        F.col("changepoint_detected").alias("_detected"),
        F.col("changepoint_probability").alias("_p"), F.col("hazard_ratio").alias("_r"),
    )
    on = F.coalesce(F.col("_detected"), F.lit(False)) & (F.col("date_key") >= F.col("_onset"))
    return fleet.join(F.broadcast(change), F.lit(True), "left").select(
        F.col("date_key").alias("date"),
        F.col("idx").alias("day_number"),
        (F.lit(100.0) * F.col("events") / F.col("exposure")).alias("daily_failure_rate"),
        F.col("exposure").alias("total_trips"),
        F.col("events").alias("total_events"),
        on.alias("changepoint_detected"),
        F.when(on, F.col("_p")).otherwise(F.lit(0.0)).alias("changepoint_probability"),
        F.when(on, F.col("_r")).otherwise(F.lit(1.0)).alias("hazard_ratio"),
        F.when(on, F.lit(24.0) * F.datediff("date_key", "_onset")).alias("mttd_hours"),
    )


def extract_mttd_comparison(results_history: DataFrame) -> DataFrame:
    """Detection delay, sensitivity and false-positive rate per method and numbered run."""
    w = Window.partitionBy("sampling_method").orderBy("experiment_timestamp", "experiment_id")
    return results_history.select(
        F.col("sampling_method").alias("method"),
        F.row_number().over(w).cast("long").alias("detection_event_id"),
        "mttd_hours",
        F.col("detection_sensitivity").alias("sensitivity"),
        "false_positive_rate",
        utc_date("experiment_timestamp").alias("experiment_date"),
    )


def extract_vehicle_details(facts: DataFrame, current_versions: DataFrame) -> DataFrame:
    """Per vehicle in the facts: current attributes from the change feed and lifetime totals."""
    per_vehicle = facts.groupBy("vehicle_id").agg(
        F.min("date_key").alias("first_seen_date"),
        F.count(F.lit(1)).cast("long").alias("total_trips"),
        F.avg("safety_score").alias("avg_safety_score"),
        F.sum("critical_events").cast("long").alias("total_critical_events"),
        F.sum("rare_event_count").cast("long").alias("rare_event_count"),
    )
    attrs = current_versions.select("vehicle_id", "vehicle_model", "firmware_version",
                                    "hardware_config")
    return per_vehicle.join(attrs, "vehicle_id", "left").select(
        "vehicle_id", "vehicle_model", "firmware_version", "hardware_config", "first_seen_date",
        "total_trips", "avg_safety_score", "total_critical_events", "rare_event_count",
    )


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row and double-quote escaping, timestamps in UTC."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timeZone", "UTC").csv(path))


def export_dashboard_extracts(spark: SparkSession, extracts: dict[str, DataFrame], out_dir: str,
                              generated_at: dt.datetime) -> DataFrame:
    """Write each extract as CSV plus a JSON manifest; report rows written per extract."""
    paths = {}
    for name, df in extracts.items():
        path = os.path.join(out_dir, name)
        write_csv(df, path)
        paths[name] = path
    manifest = {"generated_at": generated_at.isoformat(), "format": "csv", "extracts": paths}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode(
        "overwrite").text(os.path.join(out_dir, "manifest"))
    counts = [
        spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name.replace("extract_", "", 1)).alias("extract_name"),
                F.col("n").cast("long").alias("rows_written"), F.lit(path).alias("path"))
        for name, path in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


EXTRACT_FLEET_OVERVIEW_SQL = FACT_CTES + """
SELECT date_key AS date, CAST(year(date_key) AS BIGINT) AS year,
       CAST(month(date_key) AS BIGINT) AS month, CAST(weekofyear(date_key) AS BIGINT) AS week,
       CAST(isodow(date_key) - 1 AS BIGINT) AS day_of_week,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS total_trips,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS active_vehicles,
       CAST(sum(total_events) AS BIGINT) AS total_events,
       CAST(sum(critical_events) AS BIGINT) AS critical_events,
       CAST(sum(safety_interventions) AS BIGINT) AS safety_interventions,
       CAST(sum(rare_event_count) AS BIGINT) AS rare_events,
       CAST(count(*) FILTER (WHERE safe_ride_flag) AS BIGINT) AS safe_rides,
       round(count(*) FILTER (WHERE safe_ride_flag) / count(*), 4) AS safe_ride_rate,
       round(avg(safety_score), 2) AS safety_score,
       round(avg(avg_latency_ms), 2) AS avg_latency_ms,
       round(max(max_latency_ms), 2) AS max_latency_ms
FROM fact_trip_safety GROUP BY date_key
"""

EXTRACT_RARE_EVENTS_SQL = FACT_CTES + """
SELECT event_id, date_key AS date, vehicle_id, trip_id, event_type_key AS failure_mode,
       CASE WHEN contains(event_type_key, '_') THEN split_part(event_type_key, '_', 2)
            ELSE 'UNKNOWN' END AS event_category,
       latency_ms, intervention_type, confidence_score
FROM fact_events WHERE is_rare_event
"""
