"""Regression episodes and alerts from confirmed change-points, plus threshold and spike alerts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.columns import (
    run_id,
    safe_ratio,
    ts_literal,
    utc_date,
    whole_hours_between,
)
from fleetrisk.operators.changepoint import AGGREGATE, changepoint_detect, regression_verdict
from fleetrisk.operators.facts import FACT_CTES
from fleetrisk.operators.quality import data_completeness, landing_date
from fleetrisk.sources.tables import scratch_root


def confirmed_changes(detected: DataFrame) -> DataFrame:
    """Change-point rows whose verdict is 'regression'."""
    verdicts = regression_verdict(detected).select("series_id", "verdict")
    return detected.join(verdicts, "series_id").filter(F.col("verdict") == "regression")


def _affected(facts: DataFrame, confirmed: DataFrame, run_timestamp: dt.datetime) -> DataFrame:
    """Trips and critical events from each episode's start to detection, inclusive.

    Vehicle episodes join the facts on vehicle_id with a time residual. The fleet
    episode (at most one row per run) is broadcast and matched by time alone.
    """
    detection = ts_literal(run_timestamp)
    episodes = confirmed.select("series_id", F.col("changepoint_timestamp").alias("_start"))
    trips = facts.select("vehicle_id", "start_timestamp", "critical_events")
    in_window = (F.col("start_timestamp") >= F.col("_start")) & (F.col("start_timestamp") <= detection)
    vehicle = trips.join(
        episodes.filter(F.col("series_id") != AGGREGATE),
        F.col("vehicle_id") == F.col("series_id"), "inner",
    ).filter(in_window)
    fleet = trips.join(F.broadcast(episodes.filter(F.col("series_id") == AGGREGATE)),
                       in_window, "inner")
    return vehicle.unionByName(fleet).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("affected_trips"),
        F.sum("critical_events").cast("long").alias("affected_events"),
    )


def fact_safety_regressions(detected: DataFrame, facts: DataFrame, run_timestamp: dt.datetime,
                            existing: DataFrame | None = None) -> DataFrame:
    """One episode per confirmed change; vehicles with an open episode are skipped."""
    confirmed = confirmed_changes(detected)
    if existing is not None:
        open_ones = existing.filter(~F.coalesce(F.col("is_resolved"), F.lit(False))).select(
            F.col("vehicle_id").alias("series_id")
        )
        confirmed = confirmed.join(open_ones, "series_id", "left_anti")
    affected = _affected(facts, confirmed, run_timestamp)
    detection = ts_literal(run_timestamp)
    prefix = run_id("REGR_", run_timestamp) + "_"
    return confirmed.join(affected, "series_id", "left").select(
        F.concat(F.lit(prefix), F.col("series_id")).alias("regression_id"),
        F.col("series_id").alias("vehicle_id"),
        utc_date("changepoint_timestamp").alias("date_key"),
        F.col("changepoint_timestamp").alias("regression_start_timestamp"),
        F.lit(None).cast("timestamp").alias("regression_end_timestamp"),
        F.lit(None).cast("double").alias("regression_duration_hours"),
        detection.alias("detection_timestamp"),
        whole_hours_between("changepoint_timestamp", detection).cast("double").alias("mttd_hours"),
        F.lit("changepoint").alias("detection_method"),
        F.col("pre_change_hazard_rate").alias("baseline_hazard_rate"),
        F.col("post_change_hazard_rate").alias("regression_hazard_rate"),
        safe_ratio("post_change_hazard_rate", "pre_change_hazard_rate").alias("hazard_ratio"),
        F.coalesce(F.col("affected_trips"), F.lit(0)).cast("long").alias("affected_trips"),
        F.coalesce(F.col("affected_events"), F.lit(0)).cast("long").alias("affected_events"),
        F.lit(False).alias("is_resolved"),
        F.lit(None).cast("timestamp").alias("resolution_timestamp"),
        detection.alias("load_timestamp"),
    )


def resolve_regressions(episodes: DataFrame, series: DataFrame, run_timestamp: dt.datetime) -> DataFrame:
    """Episodes, with those closed whose hazard has fallen again.

    The series of each open episode (of `changepoint_series`) from its start date on is searched for another change.
    If one is detected, to a lower rate and with an interval below 1, the episode ended at that change. All other
    columns, and episodes that are closed already, stay as they are.
    """
    open_ones = episodes.filter(~F.coalesce("is_resolved", F.lit(False))).select(
        F.col("vehicle_id").alias("owner"), utc_date("regression_start_timestamp").alias("since"),
        F.concat_ws(" ", "vehicle_id", F.unix_micros("regression_start_timestamp").cast("string")).alias("episode"))
    after = series.join(open_ones, (F.col("series_id") == F.col("owner")) & (F.col("date_key") >= F.col("since"))).drop("series_id")
    order = Window.partitionBy("episode").orderBy("date_key")
    after = after.withColumn("idx", F.row_number().over(order).cast("long") - 1).withColumnRenamed("episode", "series_id").select(
        *series.columns)
    ended = changepoint_detect(after).filter(
        F.col("changepoint_detected") & (F.col("hazard_ratio") < 1.0) & (F.col("hazard_ratio_upper_ci") < 1.0)).select(
        F.col("series_id").alias("episode"), F.col("changepoint_timestamp").alias("ended"))
    key = F.concat_ws(" ", "vehicle_id", F.unix_micros("regression_start_timestamp").cast("string"))
    closes = F.col("ended").isNotNull()
    hours = whole_hours_between("regression_start_timestamp", "ended").cast("double")
    return episodes.withColumn("episode", key).join(ended, "episode", "left").withColumns({
        "regression_end_timestamp": F.coalesce("ended", "regression_end_timestamp"),
        "regression_duration_hours": F.when(closes, hours).otherwise(F.col("regression_duration_hours")),
        "is_resolved": closes | F.coalesce("is_resolved", F.lit(False)),
        "resolution_timestamp": F.when(closes, ts_literal(run_timestamp)).otherwise(F.col("resolution_timestamp")),
    }).select(*episodes.columns)


def regression_alerts(outputs: DataFrame, detected: DataFrame, run_timestamp: dt.datetime
                      ) -> DataFrame:
    """One 'regression_detected' alert per confirmed change, numbered by vehicle id.

    Alerts are dealt out by ranges of vehicle ids and numbered within each range; the counts of
    the ranges before it are added.
    """
    scratch_root(outputs.sparkSession)
    confirmed = regression_verdict(detected).filter(F.col("verdict") == "regression").select(
        F.col("series_id").alias("vehicle_id")
    )
    rows = (outputs.join(confirmed, "vehicle_id", "inner").repartitionByRange("vehicle_id")
            .withColumn("_range", F.spark_partition_id()).checkpoint())
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    rows = rows.join(sizes.select("_range", before.alias("_before")), "_range")
    k = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy("vehicle_id")) - 1
    date_part = run_timestamp.astimezone(dt.timezone.utc).strftime("%Y%m%d")
    ratio = F.col("hazard_ratio")
    return rows.select(
        F.concat(F.lit(f"ALERT_{date_part}_"), k.cast("string")).alias("alert_id"),
        ts_literal(run_timestamp).alias("alert_timestamp"),
        F.lit("regression_detected").alias("alert_type"),
        F.when(ratio > 2.0, F.lit("critical")).otherwise(F.lit("warning")).alias("severity"),
        "vehicle_id",
        F.concat(F.lit("Safety regression detected: hazard ratio "),
                 F.format_string("%.2f", F.round(ratio, 2))).alias("alert_message"),
        F.lit("hazard_ratio").alias("alert_metric"),
        ratio.alias("alert_value"),
        F.lit(1.5).alias("alert_threshold"),
        F.lit(False).alias("is_acknowledged"),
        F.lit(False).alias("is_resolved"),
        F.col("model_run_id").alias("source_model_run_id"),
        F.lit(False).alias("notification_sent"),
    )


def mean_time_to_detection(regressions: DataFrame) -> DataFrame:
    """Episodes, detected episodes and mean whole hours to detection per method."""
    return regressions.groupBy("detection_method").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count("mttd_hours").alias("detected_episodes"),
        F.avg("mttd_hours").alias("mean_time_to_detection_hours"),
    )


def mttd_category(c: str = "mttd_hours"):
    h = F.col(c)
    return (F.when(h < 24, "excellent").when(h < 72, "good").when(h < 168, "acceptable")
            .otherwise("poor"))


def safety_regression_summary(regressions: DataFrame, dim_vehicles: DataFrame) -> DataFrame:
    """Episodes with the current vehicle model and a detection-speed category, newest first."""
    current = dim_vehicles.filter(F.col("is_current")).select("vehicle_id", "vehicle_model")
    episodes = regressions.dropDuplicates(["vehicle_id", "regression_start_timestamp"])
    return episodes.join(current, "vehicle_id", "left").select(
        "regression_id", "vehicle_id", "vehicle_model", "date_key", "regression_start_timestamp",
        "regression_end_timestamp", "regression_duration_hours", "detection_timestamp",
        "mttd_hours", "detection_method", "baseline_hazard_rate", "regression_hazard_rate",
        "hazard_ratio", "affected_trips", "affected_events", "is_resolved", "resolution_timestamp",
        mttd_category().alias("mttd_category"),
    ).orderBy(F.col("regression_start_timestamp").desc())


# Metrics checked against targets: name -> (numerator column, denominator column, scale).
DAILY_METRICS = {
    "safe_ride_rate": ("safe", "trips", 100.0),
    "rare_event_rate": ("rare", "trips", 1000.0),
    "events_per_trip": ("events", "trips", 1.0),
    "critical_events_per_trip": ("critical", "trips", 1.0),
    "average_latency_ms": ("lat_sum", "lat_n", 1.0),
    "mean_safety_score": ("score_sum", "trips", 1.0),
}

_PARTIALS = ["trips", "safe", "rare", "events", "critical", "lat_sum", "lat_n", "score_sum"]


def _metric_rows(partials: DataFrame, keys: list[str]) -> DataFrame:
    cols = [
        (F.lit(scale) * safe_ratio(num, den)).alias(name)
        for name, (num, den, scale) in DAILY_METRICS.items()
    ]
    wide = partials.select(*keys, *cols)
    return wide.unpivot(keys, list(DAILY_METRICS), "metric", "value")


def daily_metric_values(facts: DataFrame, manifests: DataFrame,
                        staging: dict[str, DataFrame]) -> DataFrame:
    """Long table (grain, date_key, vehicle_id, metric, value) of the targeted metrics."""
    per_vehicle = facts.groupBy("vehicle_id", "date_key").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("safe_ride_flag")).alias("safe"),
        F.sum("rare_event_count").alias("rare"),
        F.sum("total_events").alias("events"),
        F.sum("critical_events").alias("critical"),
        F.sum("avg_latency_ms").alias("lat_sum"),
        F.count("avg_latency_ms").alias("lat_n"),
        F.sum("safety_score").alias("score_sum"),
    )
    fleet = per_vehicle.groupBy("date_key").agg(*[F.sum(c).alias(c) for c in _PARTIALS])
    vehicle_rows = _metric_rows(per_vehicle, ["vehicle_id", "date_key"]).withColumn(
        "grain", F.lit("vehicle_day"))
    fleet_rows = _metric_rows(fleet, ["date_key"]).withColumn(
        "vehicle_id", F.lit(None).cast("string")).withColumn("grain", F.lit("fleet_day"))
    completeness = data_completeness(manifests, staging).filter(
        F.col("declared_records").isNotNull()
    ).groupBy(landing_date().alias("date_key")).agg(
        (F.lit(100.0) * safe_ratio(F.sum("delivered_records"), F.sum("declared_records")))
        .alias("value")
    ).filter(F.col("date_key").isNotNull()).select(
        "date_key", F.lit("data_completeness_pct").alias("metric"), "value",
        F.lit(None).cast("string").alias("vehicle_id"), F.lit("fleet_day").alias("grain"),
    )
    return reduce(lambda a, b: a.unionByName(b), [vehicle_rows, fleet_rows, completeness])


def _passes(value, comparator, threshold):
    return (F.when(comparator == "<", value < threshold)
            .when(comparator == "<=", value <= threshold)
            .when(comparator == ">", value > threshold)
            .when(comparator == ">=", value >= threshold))


def judged_targets(facts: DataFrame, manifests: DataFrame, staging: dict[str, DataFrame],
                   targets: DataFrame) -> DataFrame:
    """Every value that an enabled rule judges, per day (and vehicle), and whether it fails (`fails`)."""
    rules = targets.filter(F.col("enabled")).select(
        "rule_id", F.col("metric").alias("_metric"), F.col("grain").alias("_grain"),
        "comparator", "threshold", "severity",
    )
    values = daily_metric_values(facts, manifests, staging).filter(F.col("value").isNotNull())
    joined = values.join(rules, (F.col("metric") == F.col("_metric"))
                         & (F.col("grain") == F.col("_grain")), "inner")
    return joined.select("*", (~_passes(F.col("value"), F.col("comparator"), F.col("threshold"))).alias("fails"))


def threshold_alerts(facts: DataFrame, manifests: DataFrame, staging: dict[str, DataFrame],
                     targets: DataFrame) -> DataFrame:
    """One alert per enabled rule and day (and vehicle) whose metric fails its target."""
    return judged_targets(facts, manifests, staging, targets).filter("fails").select(
        "rule_id", "date_key", "vehicle_id",
        F.lit("threshold_exceeded").alias("alert_type"),
        F.col("metric").alias("alert_metric"),
        F.col("value").alias("alert_value"),
        F.col("threshold").alias("alert_threshold"),
        "severity",
    )


def judged_rare_days(facts: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Rare events of each day with a baseline, and the limit expected + 3 sqrt(expected) from the prior two weeks.

    Each day's totals are copied to the `baseline_days` following dates and summed
    there (an equi-join on date), so no ordered window spans the whole history.
    """
    daily = facts.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("rare_event_count").cast("long").alias("rare_events"),
    )
    shifted = daily.select(
        F.explode(F.sequence(F.date_add("date_key", 1), F.date_add("date_key", baseline_days)))
        .alias("date_key"),
        F.col("trips").alias("_bt"), F.col("rare_events").alias("_br"),
    ).groupBy("date_key").agg(F.sum("_bt").alias("base_trips"), F.sum("_br").alias("base_rare"))
    expected = F.col("base_rare") / F.col("base_trips") * F.col("trips")
    return daily.join(shifted, "date_key", "inner").filter(F.col("base_trips") > 0).select(
        "date_key", "rare_events", "trips", expected.alias("expected"),
    ).withColumn("threshold", F.col("expected") + F.lit(3.0) * F.sqrt("expected"))


def rare_event_spike_alerts(facts: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Days whose rare-event count exceeds the limit of `judged_rare_days`."""
    return judged_rare_days(facts, baseline_days).filter(
        F.col("rare_events") > F.col("threshold")).withColumn("alert_type", F.lit("rare_event_spike"))



RARE_EVENT_SPIKE_ALERTS_SQL = FACT_CTES + """,
daily AS (
  SELECT date_key, count(*) AS trips, sum(rare_event_count) AS rare_events
  FROM fact_trip_safety GROUP BY date_key),
scored AS (
  SELECT d.date_key, CAST(d.rare_events AS BIGINT) AS rare_events, d.trips,
         sum(b.rare_events) / sum(b.trips) * d.trips AS expected, sum(b.trips) AS base_trips
  FROM daily d JOIN daily b ON b.date_key BETWEEN d.date_key - 14 AND d.date_key - 1
  GROUP BY d.date_key, d.rare_events, d.trips)
SELECT date_key, rare_events, trips, expected, expected + 3 * sqrt(expected) AS threshold,
       'rare_event_spike' AS alert_type
FROM scored WHERE base_trips > 0 AND rare_events > expected + 3 * sqrt(expected)
"""

THRESHOLD_ALERTS_SQL = FACT_CTES + """,
pv AS (
  SELECT vehicle_id, date_key, count(*) AS trips,
         count(*) FILTER (WHERE safe_ride_flag) AS safe, sum(rare_event_count) AS rare,
         sum(total_events) AS events, sum(critical_events) AS critical,
         sum(avg_latency_ms) AS lat_sum, count(avg_latency_ms) AS lat_n,
         sum(safety_score) AS score_sum
  FROM fact_trip_safety GROUP BY vehicle_id, date_key),
fl AS (
  SELECT NULL::VARCHAR AS vehicle_id, date_key, sum(trips) AS trips, sum(safe) AS safe,
         sum(rare) AS rare, sum(events) AS events, sum(critical) AS critical,
         sum(lat_sum) AS lat_sum, sum(lat_n) AS lat_n, sum(score_sum) AS score_sum
  FROM pv GROUP BY date_key),
wide AS (
  SELECT 'vehicle_day' AS grain, * FROM pv UNION ALL SELECT 'fleet_day', * FROM fl),
vals AS (
  SELECT grain, vehicle_id, date_key, 'safe_ride_rate' AS metric, 100.0 * safe / trips AS value FROM wide
  UNION ALL SELECT grain, vehicle_id, date_key, 'rare_event_rate', 1000.0 * rare / trips FROM wide
  UNION ALL SELECT grain, vehicle_id, date_key, 'events_per_trip', events / trips FROM wide
  UNION ALL SELECT grain, vehicle_id, date_key, 'critical_events_per_trip', critical / trips FROM wide
  UNION ALL SELECT grain, vehicle_id, date_key, 'average_latency_ms',
                   CASE WHEN lat_n > 0 THEN lat_sum / lat_n END FROM wide
  UNION ALL SELECT grain, vehicle_id, date_key, 'mean_safety_score', score_sum / trips FROM wide),
declared AS (
  SELECT source_file, max(declared_records) AS declared_records
  FROM (SELECT DISTINCT * FROM upload_manifests) GROUP BY source_file),
delivered AS (
  SELECT source_file, 'trips' AS record_type, count(*) AS n FROM staging_trips GROUP BY 1
  UNION ALL SELECT source_file, 'events', count(*) FROM staging_events GROUP BY 1
  UNION ALL SELECT source_file, 'transitions', count(*) FROM staging_mode_transitions GROUP BY 1),
mtypes AS (
  SELECT m.source_file, coalesce(
           max(d.record_type) FILTER (WHERE d.record_type = m.record_type),
           max(m.record_type)) AS record_type
  FROM (SELECT DISTINCT source_file, record_type FROM upload_manifests) m
  LEFT JOIN delivered d ON d.source_file = m.source_file AND d.record_type = m.record_type
  GROUP BY m.source_file),
completeness AS (
  SELECT 'fleet_day' AS grain, NULL::VARCHAR AS vehicle_id,
         CAST(regexp_extract(k.source_file, 'landing/(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS date_key,
         'data_completeness_pct' AS metric,
         CASE WHEN sum(k.declared_records) > 0
              THEN 100.0 * sum(coalesce(d.n, 0)) / sum(k.declared_records) END AS value
  FROM declared k JOIN mtypes t USING (source_file)
  LEFT JOIN delivered d ON d.source_file = k.source_file AND d.record_type = t.record_type
  WHERE k.declared_records IS NOT NULL
    AND regexp_extract(k.source_file, 'landing/(\\d{4}-\\d{2}-\\d{2})', 1) <> ''
  GROUP BY 3),
allv AS (SELECT * FROM vals UNION ALL SELECT * FROM completeness)
SELECT r.rule_id, v.date_key, v.vehicle_id, 'threshold_exceeded' AS alert_type,
       v.metric AS alert_metric, v.value AS alert_value, r.threshold AS alert_threshold, r.severity
FROM allv v JOIN metric_targets r ON r.enabled AND r.metric = v.metric AND r.grain = v.grain
WHERE v.value IS NOT NULL AND NOT (
  CASE r.comparator WHEN '<' THEN v.value < r.threshold WHEN '<=' THEN v.value <= r.threshold
                    WHEN '>' THEN v.value > r.threshold ELSE v.value >= r.threshold END)
"""
