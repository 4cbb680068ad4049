"""How well change-point detection finds regressions that investigators know of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.columns import midnight_utc, utc_date, whole_hours_between
from fleetrisk.operators.changepoint import AGGREGATE, changepoint_replay, is_regression
from fleetrisk.operators.regressions import mttd_category
from fleetrisk.sources.tables import scratch_root

ALL_VEHICLES = "ALL_VEHICLES"
MIN_RATIOS = (1.2, 1.5, 2.0, 3.0)


def affected_vehicles(known: DataFrame, versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Vehicles that each known regression affects: (report_id, vehicle_id, start_timestamp, end_timestamp).

    Regressions count that start from `first` through `last`. One limited to a vehicle affects that vehicle; one limited
    to a firmware version affects the vehicles that had it at some time in the period; one limited to both affects the
    vehicle if it had the version. Regressions without any limit are left out. An open end lasts on.
    """
    known = known.filter(utc_date("start_timestamp").between(F.lit(first), F.lit(last))).select(
        "report_id", "vehicle_id", "firmware_version", "start_timestamp", "end_timestamp")
    named = known.filter("firmware_version is null and vehicle_id is not null").drop("firmware_version")
    had = versions.select(F.col("vehicle_id").alias("owner"), F.col("firmware_version").alias("version"), "valid_from", "valid_to")
    overlap = ((F.col("firmware_version") == F.col("version"))
               & (F.col("end_timestamp").isNull() | (F.col("valid_from") <= F.col("end_timestamp")))
               & (F.col("valid_to").isNull() | ((F.col("valid_to") > F.col("start_timestamp"))
                                                & (F.col("valid_to") > F.col("valid_from")))))
    by_version = known.join(had, overlap).filter("vehicle_id is null or vehicle_id = owner").select(
        "report_id", F.col("owner").alias("vehicle_id"), "start_timestamp", "end_timestamp").distinct()
    return named.unionByName(by_version)


def _covers(day: str):
    """Whether a date lies from a period's start date through its end date."""
    return (F.col(day) >= utc_date("start_timestamp")) & (
        F.col("end_timestamp").isNull() | (F.col(day) <= utc_date("end_timestamp")))


def vehicle_changepoint_sensitivity(detected: DataFrame, affected: DataFrame, windows: DataFrame) -> DataFrame:
    """Known regressions that each vehicle's detected change finds, and false alarms, under several rules.

    `detected` comes from `changepoint_detect_with_checks`, `affected` from `affected_vehicles`, `windows` are the
    fleet-wide periods. A change finds a period if its date lies in it, and is a false alarm if it lies in none of the
    vehicle's periods nor in any window. Returns one row per rule and vehicle that has a series or a period, and the
    sums of each rule.
    """
    changes = detected.filter(F.col("series_id") != AGGREGATE).select(
        F.col("series_id").alias("vehicle_id"), F.col("changepoint_date").alias("day"), "changepoint_detected",
        "hazard_ratio", "hazard_ratio_lower_ci")
    covered = changes.join(F.broadcast(windows.select("start_timestamp", "end_timestamp")), _covers("day"), "left_semi")
    periods = affected.join(changes.select("vehicle_id", "day"), "vehicle_id", "left").groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("known"), F.count_if(_covers("day")).alias("hit"))
    vehicles = changes.join(covered.select("vehicle_id", F.lit(True).alias("in_window")), "vehicle_id", "left").join(
        periods, "vehicle_id", "full")
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("min_ratio"), F.lit(i).alias("interval_rule"))
                                for r in MIN_RATIOS for i in (True, False))))
    judged = vehicles.withColumn("rule", rules).withColumn("confirmed", F.coalesce(
        is_regression(F.col("rule.min_ratio"), F.col("rule.interval_rule")), F.lit(False)))
    known, hit = (F.coalesce(c, F.lit(0)).cast("long") for c in ("known", "hit"))
    outside = F.col("in_window").isNull() & (hit == 0)
    rows = judged.select(
        "vehicle_id", "rule.min_ratio", "rule.interval_rule", known.alias("known_periods"),
        F.when(F.col("confirmed"), hit).otherwise(0).cast("long").alias("detected_periods"),
        F.when(F.col("confirmed") & outside, 1).otherwise(0).cast("long").alias("false_alarms"))
    total = rows.groupBy("min_ratio", "interval_rule").agg(*(F.sum(c).alias(c) for c in (
        "known_periods", "detected_periods", "false_alarms"))).withColumn("vehicle_id", F.lit(ALL_VEHICLES))
    return rows.unionByName(total).select(
        "vehicle_id", "min_ratio", "interval_rule", "known_periods", "detected_periods",
        F.expr("try_divide(detected_periods, known_periods)").alias("sensitivity"), "false_alarms")


def detection_delay_replay(daily: DataFrame, affected: DataFrame, windows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """When daily runs from `first` through `last` would first have confirmed each known regression.

    `daily` holds critical events and trips per vehicle and date, of all dates. Fleet-wide windows are judged on the
    fleet's series, other known regressions on the series of every vehicle that they affect. A run confirms a period if
    its verdict is a regression whose change lies in it; detection is the midnight that ends the run's date.
    """
    scratch_root(daily.sparkSession)
    periods = windows.select(
        F.lit("regression_windows").alias("source"), F.col("window_id").alias("period_id"), F.lit(AGGREGATE).alias("series_id"),
        "start_timestamp", "end_timestamp").unionByName(affected.select(
            F.lit("known_regressions").alias("source"), F.col("report_id").alias("period_id"),
            F.col("vehicle_id").alias("series_id"), "start_timestamp", "end_timestamp")).checkpoint()
    vehicles = daily.select(F.col("vehicle_id").alias("series_id"), "date_key", F.col("critical_events").alias("events"),
                            F.col("trips").alias("exposure"))
    fleet = vehicles.groupBy("date_key").agg(F.sum("events").alias("events"), F.sum("exposure").alias("exposure")).select(
        F.lit(AGGREGATE).alias("series_id"), "date_key", "events", "exposure")
    series = vehicles.unionByName(fleet).join(periods.select("series_id").distinct(), "series_id", "left_semi")
    confirmed = changepoint_replay(series, first, last).withColumn("until", F.lead("run_date").over(
        Window.partitionBy("series_id").orderBy("run_date"))).filter(is_regression())
    # a verdict holds from its run date until the next new one, so it can confirm a period that starts meanwhile
    day = F.greatest("run_date", utc_date("start_timestamp"))
    hits = confirmed.join(periods, "series_id").filter(_covers("changepoint_date")).withColumn("day", day).filter(
        (F.col("day") < F.coalesce("until", F.lit(last + dt.timedelta(days=1)))))
    keys = ["source", "period_id", "series_id"]
    found = hits.groupBy(*keys).agg(midnight_utc(F.date_add(F.min("day"), 1)).alias("detection_timestamp"))
    hours = whole_hours_between("start_timestamp", "detection_timestamp").cast("double")
    return periods.join(found, keys, "left").select(
        *keys, "start_timestamp", "detection_timestamp", hours.alias("mttd_hours")).withColumn("mttd_category", mttd_category())
