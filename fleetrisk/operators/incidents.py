"""Incidents: alerts of successive days about one problem, as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUBJECT = ["alert_type", "rule_id", "vehicle_id"]


def judged_days(targets: DataFrame, rare_days: DataFrame) -> DataFrame:
    """What `judged_targets` and `judged_rare_days` found, as one table of judged days per subject.

    `beyond` says how far a failing value lies beyond its limit; of rare events simply the most count.
    """
    value = F.col("rare_events").cast("double")
    return targets.select(
        F.lit("threshold_exceeded").alias("alert_type"), "rule_id", "vehicle_id", "date_key", "value",
        F.abs(F.col("value") - F.col("threshold")).alias("beyond"), "fails").unionByName(rare_days.select(
            F.lit("rare_event_spike").alias("alert_type"), F.lit(None).cast("long").alias("rule_id"),
            F.lit(None).cast("string").alias("vehicle_id"), "date_key", value.alias("value"), value.alias("beyond"),
            (F.col("rare_events") > F.col("threshold")).alias("fails")))


def alert_incidents(judged: DataFrame) -> DataFrame:
    """One row per longest run of successive judged days of a subject that all fail.

    A subject is an alert type with its rule and vehicle. Days that are not judged neither end nor lengthen a run. The
    next judged day after it, which passed, resolves the incident. A subject has one row per calendar day at most.
    """
    order = Window.partitionBy(*SUBJECT).orderBy("date_key")
    begins = F.col("fails") & ~F.coalesce(F.lag("fails").over(order), F.lit(False))
    runs = judged.select("*", begins.cast("int").alias("begins"), F.lead("date_key").over(order).alias("next_day"),
                         F.lead("fails").over(order).alias("next_fails")).withColumn("run", F.sum("begins").over(order))
    resolved = F.max(F.when(~F.col("next_fails"), F.col("next_day")))
    return runs.filter("fails").groupBy(*SUBJECT, "run").agg(
        F.min("date_key").alias("first_date"), F.max("date_key").alias("last_date"), F.count(F.lit(1)).alias("alert_days"),
        F.max_by("value", "beyond").alias("worst_value"), resolved.isNotNull().alias("is_resolved"),
        resolved.alias("resolved_date")).drop("run")
