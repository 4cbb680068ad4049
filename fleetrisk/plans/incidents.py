"""Stored incidents, their notifications, and the state of the alerts that they stand for."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.operators.incidents import SUBJECT, alert_incidents
from fleetrisk.plans.storage import append_new_keys, replace_table
from fleetrisk.sources.tables import scratch_root


def record_incidents(spark: SparkSession, judged: DataFrame, root: str) -> DataFrame:
    """Bring the incidents under `root` up to date with all judged days, and return them.

    `incident_notifications` gets one record per incident, when it first appears; a rerun, or an incident that goes on,
    adds none. `incident_alerts` holds every alert, marked as resolved once its incident is.
    """
    scratch_root(spark)
    judged = judged.checkpoint()
    incidents = replace_table(spark, alert_incidents(judged), os.path.join(root, "incidents"))
    append_new_keys(spark, incidents.select(*SUBJECT, "first_date"), os.path.join(root, "incident_notifications"),
                    [*SUBJECT, "first_date"])
    alerts, spans = judged.filter("fails").drop("fails", "beyond"), incidents.select(*SUBJECT, "first_date", "last_date", "is_resolved")
    same = reduce(lambda a, b: a & b, (alerts[c].eqNullSafe(spans[c]) for c in SUBJECT))
    replace_table(spark, alerts.join(spans, same & F.col("date_key").between(F.col("first_date"), F.col("last_date"))).select(
        *(alerts[c] for c in alerts.columns), "first_date", "is_resolved"), os.path.join(root, "incident_alerts"))
    return incidents
