"""Profiles of the trip facts and category frequencies of the staging data."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.operators.facts import FACT_CTES
from fleetrisk.sources.tables import scratch_root

PROFILED_COLUMNS = [
    "trip_duration_seconds", "trip_distance_km", "total_events", "critical_events",
    "safety_interventions", "mode_transitions", "max_latency_ms", "avg_latency_ms",
    "rare_event_count", "safety_score",
]


def exact_quantiles(long: DataFrame, probs: list[float], buckets: int = 4096) -> DataFrame:
    """Exact quantiles (linear interpolation between order statistics) per column_name.

    Each needed order statistic is located by narrowing an interval of values. One
    distributed pass counts the values in each bucket of the interval for every target
    at once, with each bucket's smallest and largest value; the bucket that holds the
    target rank becomes the next interval. The search ends when the rank falls on a
    bucket's edge, at the latest when all values of a bucket are equal. Memory is bounded
    by the number of buckets, whatever the number of values or distinct values.
    """
    spark = long.sparkSession
    values = long.filter(F.col("value").isNotNull())
    stats = {r.column_name: r for r in values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    ).collect()}
    found, open_ = {}, {}

    def narrow(key, lo, hi, below, inside):
        """Settle a target whose rank is on an edge of its interval, or keep it open."""
        open_.pop(key, None)
        if lo == hi or key[1] == below:
            found[key] = lo
        elif key[1] == below + inside - 1:
            found[key] = hi
        else:
            open_[key] = (lo, hi, below)

    for name, r in stats.items():
        for q in probs:
            for rank in {math.floor(q * (r.n - 1)), math.ceil(q * (r.n - 1))}:
                narrow((name, rank), r.lo, r.hi, 0, r.n)
    while open_:
        table = spark.createDataFrame(
            [(name, rank, float(lo), float(hi)) for (name, rank), (lo, hi, _) in open_.items()],
            "column_name string, rank long, lo double, hi double")
        # halves keep the width finite for values of any size
        share = (F.col("value") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
        bucket = F.least(F.floor(share * buckets), F.lit(buckets - 1))
        counts = values.join(F.broadcast(table), "column_name").filter(
            (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
        ).groupBy("column_name", "rank", bucket.cast("long").alias("b")).agg(
            F.count(F.lit(1)).alias("c"), F.min("value").alias("lo"), F.max("value").alias("hi"))
        per_target = {}
        for r in counts.collect():
            per_target.setdefault((r.column_name, r["rank"]), []).append((r.b, r.c, r.lo, r.hi))
        for key, (_, _, below) in list(open_.items()):
            for _, c, lo, hi in sorted(per_target[key]):
                if below + c > key[1]:
                    narrow(key, lo, hi, below, c)
                    break
                below += c
    rows = []
    for name, r in stats.items():
        for q in probs:
            pos = q * (r.n - 1)
            lo_v, hi_v = found[(name, math.floor(pos))], found[(name, math.ceil(pos))]
            rows.append((name, float(q), float(lo_v + (hi_v - lo_v) * (pos - math.floor(pos)))))
    return spark.createDataFrame(rows, "column_name string, q double, value double")


def numeric_profile(facts: DataFrame, columns: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """count, mean, sample sd, min, exact quartiles (linear interpolation) and max per column.

    The columns are unpivoted into (column_name, value), so one grouped
    aggregation profiles all of them in a single pass; the quartiles come from
    the bounded-memory exact selection above.
    """
    scratch_root(facts.sparkSession)
    narrow = facts.select(*[F.col(c).cast("double").alias(c) for c in columns]).checkpoint()
    long = narrow.unpivot(
        ids=[], values=columns, variableColumnName="column_name", valueColumnName="value")
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, [0.25, 0.5, 0.75]).groupBy("column_name").pivot(
        "q", [0.25, 0.5, 0.75]).agg(F.first("value"))
    q = q.toDF("column_name", "p25", "p50", "p75")
    return stats.join(q, "column_name", "left").select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max",
    )


def category_counts(clean_trips: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Frequency of each non-null operating mode, weather, event type and severity value."""
    parts = [
        clean_trips.select(F.lit("operating_mode").alias("column_name"),
                           F.col("operating_mode").alias("value")),
        clean_trips.select(F.lit("weather_condition").alias("column_name"),
                           F.col("weather_condition").alias("value")),
        clean_events.select(F.lit("event_type").alias("column_name"),
                            F.col("event_type").alias("value")),
        clean_events.select(F.lit("event_severity").alias("column_name"),
                            F.col("event_severity").alias("value")),
    ]
    return (reduce(lambda a, b: a.unionByName(b), parts)
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def rare_event_share(clean_events: DataFrame) -> DataFrame:
    """Share of events whose type contains 'RARE' (case-sensitive; fault code ignored)."""
    return clean_events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_type").contains("RARE")).alias("rare_events"),
    ).withColumn(
        "rare_share_pct",
        F.when(F.col("total_events") > 0, F.lit(100.0) * F.col("rare_events") / F.col("total_events")),
    )


# Reference SQL (DuckDB).
NUMERIC_PROFILE_SQL = FACT_CTES + """,
long AS (
  UNPIVOT (SELECT CAST(trip_duration_seconds AS DOUBLE) AS trip_duration_seconds,
                  CAST(trip_distance_km AS DOUBLE) AS trip_distance_km,
                  CAST(total_events AS DOUBLE) AS total_events,
                  CAST(critical_events AS DOUBLE) AS critical_events,
                  CAST(safety_interventions AS DOUBLE) AS safety_interventions,
                  CAST(mode_transitions AS DOUBLE) AS mode_transitions,
                  CAST(max_latency_ms AS DOUBLE) AS max_latency_ms,
                  CAST(avg_latency_ms AS DOUBLE) AS avg_latency_ms,
                  CAST(rare_event_count AS DOUBLE) AS rare_event_count,
                  CAST(safety_score AS DOUBLE) AS safety_score
           FROM fact_trip_safety)
  ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
       min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY column_name
"""

CATEGORY_COUNTS_SQL = FACT_CTES + """
SELECT column_name, value, count(*) AS count FROM (
  SELECT 'operating_mode' AS column_name, operating_mode AS value FROM clean_trips
  UNION ALL SELECT 'weather_condition', weather_condition FROM clean_trips
  UNION ALL SELECT 'event_type', event_type FROM clean_events
  UNION ALL SELECT 'event_severity', event_severity FROM clean_events)
WHERE value IS NOT NULL GROUP BY column_name, value
"""

RARE_EVENT_SHARE_SQL = FACT_CTES + """
SELECT count(*) AS total_events,
       count(*) FILTER (WHERE contains(event_type, 'RARE')) AS rare_events,
       CASE WHEN count(*) > 0
            THEN 100.0 * count(*) FILTER (WHERE contains(event_type, 'RARE')) / count(*) END
         AS rare_share_pct
FROM clean_events
"""
