"""Dimension tables: calendar, vehicles, drivers, event types, and type-2 vehicle versions.

Vehicle and driver attributes other than dates are placeholders derived from a
hash of the id, so they are stable across runs and engines.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.columns import portable_hash, rare_flag, sunday_week, ts_literal, utc_date
from fleetrisk.operators.facts import FACT_CTES

VEHICLE_TRACKED = ["vehicle_model", "vehicle_year", "firmware_version", "hardware_config"]

# Placeholder attribute domains: model 'Model_0'..'Model_9', year 2020-2024,
# firmware 'FW_0'..'FW_2', hardware 'HW_0'/'HW_1', driver experience 2-21 years,
# driver category by hash modulo 3.
DRIVER_CATEGORIES = ["professional", "consumer", "test"]


def dim_time(clean_trips: DataFrame) -> DataFrame:
    """One row per UTC start date of a clean trip, with calendar parts."""
    d = F.col("date_key")
    return (
        clean_trips.select(utc_date("start_timestamp").alias("date_key")).distinct()
        .select(
            "date_key",
            F.year(d).cast("long").alias("year"),
            F.quarter(d).cast("long").alias("quarter"),
            F.month(d).cast("long").alias("month"),
            sunday_week(d).alias("week"),
            F.dayofyear(d).cast("long").alias("day_of_year"),
            F.dayofmonth(d).cast("long").alias("day_of_month"),
            F.dayofweek(d).cast("long").alias("day_of_week"),
            F.dayofweek(d).isin(1, 7).alias("is_weekend"),
            F.lit(False).alias("is_holiday"),
            F.year(d).cast("long").alias("fiscal_year"),
            F.quarter(d).cast("long").alias("fiscal_quarter"),
        )
    )


def vehicle_placeholders(id_col: str = "vehicle_id") -> list:
    h = portable_hash(id_col)
    return [
        F.concat(F.lit("Model_"), F.pmod(h, F.lit(10)).cast("string")).alias("vehicle_model"),
        (F.lit(2020) + F.pmod(h, F.lit(5))).cast("long").alias("vehicle_year"),
        F.concat(F.lit("FW_"), F.pmod(h, F.lit(3)).cast("string")).alias("firmware_version"),
        F.concat(F.lit("HW_"), F.pmod(h, F.lit(2)).cast("string")).alias("hardware_config"),
    ]


def dim_vehicles(clean_trips: DataFrame, run_timestamp: dt.datetime) -> DataFrame:
    """One current row per vehicle with first/last trip dates and distinct trip count."""
    agg = clean_trips.groupBy("vehicle_id").agg(
        F.min(utc_date("start_timestamp")).alias("first_seen_date"),
        F.max(utc_date("start_timestamp")).alias("last_seen_date"),
        F.count(F.lit(1)).alias("total_trips"),
    )
    return agg.select(
        "vehicle_id", *vehicle_placeholders(), "first_seen_date", "last_seen_date",
        F.col("total_trips").cast("long").alias("total_trips"),
        ts_literal(run_timestamp).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_drivers(clean_trips: DataFrame, run_timestamp: dt.datetime) -> DataFrame:
    """One current row per non-null driver with first/last trip dates."""
    h = portable_hash("driver_id")
    category = F.element_at(F.array(*[F.lit(c) for c in DRIVER_CATEGORIES]),
                            (F.pmod(h, F.lit(3)) + 1).cast("int"))
    agg = clean_trips.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.min(utc_date("start_timestamp")).alias("first_seen_date"),
        F.max(utc_date("start_timestamp")).alias("last_seen_date"),
    )
    return agg.select(
        "driver_id",
        (F.lit(2) + F.pmod(h, F.lit(20))).cast("long").alias("driver_experience_years"),
        category.alias("driver_category"),
        "first_seen_date", "last_seen_date",
        ts_literal(run_timestamp).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_event_types(clean_events: DataFrame) -> DataFrame:
    """Distinct (type, category, severity, rare flag, description) combinations of clean events."""
    return (
        clean_events.select(
            F.col("event_type").alias("event_type_key"),
            "event_type", "event_category", "event_severity",
            (F.col("event_severity") == "critical").alias("is_critical"),
            rare_flag().alias("is_rare_event"),
            F.col("event_description").alias("description"),
        ).distinct()
    )


def _tracked_equal(prev_suffix: str = "_prev") -> F.Column:
    return reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(c + prev_suffix)) for c in VEHICLE_TRACKED])


def vehicle_scd2_merge(vehicle_updates: DataFrame) -> DataFrame:
    """Type-2 versions of vehicle attributes from the change feed.

    A feed row opens a version when its tracked values differ (null-safe, exact)
    from the preceding row of the same vehicle in effective order. Because
    versions are derived from the whole feed in effective order, late rows land
    where they belong and any batching of the feed gives the same versions.
    """
    feed = vehicle_updates.select("vehicle_id", "effective_timestamp", "recorded_at",
                                  *VEHICLE_TRACKED).distinct()
    order = Window.partitionBy("vehicle_id").orderBy(
        "effective_timestamp", "recorded_at", *[F.col(c).asc_nulls_first() for c in VEHICLE_TRACKED]
    )
    with_prev = feed.select(
        "*", *[F.lag(c).over(order).alias(c + "_prev") for c in VEHICLE_TRACKED],
        F.row_number().over(order).alias("_pos"),
    )
    opens = with_prev.filter((F.col("_pos") == 1) | ~_tracked_equal())
    versions = Window.partitionBy("vehicle_id").orderBy("effective_timestamp", "_pos")
    return opens.select(
        "vehicle_id",
        F.row_number().over(versions).cast("long").alias("version"),
        *VEHICLE_TRACKED,
        F.col("effective_timestamp").alias("valid_from"),
        F.lead("effective_timestamp").over(versions).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def with_firmware(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Trips with the firmware_version of their vehicle's version in force when they started; null if there is none."""
    spans = versions.select(F.col("vehicle_id").alias("_owner"), "firmware_version", "valid_from", "valid_to")
    in_force = ((F.col("vehicle_id") == F.col("_owner")) & (F.col("start_timestamp") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("start_timestamp") < F.col("valid_to"))))
    return trips.join(spans, in_force, "left").drop("_owner", "valid_from", "valid_to")


def current_vehicle_versions(vehicle_updates: DataFrame) -> DataFrame:
    return vehicle_scd2_merge(vehicle_updates).filter(F.col("is_current"))


def merge_vehicle_feed(feed_history: DataFrame, new_updates: DataFrame) -> DataFrame:
    """Fold a new batch of the change feed into the retained feed and rebuild versions.

    Only vehicles present in the new batch can change; their versions are
    recomputed from the full feed so out-of-order rows are placed correctly.
    """
    return vehicle_scd2_merge(feed_history.unionByName(new_updates, allowMissingColumns=True))


def write_dimension_snapshot(dim: DataFrame, root: str, snapshot: dt.datetime) -> str:
    """Write a dimension as a new immutable snapshot folder and return its path."""
    path = f"{root}/snapshot={snapshot.strftime('%Y%m%dT%H%M%S')}"
    dim.write.mode("overwrite").parquet(path)
    return path


# Reference SQL (DuckDB). The placeholder hash is the first 15 hex digits of md5.
DIM_TIME_SQL_TAIL = """
SELECT date_key,
       CAST(year(date_key) AS BIGINT) AS year,
       CAST(quarter(date_key) AS BIGINT) AS quarter,
       CAST(month(date_key) AS BIGINT) AS month,
       CAST(strftime(date_key, '%U') AS BIGINT) AS week,
       CAST(dayofyear(date_key) AS BIGINT) AS day_of_year,
       CAST(day(date_key) AS BIGINT) AS day_of_month,
       CAST(dayofweek(date_key) + 1 AS BIGINT) AS day_of_week,
       dayofweek(date_key) IN (0, 6) AS is_weekend,
       false AS is_holiday,
       CAST(year(date_key) AS BIGINT) AS fiscal_year,
       CAST(quarter(date_key) AS BIGINT) AS fiscal_quarter
FROM (SELECT DISTINCT CAST(timezone('UTC', start_timestamp) AS DATE) AS date_key FROM clean_trips)
"""

DIM_VEHICLES_SQL_TAIL = """
SELECT vehicle_id,
       'Model_' || CAST(h % 10 AS VARCHAR) AS vehicle_model,
       CAST(2020 + h % 5 AS BIGINT) AS vehicle_year,
       'FW_' || CAST(h % 3 AS VARCHAR) AS firmware_version,
       'HW_' || CAST(h % 2 AS VARCHAR) AS hardware_config,
       first_seen_date, last_seen_date, total_trips,
       TIMESTAMPTZ '2025-06-02 00:00:00+00' AS valid_from,
       CAST(NULL AS TIMESTAMPTZ) AS valid_to, true AS is_current
FROM (SELECT vehicle_id,
             CAST(('0x' || substr(md5(vehicle_id), 1, 15)) AS BIGINT) AS h,
             min(CAST(timezone('UTC', start_timestamp) AS DATE)) AS first_seen_date,
             max(CAST(timezone('UTC', start_timestamp) AS DATE)) AS last_seen_date,
             CAST(count(DISTINCT trip_id) AS BIGINT) AS total_trips
      FROM clean_trips GROUP BY vehicle_id)
"""

DIM_DRIVERS_SQL_TAIL = """
SELECT driver_id,
       CAST(2 + h % 20 AS BIGINT) AS driver_experience_years,
       CASE h % 3 WHEN 0 THEN 'professional' WHEN 1 THEN 'consumer' ELSE 'test' END
         AS driver_category,
       first_seen_date, last_seen_date,
       TIMESTAMPTZ '2025-06-02 00:00:00+00' AS valid_from,
       CAST(NULL AS TIMESTAMPTZ) AS valid_to, true AS is_current
FROM (SELECT driver_id,
             CAST(('0x' || substr(md5(driver_id), 1, 15)) AS BIGINT) AS h,
             min(CAST(timezone('UTC', start_timestamp) AS DATE)) AS first_seen_date,
             max(CAST(timezone('UTC', start_timestamp) AS DATE)) AS last_seen_date
      FROM clean_trips WHERE driver_id IS NOT NULL GROUP BY driver_id)
"""

DIM_EVENT_TYPES_SQL_TAIL = """
SELECT DISTINCT event_type AS event_type_key, event_type, event_category, event_severity,
       event_severity = 'critical' AS is_critical,
       (starts_with(event_type, 'RARE') OR fault_code = 'RARE_FAULT') AS is_rare_event,
       event_description AS description
FROM clean_events
"""

VEHICLE_SCD2_MERGE_SQL = """
WITH feed AS (
  SELECT DISTINCT vehicle_id, effective_timestamp, recorded_at, vehicle_model, vehicle_year,
         firmware_version, hardware_config FROM vehicle_updates),
ordered AS (
  SELECT *, row_number() OVER w AS _pos,
         lag(vehicle_model) OVER w AS pm, lag(vehicle_year) OVER w AS py,
         lag(firmware_version) OVER w AS pf, lag(hardware_config) OVER w AS ph
  FROM feed
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY effective_timestamp, recorded_at,
               vehicle_model NULLS FIRST, vehicle_year NULLS FIRST,
               firmware_version NULLS FIRST, hardware_config NULLS FIRST)),
opens AS (
  SELECT * FROM ordered
  WHERE _pos = 1 OR vehicle_model IS DISTINCT FROM pm OR vehicle_year IS DISTINCT FROM py
     OR firmware_version IS DISTINCT FROM pf OR hardware_config IS DISTINCT FROM ph)
SELECT vehicle_id,
       CAST(row_number() OVER v AS BIGINT) AS version,
       vehicle_model, vehicle_year, firmware_version, hardware_config,
       effective_timestamp AS valid_from,
       lead(effective_timestamp) OVER v AS valid_to,
       lead(effective_timestamp) OVER v IS NULL AS is_current
FROM opens
WINDOW v AS (PARTITION BY vehicle_id ORDER BY effective_timestamp, _pos)
"""


DIM_TIME_SQL = FACT_CTES + DIM_TIME_SQL_TAIL
DIM_VEHICLES_SQL = FACT_CTES + DIM_VEHICLES_SQL_TAIL
DIM_DRIVERS_SQL = FACT_CTES + DIM_DRIVERS_SQL_TAIL
DIM_EVENT_TYPES_SQL = FACT_CTES + DIM_EVENT_TYPES_SQL_TAIL


def dim_event_types_unique(clean_events: DataFrame) -> DataFrame:
    """One row per event type, with the attributes that most of its clean events have and their number.

    Joining events to it counts each of them once. Of equally frequent attributes the first in sorted order are taken.
    """
    attributes = ["event_category", "event_severity", "is_rare_event", "description"]
    combinations = clean_events.select(
        "event_type", "event_category", "event_severity", rare_flag().alias("is_rare_event"),
        F.col("event_description").alias("description")).groupBy("event_type", *attributes).agg(F.count(F.lit(1)).alias("events"))
    best = F.min(F.struct((-F.col("events")).alias("rank"), *attributes))  # nulls sort first in a struct
    return combinations.groupBy("event_type").agg(best.alias("best"), F.sum("events").alias("event_count")).select(
        F.col("event_type").alias("event_type_key"), "event_type", "best.event_category", "best.event_severity",
        (F.col("best.event_severity") == "critical").alias("is_critical"), "best.is_rare_event", "best.description", "event_count")


DIM_EVENT_TYPES_UNIQUE_SQL = FACT_CTES + """,
combinations AS (
  SELECT event_type, event_category, event_severity, (starts_with(event_type, 'RARE') OR fault_code = 'RARE_FAULT') AS is_rare_event,
         event_description AS description, count(*) AS events
  FROM clean_events GROUP BY ALL),
ranked AS (
  SELECT *, sum(events) OVER (PARTITION BY event_type) AS event_count,
         row_number() OVER (PARTITION BY event_type ORDER BY events DESC, event_category NULLS FIRST,
                            event_severity NULLS FIRST, is_rare_event NULLS FIRST, description NULLS FIRST) AS k
  FROM combinations)
SELECT event_type AS event_type_key, event_type, event_category, event_severity, event_severity = 'critical' AS is_critical,
       is_rare_event, description, CAST(event_count AS BIGINT) AS event_count
FROM ranked WHERE k = 1
"""
