"""Driving time between critical events, and the chance to drive on without one.

A vehicle's clock runs only while it drives. Clocks are built in pieces (days of trips, stretches of the clock), each
sorted by itself; a small table of pieces carries sums and last values on, so no task sorts all trips of a busy vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.columns import utc_date
from fleetrisk.sources.tables import scratch_root

# Length of the clock's pieces: one day of driving, in microseconds.
PIECE = 86_400_000_000


def vehicle_clocks(trips: DataFrame) -> DataFrame:
    """Where each trip begins on its vehicle's clock: (trip_id, vehicle_id, start, length, clock), in microseconds.

    Trips follow one another by start time, then trip_id, and each adds its whole length, overlapping ones too.
    """
    driven = trips.filter("end_timestamp > start_timestamp").select(
        "trip_id", "vehicle_id", F.unix_micros("start_timestamp").alias("start"), utc_date("start_timestamp").alias("day"),
        (F.unix_micros("end_timestamp") - F.unix_micros("start_timestamp")).alias("length"))
    along = Window.partitionBy("vehicle_id").orderBy("day")
    days = driven.groupBy("vehicle_id", "day").agg(F.sum("length").alias("driven")).select(
        "vehicle_id", "day", (F.sum("driven").over(along) - F.col("driven")).alias("earlier"))
    within = Window.partitionBy("vehicle_id", "day").orderBy("start", "trip_id").rowsBetween(Window.unboundedPreceding, 0)
    return driven.repartition("vehicle_id", "day").withColumn("so_far", F.sum("length").over(within)).join(
        days, ["vehicle_id", "day"]).select(
        "trip_id", "vehicle_id", "start", "length", (F.col("earlier") + F.col("so_far") - F.col("length")).alias("clock"))


def driving_spans(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Spans (vehicle_id, duration_us, ended) into which critical events cut each vehicle's clock.

    An event outside its trip counts at the trip's nearer end. A vehicle's last span is the rest of its clock, which no
    event ends.
    """
    clocks = vehicle_clocks(trips).checkpoint()
    into = F.greatest(F.lit(0), F.least("length", F.unix_micros("event_timestamp") - F.col("start")))
    marks = events.filter("event_severity = 'critical'").select("trip_id", "event_id", "event_timestamp").join(
        clocks, "trip_id").select("vehicle_id", "event_id", (F.col("clock") + into).alias("at"), F.lit(1).alias("ended"))
    ends = clocks.groupBy("vehicle_id").agg(F.sum("length").alias("at")).select(
        "vehicle_id", F.lit(None).cast("string").alias("event_id"), "at", F.lit(0).alias("ended"))
    marks = marks.unionByName(ends).withColumn("piece", F.floor(F.col("at") / F.lit(PIECE))).checkpoint()
    before = marks.groupBy("vehicle_id", "piece").agg(F.max("at").alias("last")).select(
        "vehicle_id", "piece", F.lag("last").over(Window.partitionBy("vehicle_id").orderBy("piece")).alias("before"))
    within = Window.partitionBy("vehicle_id", "piece").orderBy("at", F.desc("ended"), "event_id")
    return marks.repartition("vehicle_id", "piece").withColumn("previous", F.lag("at").over(within)).join(
        before, ["vehicle_id", "piece"]).select(
        "vehicle_id", (F.col("at") - F.coalesce("previous", "before", F.lit(0))).alias("duration_us"), "ended")


def hours_to_critical_event(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate over all vehicles: the chance to drive longer than each observed time without a critical event.

    One row per distinct duration of a span that an event ended: duration_us, at_risk (spans at least as long), events
    and survival. Durations are dealt out by ranges; each range adds up its own rows and starts from the totals of the others.
    """
    scratch_root(trips.sparkSession)
    counts = driving_spans(trips, events).groupBy("duration_us").agg(
        F.count(F.lit(1)).alias("spans"), F.sum("ended").alias("events"))
    counts = counts.repartitionByRange("duration_us").withColumn("part", F.spark_partition_id()).checkpoint()
    longer = Window.orderBy(F.desc("part"))  # one row per range
    after = counts.groupBy("part").agg(F.sum("spans").alias("spans")).select(
        "part", (F.sum("spans").over(longer) - F.col("spans")).alias("after"))
    down = Window.partitionBy("part").orderBy(F.desc("duration_us")).rowsBetween(Window.unboundedPreceding, 0)
    steps = counts.join(after, "part").withColumn("at_risk", F.sum("spans").over(down) + F.col("after")).filter("events > 0")
    # the product of the steps as a sum of logarithms; a step to zero can only be the last one
    steps = steps.withColumn("log", F.when(F.col("events") < F.col("at_risk"), F.log1p(-F.col("events") / F.col("at_risk")))).checkpoint()
    shorter = steps.groupBy("part").agg(F.sum("log").alias("log")).select(
        "part", F.sum("log").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    up = Window.partitionBy("part").orderBy("duration_us").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(F.sum("log").over(up), F.lit(0.0)) + F.coalesce("earlier", F.lit(0.0))
    return steps.join(shorter, "part").withColumn("total", total).select(
        "duration_us", "at_risk", "events", F.when(F.col("log").isNull(), 0.0).otherwise(F.exp("total")).alias("survival"))
