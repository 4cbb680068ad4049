"""Streaming count of rare events per vehicle and UTC hour, late arrivals included.

Events are validated, kept when rare, deduplicated by id while their event
time is within the watermark (30 days of lateness, longer than any upload
delay), and counted in hour windows. An event id counts once if any valid copy
of it is rare, in the hour of the first rare copy to arrive; counts only grow,
so the alert sink never has to retract a window. The aggregation runs in update mode; every micro-batch writes
the windows it changed, and readers keep each window's latest count.

The watermark follows event times, but never beyond the time when an event was ingested. So an event that a
wrong clock dates far ahead doesn't make the stream drop what arrives after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetrisk.functions.columns import MICROS_PER_HOUR, rare_flag
from fleetrisk.operators.staging import all_required_present
from fleetrisk.plans.storage import read_or_none
from fleetrisk.sources.schemas import STAGING_EVENTS
from fleetrisk.streaming.common import latest_by_key, write_batch

LATENESS = "30 days"
ALERT_COLUMNS = ["vehicle_id", "window_start", "rare_events", "first_rare_event_timestamp"]


def rare_event_counts(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming (or batch) hourly rare-event counts per vehicle over distinct event ids.

    An hour has one row, or several if events were dated after their ingestion: one per hour in which these were seen.
    """
    rare = (events.filter(all_required_present("staging_events") & rare_flag())
            .withColumn("seen", F.least("event_timestamp", "ingestion_timestamp"))
            .withWatermark("seen", lateness)
            .dropDuplicatesWithinWatermark(["event_id"]))
    hour = F.timestamp_micros(F.floor(F.unix_micros("event_timestamp") / F.lit(MICROS_PER_HOUR)).cast("long") * MICROS_PER_HOUR)
    return rare.groupBy("vehicle_id", F.window("seen", "1 hour"), hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rare_events"),
        F.min("event_timestamp").alias("first_rare_event_timestamp"),
    ).select("vehicle_id", "window_start", F.col("window.start").alias("seen_from"), "rare_events",
             "first_rare_event_timestamp")


def start_rare_event_alerts(spark: SparkSession, source_dir: str, sink_dir: str,
                            checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start an available-now stream writing updated hourly counts to the alert sink."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_dir, batch_id)

    events = (spark.readStream.schema(STAGING_EVENTS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    return (rare_event_counts(events).writeStream.outputMode("update")
            .foreachBatch(process).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def current_rare_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Latest count of every (vehicle, hour) window with a rare event."""
    df = read_or_none(spark, sink_dir)
    if df is None:
        return spark.createDataFrame([], "vehicle_id string, window_start timestamp, "
                                     "rare_events long, first_rare_event_timestamp timestamp")
    return latest_by_key(df, ["vehicle_id", "window_start", "seen_from"]).groupBy("vehicle_id", "window_start").agg(
        F.sum("rare_events").alias("rare_events"), F.min("first_rare_event_timestamp").alias("first_rare_event_timestamp")
    ).select(*ALERT_COLUMNS)
