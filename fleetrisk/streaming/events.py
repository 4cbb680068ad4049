"""Continuous ingestion of event uploads: validate, quarantine, deduplicate, append.

The kept copy of an event id is the first to arrive: the smallest ingestion
time, then the smallest file name. Within a micro-batch copies are ranked; a
copy whose id is already in the sink from an earlier batch is dropped, so a
late resend never replaces or duplicates the kept row. The sink itself is the
deduplication state, so it needs no unbounded in-memory state store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetrisk.operators.staging import all_required_present, null_columns
from fleetrisk.sources.schemas import STAGING_EVENTS
from fleetrisk.streaming.common import earlier_batches, write_batch
from fleetrisk.plans.storage import read_or_none

EVENT_COLUMNS = ["event_id", "trip_id", "vehicle_id", "event_timestamp", "event_type",
                 "event_severity", "latency_ms", "ingestion_timestamp", "source_file"]
TABLE = "staging_events"


def first_arrivals(batch: DataFrame) -> DataFrame:
    """One row per event id within a batch: smallest ingestion time, then file name."""
    w = Window.partitionBy("event_id").orderBy(
        F.col("ingestion_timestamp").asc(), F.col("source_file").asc_nulls_last())
    return batch.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def start_event_ingest(spark: SparkSession, source_dir: str, sink_dir: str,
                       quarantine_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Start an available-now stream over the landing folder of event uploads."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_ok", all_required_present(TABLE)).cache()
        rejected = batch.filter(~F.col("_ok")).select(
            "event_id", "source_file", "ingestion_timestamp",
            null_columns(TABLE).alias("null_columns"))
        write_batch(rejected, quarantine_dir, batch_id)
        kept = first_arrivals(batch.filter(F.col("_ok")).select(*EVENT_COLUMNS))
        seen = earlier_batches(spark, sink_dir, batch_id)
        if seen is not None:
            kept = kept.join(seen.select("event_id"), "event_id", "left_anti")
        write_batch(kept, sink_dir, batch_id)
        batch.unpersist()

    stream = (spark.readStream.schema(STAGING_EVENTS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    return (stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def ingested_events(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The deduplicated event table written by the stream."""
    df = read_or_none(spark, sink_dir)
    if df is None:
        return spark.createDataFrame([], ", ".join(
            p for p in STAGING_EVENTS.split(", ") if p.split()[0] in EVENT_COLUMNS))
    return df.drop("batch_id").select(*EVENT_COLUMNS)


def quarantine_path(root: str) -> str:
    return os.path.join(root, "quarantine")
