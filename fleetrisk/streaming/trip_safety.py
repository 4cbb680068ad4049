"""Streaming upsert of trip safety facts from trip, event and transition uploads.

The three upload streams are unioned into one envelope stream (one nullable
struct per record type), so a single query with a single checkpoint orders
all of them. Each micro-batch:

1. appends its raw rows to per-type bronze tables (batch-keyed, replay-safe);
2. finds the trips it touches (any trip id in the batch);
3. recomputes those trips' facts from all bronze rows seen so far, exactly as
   the batch fact job does, and writes them as a new version.

Readers take each trip's latest version, so late events revise their trip
and the final table equals the batch facts, whatever the arrival order. A
trip left with no clean rows keeps its last version; a trip whose last event
moved away is recomputed, because earlier copies of each arriving record
mark their own trips as touched.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetrisk.operators.facts import fact_trip_safety
from fleetrisk.operators.staging import clean_rows
from fleetrisk.plans.storage import read_or_none
from fleetrisk.sources.schemas import ID_COLUMNS, SOURCE_TABLES
from fleetrisk.streaming.common import latest_by_key, write_batch

KINDS = {"staging_trips": "trip", "staging_events": "event",
         "staging_mode_transitions": "transition"}

UPSERT_COLUMNS = [
    "trip_id", "vehicle_id", "driver_id", "date_key", "start_timestamp", "end_timestamp",
    "total_events", "critical_events", "safety_interventions", "mode_transitions",
    "max_latency_ms", "avg_latency_ms", "has_rare_event", "rare_event_count", "safe_ride_flag",
    "safety_score", "load_timestamp",
]


def _struct_ddl(ddl: str) -> str:
    return "struct<" + ", ".join(f"{p.split()[0]}: {p.split()[1]}" for p in ddl.split(", ")) + ">"


def start_trip_safety_upsert(spark: SparkSession, sources: dict[str, str], store_dir: str,
                             checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start an available-now stream keeping trip safety facts current."""
    bronze = {table: os.path.join(store_dir, "bronze", table) for table in KINDS}
    silver = os.path.join(store_dir, "trip_safety")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        arrived = {}
        for table, kind in KINDS.items():
            rows = batch.filter(F.col(kind).isNotNull()).select(f"{kind}.*")
            write_batch(rows, bronze[table], batch_id)
            arrived[table] = rows
        known = {table: read_or_none(spark, bronze[table]).filter(F.col("batch_id") <= batch_id)
                 .drop("batch_id") for table in KINDS}
        # Touched trips: every trip id in the batch, plus the trips that earlier copies of
        # the batch's records pointed to (a resent record may move to another trip).
        touched = None
        for table in KINDS:
            key = ID_COLUMNS[table]
            copies = known[table].join(arrived[table].select(key).distinct(), key, "left_semi")
            ids = arrived[table].select("trip_id").unionByName(copies.select("trip_id"))
            touched = ids if touched is None else touched.unionByName(ids)
        touched = touched.distinct().cache()
        seen = {}
        for table in KINDS:
            key = ID_COLUMNS[table]
            related = known[table].join(touched, "trip_id", "left_semi").select(key).distinct()
            copies = known[table].join(related, key, "left_semi")
            seen[table] = clean_rows(copies, table).join(touched, "trip_id", "left_semi")
        facts = fact_trip_safety(seen["staging_trips"], seen["staging_events"],
                                 seen["staging_mode_transitions"],
                                 dt.datetime.now(dt.timezone.utc))
        write_batch(facts.select(*UPSERT_COLUMNS), silver, batch_id)
        touched.unpersist()
        batch.unpersist()

    streams = []
    for table, path in sources.items():
        ddl = SOURCE_TABLES[table]
        rows = (spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_batch)
                .parquet(path))
        cols = []
        for other, kind in KINDS.items():
            if other == table:
                cols.append(F.struct(*[F.col(p.split()[0]) for p in ddl.split(", ")]).alias(kind))
            else:
                cols.append(F.lit(None).cast(_struct_ddl(SOURCE_TABLES[other])).alias(kind))
        streams.append(rows.select(*cols))
    envelope = streams[0].unionByName(streams[1]).unionByName(streams[2])
    return (envelope.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def current_trip_safety(spark: SparkSession, store_dir: str) -> DataFrame:
    """Latest version of every trip's safety facts."""
    df = read_or_none(spark, os.path.join(store_dir, "trip_safety"))
    return latest_by_key(df, ["trip_id"]).select(*UPSERT_COLUMNS)
