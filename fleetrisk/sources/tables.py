"""Readers for the raw telemetry tables and the scratch/warehouse location.

`read_table` always applies the fixed schema. `Telemetry` bundles the raw
tables of one data folder with their validated, deduplicated ("clean") forms
and the trip and event facts built from them, so that a job composes the
operators it needs without repeating the plan.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetrisk.sources import schemas

# Default analysis day and run time of the daily models (UTC).
DEFAULT_AS_OF = dt.date(2025, 6, 1)
DEFAULT_RUN_TIMESTAMP = dt.datetime(2025, 6, 2, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_CUTOFF = dt.datetime(2025, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its fixed schema.

    A table is `<name>.parquet` (a file or a folder) or a folder `<name>`; the
    first that exists is used, on any file system Spark can read.
    """
    ddl = schemas.SOURCE_TABLES.get(name) or schemas.RESULT_TABLES.get(name)
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    base = os.path.join(data_dir, name)
    try:
        df = reader.parquet(base + ".parquet")
        df.inputFiles()
        return df
    except AnalysisException:
        return reader.parquet(base)


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables.

    Uses the cluster's checkpoint folder (`spark.checkpoint.dir`). Only when the
    session names none (a local session) a folder is created and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="fleetrisk-")
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared scratch root for one job run."""
    return os.path.join(scratch_root(spark), "fleetrisk-runs", f"{label}-{uuid.uuid4().hex[:12]}")


class Telemetry:
    """Raw tables of one data folder and the clean rows and facts derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 run_timestamp: dt.datetime = DEFAULT_RUN_TIMESTAMP):
        scratch_root(spark)  # jobs built on these tables may checkpoint
        self.spark = spark
        self.data_dir = data_dir
        self.run_timestamp = run_timestamp

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def trips(self) -> DataFrame:
        return self.table("staging_trips")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("staging_events")

    @cached_property
    def transitions(self) -> DataFrame:
        return self.table("staging_mode_transitions")

    def staging(self) -> dict[str, DataFrame]:
        return {
            "staging_trips": self.trips,
            "staging_events": self.events,
            "staging_mode_transitions": self.transitions,
        }

    @cached_property
    def clean_trips(self) -> DataFrame:
        from fleetrisk.operators.staging import clean_rows
        return clean_rows(self.trips, "staging_trips")

    @cached_property
    def clean_events(self) -> DataFrame:
        from fleetrisk.operators.staging import clean_rows
        return clean_rows(self.events, "staging_events")

    @cached_property
    def clean_transitions(self) -> DataFrame:
        from fleetrisk.operators.staging import clean_rows
        return clean_rows(self.transitions, "staging_mode_transitions")

    @cached_property
    def fact_trip_safety(self) -> DataFrame:
        from fleetrisk.operators.facts import fact_trip_safety
        return fact_trip_safety(self.clean_trips, self.clean_events, self.clean_transitions,
                                self.run_timestamp)

    @cached_property
    def fact_events(self) -> DataFrame:
        from fleetrisk.operators.facts import fact_events
        return fact_events(self.clean_trips, self.clean_events, self.run_timestamp)
