"""Physical plan properties that matter at scale."""

import datetime as dt
import os
import tempfile

from fleetrisk import jobs
from fleetrisk.sources.schemas import SOURCE_TABLES
from fleetrisk.sources.tables import Telemetry
from tests.conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_copies_map_side(spark):
    t = Telemetry(spark, sf_dir("sf0.001"))
    plan = plan_of(t.clean_events)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fact_scans_skip_payload_columns(spark):
    t = Telemetry(spark, sf_dir("sf0.001"))
    plan = plan_of(t.fact_trip_safety) + plan_of(t.fact_events)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for payload in ("raw_data", "sensor_data", "metadata", "event_description", "context_data"):
        assert all(payload not in line for line in scans), payload


def test_no_single_partition_exchange_over_rows(spark):
    """Row-level facts never funnel through one task (no global sort or window)."""
    t = Telemetry(spark, sf_dir("sf0.001"))
    for df in (t.fact_trip_safety, t.fact_events, t.clean_trips, t.clean_events):
        assert "SinglePartition" not in plan_of(df)


def test_sampling_jobs_build_the_facts_once(spark, tmp_path):
    """A split reads its features twice, so they are stored first instead of being built from staging each time."""
    # Made-up trips for the test.
    spark.range(40).selectExpr(
        "concat('TRIP_', id) AS trip_id", "'V1' AS vehicle_id", "timestamp '2025-05-20 08:00:00' AS start_timestamp",
        "timestamp '2025-05-21 08:00:00' AS ingestion_timestamp").write.parquet(f"{tmp_path}/staging_trips.parquet")
    for table in ("staging_events", "staging_mode_transitions"):
        spark.createDataFrame([], SOURCE_TABLES[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    split = jobs.stratified_split(spark, str(tmp_path))
    assert split.filter("split = 'test'").count() == 8
    assert "staging_trips" not in plan_of(split)
