"""Results are the same whatever the session time zone (all dates are UTC dates)."""

from pyspark.sql import functions as F

from fleetrisk import jobs
from tests.conftest import sf_dir

JOBS = [jobs.dim_time, jobs.daily_safety_summary, jobs.fact_events, jobs.extract_fleet_overview,
        jobs.partition_has_rows, jobs.rare_event_spike_alerts]


def _rows(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_session_time_zone_does_not_matter(spark):
    data = sf_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [_rows(job(spark, data)) for job in JOBS]
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far_east = [_rows(job(spark, data)) for job in JOBS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far_east
