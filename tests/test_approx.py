"""Approximate jobs stay within their stated error bounds against exact answers."""

import pytest

from pyspark.sql import functions as F

from fleetrisk.operators import metrics
from fleetrisk.sources.tables import Telemetry
from tests.conftest import sf_dir


def _ok(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    t = Telemetry(spark, sf_dir(folder))
    df = t.clean_trips.selectExpr(
        "date_from_unix_date(cast(floor(unix_micros(start_timestamp) / 86400000000) as int)) as d",
        "vehicle_id", "driver_id", "trip_id")
    exact_rows = df.groupBy("d").agg(
        F.count_distinct("vehicle_id").alias("v"), F.count_distinct("driver_id").alias("dr"),
        F.count_distinct("trip_id").alias("tr")).collect()
    approx = {r.date_key: r for r in metrics.approx_daily_active_counts(t.clean_trips).collect()}
    for r in exact_rows:
        a = approx[r.d]
        assert _ok(a.approx_vehicles, r.v) and _ok(a.approx_drivers, r.dr) and _ok(a.approx_trips, r.tr)


def test_latency_quantiles_within_one_percent_rank(spark):
    t = Telemetry(spark, sf_dir("sf0.01"))
    approx = {r.vehicle_id: r for r in metrics.latency_quantiles_approx(t.fact_events).collect()}
    values = {}
    for r in t.fact_events.select("vehicle_id", "latency_ms").filter("latency_ms is not null").collect():
        values.setdefault(r.vehicle_id, []).append(r.latency_ms)
    for vid, vs in values.items():
        vs.sort()
        n = len(vs)
        a = approx[vid]
        assert a.events == n
        for q, got in ((0.5, a.p50_ms), (0.95, a.p95_ms), (0.99, a.p99_ms)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (vid, q)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (vid, q)
