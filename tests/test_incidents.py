"""Incidents by hand, and that they stand for all alerts."""

import datetime as dt

from fleetrisk import jobs
from fleetrisk.plans.incidents import record_incidents
from tests.conftest import sf_dir

SCHEMA = "alert_type string, rule_id long, vehicle_id string, date_key date, value double, beyond double, fails boolean"


def test_incidents_by_hand(spark, tmp_path):
    day = lambda k: dt.date(2025, 3, k)
    # made-up values against a limit of 10; days 3 and 6 were not judged
    values = {1: 12.0, 2: 15.0, 4: 11.0, 5: 9.0, 7: 20.0, 8: 13.0}
    rows = [(kind, rule, vehicle, day(k), v, abs(v - 10), v > 10) for kind, rule, vehicle in (("threshold_exceeded", 1, "v"), ("rare_event_spike", None, None))
            for k, v in values.items()]
    run = lambda rows: {tuple(r) for r in record_incidents(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()}
    notified = lambda: spark.read.parquet(f"{tmp_path}/incident_notifications").count()
    want = {(kind, rule, vehicle, *rest) for kind, rule, vehicle in (("threshold_exceeded", 1, "v"), ("rare_event_spike", None, None))
            for rest in ((day(1), day(4), 3, 15.0, True, day(5)), (day(7), day(8), 2, 20.0, False, None))}
    assert run(rows) == want and notified() == 4
    assert run(rows) == want and notified() == 4
    later = run(rows + [("rare_event_spike", None, None, day(9), 1.0, 9.0, False), ("threshold_exceeded", 1, "v", day(9), 11.0, 1.0, True)])
    assert ("rare_event_spike", None, None, day(7), day(8), 2, 20.0, True, day(9)) in later
    assert ("threshold_exceeded", 1, "v", day(7), day(9), 3, 20.0, False, None) in later and notified() == 4


def test_incidents_hold_all_alerts(spark):
    data = sf_dir("sf0.001")
    found = jobs.alert_incidents(spark, data).collect()
    alerts = jobs.threshold_alerts(spark, data).count() + jobs.rare_event_spike_alerts(spark, data).count()
    assert sum(r.alert_days for r in found) == alerts > 0
    assert all(r.is_resolved == (r.resolved_date is not None) for r in found)
