"""Hand-computed cases: facts, calendar parts, score floor, boundaries and type-2 versions.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest

from fleetrisk.operators import dimensions, facts, metrics, regressions
from fleetrisk.sources.schemas import STAGING_EVENTS, STAGING_MODE_TRANSITIONS, STAGING_TRIPS

RUN = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
ING = dt.datetime(2024, 1, 8)


def _trip(tid, vid, did, start):
    return (tid, vid, did, start, None, None, None, None, None, None, None, "autonomous", None,
            None, ING, "f", None)


def _event(eid, tid, ts, etype, sev, code, lat):
    return (eid, tid, "v", ts, etype, sev, None, None, None, None, code, lat, None, None, None,
            ING, "f")


@pytest.fixture
def tables(spark):
    trips = spark.createDataFrame([
        _trip("t1", "v1", "d1", dt.datetime(2024, 1, 6, 23, 50)),
        _trip("t2", "v1", None, dt.datetime(2024, 1, 7, 8, 0)),
        _trip("t3", "v2", "d2", dt.datetime(2024, 1, 7, 9, 0)),
    ], STAGING_TRIPS)
    e = dt.datetime
    rows = [
        _event("e1", "t1", e(2024, 1, 6, 23, 55, 0, 900000), "fault", "warning", "FAULT_001", 40.0),
        _event("e2", "t1", e(2024, 1, 6, 23, 55, 2, 100000), "safety_intervention", "critical",
               None, 80.0),
        _event("e3", "t1", e(2024, 1, 7, 0, 5), "RARE_CRITICAL_FAULT", "critical", "RARE_FAULT",
               300.0),
        _event("e9", "unknown", e(2024, 1, 7, 10, 0), "fault", "info", "FAULT_003", 10.0),
    ] + [_event(f"e{i}", "t3", e(2024, 1, 7, 9, 10), "fault", "critical", "FAULT_002", None)
         for i in range(4, 9)]
    events = spark.createDataFrame(rows, STAGING_EVENTS)
    transitions = spark.createDataFrame([], STAGING_MODE_TRANSITIONS)
    return trips, events, transitions


def test_fact_trip_safety_hand_case(spark, tables):
    trips, events, transitions = tables
    got = {r.trip_id: r for r in facts.fact_trip_safety(trips, events, transitions, RUN).collect()}
    t1, t2, t3 = got["t1"], got["t2"], got["t3"]
    assert (t1.total_events, t1.critical_events, t1.safety_interventions) == (3, 2, 1)
    assert (t1.max_latency_ms, t1.avg_latency_ms, t1.rare_event_count) == (300.0, 140.0, 1)
    assert (t1.safe_ride_flag, t1.safety_score, t1.date_key) == (False, 54.0, dt.date(2024, 1, 6))
    assert (t2.total_events, t2.max_latency_ms, t2.has_rare_event, t2.safety_score) == \
        (0, None, False, 100.0)
    assert (t3.total_events, t3.critical_events, t3.avg_latency_ms, t3.safety_score) == \
        (5, 5, None, 0.0)


def test_fact_events_hand_case(spark, tables):
    trips, events, _ = tables
    got = {r.event_id: r for r in facts.fact_events(trips, events, RUN).collect()}
    assert "e9" not in got
    e1, e2, e3 = got["e1"], got["e2"], got["e3"]
    assert (e1.time_since_trip_start_seconds, e1.time_since_last_event_seconds,
            e1.events_in_trip_before, e1.is_rare_event) == (300.0, 300.0, 0, False)
    assert (e2.time_since_trip_start_seconds, e2.time_since_last_event_seconds,
            e2.events_in_trip_before, e2.is_rare_event) == (302.0, 1.0, 1, None)
    assert (e3.time_since_trip_start_seconds, e3.time_since_last_event_seconds,
            e3.events_in_trip_before, e3.is_rare_event) == (900.0, 597.0, 2, True)
    assert e3.date_key == dt.date(2024, 1, 7)
    t3 = sorted((got[f"e{i}"] for i in range(4, 9)), key=lambda r: r.events_in_trip_before)
    assert [r.events_in_trip_before for r in t3] == [0, 1, 2, 3, 4]
    assert [r.time_since_last_event_seconds for r in t3] == [600.0, 0.0, 0.0, 0.0, 0.0]


def test_negative_gap_truncates_toward_zero(spark):
    trips = spark.createDataFrame([_trip("t", "v", None, dt.datetime(2024, 1, 1, 12, 0, 0))],
                                  STAGING_TRIPS)
    events = spark.createDataFrame([_event("a", "t", dt.datetime(2024, 1, 1, 11, 59, 58, 500000),
                                           "fault", "info", "FAULT_001", 1.0)], STAGING_EVENTS)
    r = facts.fact_events(trips, events, RUN).first()
    assert r.time_since_trip_start_seconds == -1.0


def test_calendar_parts(spark, tables):
    trips, _, _ = tables
    got = {r.date_key: r for r in dimensions.dim_time(trips).collect()}
    sat, sun = got[dt.date(2024, 1, 6)], got[dt.date(2024, 1, 7)]
    assert (sat.week, sat.day_of_week, sat.is_weekend) == (0, 7, True)
    assert (sun.week, sun.day_of_week, sun.is_weekend) == (1, 1, True)


def test_mttd_category_and_alert_boundaries(spark):
    df = spark.createDataFrame([(23.0,), (24.0,), (72.0,), (168.0,), (None,)], "mttd_hours double")
    got = [r[0] for r in df.select(regressions.mttd_category()).collect()]
    assert got == ["excellent", "good", "acceptable", "poor", "poor"]


def test_scd2_any_batching_gives_same_versions(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("v", t0, "M", 2020, "1.0", "A", t0),
            ("v", t0 + dt.timedelta(days=1), "M", 2020, "1.0", "A", t0),
            ("v", t0 + dt.timedelta(days=2), "M", 2020, "1.1", "A", t0 + dt.timedelta(days=30)),
            ("v", t0 + dt.timedelta(days=3), "M", 2020, "1.0", "A", t0 + dt.timedelta(days=3)),
            ("v", t0 + dt.timedelta(days=3), "M", 2020, "1.0", "A", t0 + dt.timedelta(days=3)),
            ("w", t0, None, None, None, None, t0)]
    schema = ("vehicle_id string, effective_timestamp timestamp, vehicle_model string, "
              "vehicle_year long, firmware_version string, hardware_config string, "
              "recorded_at timestamp")
    full = dimensions.vehicle_scd2_merge(spark.createDataFrame(rows, schema))
    merged = dimensions.merge_vehicle_feed(spark.createDataFrame(rows[:2] + rows[3:], schema),
                                           spark.createDataFrame(rows[2:3], schema))
    a = sorted(tuple(r) for r in full.collect())
    b = sorted(tuple(r) for r in merged.collect())
    assert a == b
    v = [r for r in a if r[0] == "v"]
    assert [r[1] for r in v] == [1, 2, 3] and [r[4] for r in v] == ["1.0", "1.1", "1.0"]
    assert v[-1][-1] is True and v[0][-2] == t0 + dt.timedelta(days=2)


def test_regression_windows_tag_trips_with_the_earliest(spark):
    trips = spark.createDataFrame([
        _trip("a", "v", None, dt.datetime(2024, 1, 2, 5)),
        _trip("b", "v", None, dt.datetime(2024, 1, 5, 5)),
        _trip("c", "v", None, dt.datetime(2024, 1, 9, 5)),
    ], STAGING_TRIPS)
    windows = spark.createDataFrame([
        (2, "x", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 6), 2.0),
        (1, "y", dt.datetime(2024, 1, 1), None, 1.5),
        (3, "z", dt.datetime(2024, 1, 8), None, 3.0),
        (4, "ended before all trips", dt.datetime(2023, 1, 8), dt.datetime(2023, 2, 8), 4.0),
        (5, "no start", None, None, 5.0),
    ], "window_id long, label string, start_timestamp timestamp, end_timestamp timestamp, "
       "hazard_multiplier double")
    tagged = sorted(tuple(r) for r in metrics.tag_regression_periods(trips, windows).collect())
    assert tagged == [("a", 1, True, 1.5), ("b", 1, True, 1.5), ("c", 1, True, 1.5)]
    ended = windows.filter("window_id in (2, 4, 5)")
    tagged = sorted(tuple(r) for r in metrics.tag_regression_periods(trips, ended).collect())
    assert tagged == [("a", 2, True, 2.0), ("b", 2, True, 2.0), ("c", None, False, 1.0)]


def test_regression_alerts_are_numbered_by_vehicle_id(spark, monkeypatch):
    ids = [f"v{i:03d}" for i in range(40)]
    outputs = spark.createDataFrame([(v, 1.6 + i / 20, "run") for i, v in enumerate(ids)],
                                    "vehicle_id string, hazard_ratio double, model_run_id string")
    verdicts = spark.createDataFrame([(v, "regression" if i % 4 else "stable") for i, v in enumerate(ids)],
                                     "series_id string, verdict string")
    monkeypatch.setattr(regressions, "regression_verdict", lambda detected: detected)
    alerts = regressions.regression_alerts(outputs, verdicts, RUN).collect()
    assert {a.vehicle_id: a.alert_id for a in alerts} == {
        v: f"ALERT_20240201_{k}" for k, v in enumerate(v for i, v in enumerate(ids) if i % 4)}
    assert all((a.severity == "critical") == (a.alert_value > 2) for a in alerts)


def test_event_order_in_a_long_trip(spark):
    import random
    make, base = random.Random(11), dt.datetime(2024, 3, 1, 8, 0)
    trips = spark.createDataFrame([_trip("big", "v", None, base), _trip("small", "v", None, base)], STAGING_TRIPS)
    times = {f"b{i:04d}": base + dt.timedelta(seconds=make.choice([make.randint(-4000, 40_000), 7200, 7199])) for i in range(400)}
    rows = [_event(name, "big", at, "fault", "info", "FAULT_001", 1.0) for name, at in times.items()]
    rows += [_event(f"s{i}", "small", base + dt.timedelta(seconds=i), "fault", "info", None, 2.0) for i in range(5)]
    got = {r.event_id: (r.events_in_trip_before, r.time_since_last_event_seconds)
           for r in facts.fact_events(trips, spark.createDataFrame(rows, STAGING_EVENTS), RUN).collect()}
    order = sorted(times, key=lambda name: (times[name], name))
    before = [base] + [times[name] for name in order]
    assert [got[name] for name in order] == [(k, (times[name] - before[k]).total_seconds()) for k, name in enumerate(order)]
    assert [got[f"s{i}"] for i in range(5)] == [(i, float(i > 0)) for i in range(5)]
