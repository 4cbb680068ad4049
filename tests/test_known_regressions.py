"""Episodes that end, known regressions with their vehicles, the replay of daily runs, and fits per firmware."""

import datetime as dt
import math
import random

import pytest

from fleetrisk import jobs
from fleetrisk.operators import changepoint, driving_modes, known_regressions
from fleetrisk.plans.integrity import warehouse_integrity_checks
from fleetrisk.sources.tables import Telemetry
from tests.conftest import sf_dir

FIRST, LAST = dt.date(2025, 3, 3), dt.date(2025, 6, 1)
at = lambda day, hour=0: dt.datetime(2025, 3, 3) + dt.timedelta(days=day, hours=hour)


def trip_facts(spark, rates):
    """20 trips a day; `rates`: critical events of each day. The vehicle's other columns don't matter."""
    rows = [("v", FIRST + dt.timedelta(days=day), at(day, 1), events if k == 0 else 0)
            for day, events in enumerate(rates) for k in range(20)]
    return spark.createDataFrame(rows, "vehicle_id string, date_key date, start_timestamp timestamp, critical_events long")


def test_vehicles_that_regressions_affect(spark):
    versions = spark.createDataFrame(
        [("a", "1", at(-50), at(10)), ("a", "2", at(10), None), ("b", "2", at(-50), None), ("c", "2", at(5), at(5)), ("d", None, at(-9), None)],
        "vehicle_id string, firmware_version string, valid_from timestamp, valid_to timestamp")
    known = spark.createDataFrame(
        [(1, "a", None, at(3), at(4)), (2, None, "2", at(3), at(9)), (3, None, "2", at(3), None), (4, "a", "1", at(10), None),
         (5, "a", "1", at(9), at(20)), (6, None, None, at(3), None), (7, "a", None, at(-1), None), (8, "z", None, at(3), None)],
        "report_id long, vehicle_id string, firmware_version string, start_timestamp timestamp, end_timestamp timestamp")
    got = {(r.report_id, r.vehicle_id) for r in known_regressions.affected_vehicles(known, versions, FIRST, LAST).collect()}
    assert got == {(1, "a"), (2, "b"), (3, "a"), (3, "b"), (5, "a"), (8, "z")}


def test_sensitivity_by_hand(spark):
    detected = spark.createDataFrame(
        [("a", at(5).date(), True, 1.8, 0.9), ("b", at(30).date(), True, 4.0, 2.0), ("AGGREGATE", at(5).date(), True, 9.0, 8.0)],
        "series_id string, changepoint_date date, changepoint_detected boolean, hazard_ratio double, hazard_ratio_lower_ci double")
    affected = spark.createDataFrame([(1, "a", at(5, 7), at(6)), (2, "a", at(8), None), (3, "c", at(1), None)],
                                     "report_id long, vehicle_id string, start_timestamp timestamp, end_timestamp timestamp")
    windows = spark.createDataFrame([(at(50), None)], "start_timestamp timestamp, end_timestamp timestamp")
    got = {(r.vehicle_id, r.min_ratio, r.interval_rule): tuple(r)[3:] for r in known_regressions.vehicle_changepoint_sensitivity(
        detected, affected, windows).collect()}
    assert len(got) == 4 * 8
    assert got["a", 1.5, False] == (2, 1, 0.5, 0) and got["a", 1.5, True] == got["a", 2.0, False] == (2, 0, 0.0, 0)
    assert got["b", 3.0, True] == (0, 0, None, 1) and got["c", 1.2, False] == (1, 0, 0.0, 0)
    assert got["ALL_VEHICLES", 1.5, False] == (3, 1, 1 / 3, 1)


def test_replay_equals_daily_runs(spark):
    make = random.Random(3)
    facts = trip_facts(spark, [make.randint(0, 3) + 8 * (40 <= day < 60) for day in range(91)])
    all_days = changepoint.changepoint_series(changepoint.daily_hazard_series(facts, LAST))
    replayed = {(r.series_id, r.run_date): r for r in changepoint.changepoint_replay(all_days, FIRST, LAST, lookback_days=30).collect()}
    for day in (3, 11, 44, 52, 90):
        run_date = FIRST + dt.timedelta(days=day)
        series = changepoint.changepoint_series(changepoint.daily_hazard_series(facts, run_date, 30))
        alone = {r.series_id: r for r in changepoint.changepoint_detect_with_checks(series).collect()}
        for name in ("v", "AGGREGATE"):
            row = replayed[name, run_date]
            assert (name in alone) == (row.changepoint_date is not None)
            if name in alone:
                assert row.changepoint_date == alone[name].changepoint_date
                assert row.changepoint_detected == alone[name].changepoint_detected
                assert row.hazard_ratio == pytest.approx(alone[name].hazard_ratio)


def test_delays_of_known_periods(spark):
    got = jobs.detection_delay_replay(spark, sf_dir("sf0.01")).collect()
    assert len(got) == len({(r.source, r.period_id, r.series_id) for r in got})
    found = [r for r in got if r.detection_timestamp]
    assert found and all(r.mttd_hours >= 0 and r.detection_timestamp > r.start_timestamp for r in found)


def test_driving_modes_by_hand(spark):
    trips = spark.createDataFrame([("t", "v", at(0), at(0, 4), " Manual"), ("u", "v", at(0), at(0), "manual"), ("w", "v", at(0), at(0, 1), None)],
                                  "trip_id string, vehicle_id string, start_timestamp timestamp, end_timestamp timestamp, operating_mode string")
    changes = spark.createDataFrame([("t", "2", at(0, 1), "autonomous", "MANUAL "), ("t", "1", at(0, 1), "standby", "autonomous"), ("t", "3", at(0, 4), "x", "y")],
                                    "trip_id string, transition_id string, transition_timestamp timestamp, from_mode string, to_mode string")
    events = spark.createDataFrame([("t", at(0, h), "fault", "critical") for h in (-1, 0, 1, 4, 5)], "trip_id string, event_timestamp timestamp, event_type string, event_severity string")
    got = {(r.vehicle_id, r.mode): (r.hours, r.critical_events) for r in driving_modes.mode_hazard_rates(trips, changes, events).collect()}
    assert got == {(v, m): x for v in ("v", "AGGREGATE") for m, x in (("standby", (1.0, 1)), ("manual", (3.0, 2)), (None, (1.0, 0)))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_driving_time_between_critical_events(spark, folder):
    t = Telemetry(spark, sf_dir(folder))
    micros = lambda value: round((value - dt.datetime(2025, 1, 1)).total_seconds() * 1_000_000)
    clocks, place, spans = {}, {}, []
    trips = [r for r in t.clean_trips.collect() if r.end_timestamp and r.end_timestamp > r.start_timestamp]
    for r in sorted(trips, key=lambda r: (r.start_timestamp, r.trip_id)):
        length = micros(r.end_timestamp) - micros(r.start_timestamp)
        place[r.trip_id] = r.vehicle_id, clocks.get(r.vehicle_id, 0), micros(r.start_timestamp), length
        clocks[r.vehicle_id] = clocks.get(r.vehicle_id, 0) + length
    marks = {vehicle: [] for vehicle in clocks}
    for r in t.clean_events.filter("event_severity = 'critical'").collect():
        if r.trip_id in place:
            vehicle, clock, start, length = place[r.trip_id]
            marks[vehicle].append(clock + min(max(micros(r.event_timestamp) - start, 0), length))
    for vehicle, found in marks.items():
        before = 0
        for mark in sorted(found):
            spans.append((mark - before, 1))
            before = mark
        spans.append((clocks[vehicle] - before, 0))
    want, survival = [], 1.0
    for length in sorted({s for s, ended in spans if ended}):
        at_risk, events = sum(s >= length for s, _ in spans), spans.count((length, 1))
        survival *= 1 - events / at_risk
        want.append((length, at_risk, events, pytest.approx(survival, rel=1e-9)))
    assert [tuple(r) for r in jobs.hours_to_critical_event(spark, sf_dir(folder)).orderBy("duration_us").collect()] == want


def test_integrity_checks_find_planted_faults(spark):
    one = lambda column, *values: spark.createDataFrame([(v,) for v in values], f"{column} string")
    trips = spark.createDataFrame([("t1", "v1", "d1", "2025"), ("t1", "v9", None, "2025"), ("t2", "v1", "d2", "2026")],
                                  "trip_id string, vehicle_id string, driver_id string, date_key string")
    events = spark.createDataFrame([("e1", "t1", "v1", None, "2025", "x"), ("e2", "t9", "v1", None, "2025", "X")],
                                   "event_id string, trip_id string, vehicle_id string, driver_id string, date_key string, event_type_key string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in warehouse_integrity_checks({
        "dim_time": one("date_key", "2025"), "dim_vehicles": one("vehicle_id", "v1", "v2"), "dim_drivers": one("driver_id", "d1", "d2", None),
        "dim_event_types": one("event_type_key", "x", "x", "y"), "fact_trip_safety": trips, "fact_events": events}).collect()}
    assert len(got) == 14
    wrong = {key: values for key, values in got.items() if not values[3]}
    assert wrong == {("unique", "dim_event_types", "event_type_key"): (3, 0, 2, False), ("unique", "fact_trip_safety", "trip_id"): (3, 0, 2, False),
                     ("reference", "fact_trip_safety", "vehicle_id"): (3, 0, 1, False), ("reference", "fact_trip_safety", "date_key"): (3, 0, 1, False),
                     ("reference", "fact_events", "trip_id"): (2, 0, 1, False), ("reference", "fact_events", "event_type_key"): (2, 0, 1, False)}
    assert got["reference", "fact_events", "driver_id"] == (2, 2, 0, True)
