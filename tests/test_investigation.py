"""Conditions behind regressions by hand, and risk factors against a dense fit of every trip."""

import datetime as dt

import numpy as np

from fleetrisk.operators.investigation import critical_event_risk_factors, regression_investigation

TRIPS = ("trip_id string, vehicle_id string, start_timestamp timestamp, end_timestamp timestamp, operating_mode string, "
         "weather_condition string, road_type string")
EVENTS = "trip_id string, event_severity string, event_type string, event_category string, fault_code string"
VERSIONS = "vehicle_id string, firmware_version string, valid_from timestamp, valid_to timestamp"


def _at(day, hour=0):
    return dt.datetime(2025, 5, day, hour, tzinfo=dt.timezone.utc)


def test_contributions_by_hand(spark):
    trips = spark.createDataFrame([(f"t{k}", v, _at(day), _at(day, 1), "m", weather, None) for k, (v, day, weather) in enumerate(
        [("v", 1, "dry"), ("v", 2, "wet"), ("v", 10, "wet"), ("w", 11, "wet"), ("v", 30, "dry")])], TRIPS)
    events = spark.createDataFrame([("t0", "critical", "a", "c", None), ("t2", "critical", "a", "c", "F"), ("t2", "critical", "b", "c", None),
                                    ("t2", "info", "a", "c", None), ("t3", "critical", "a", "c", None), ("t4", "critical", "a", "c", None)], EVENTS)
    versions = spark.createDataFrame([("v", "1", _at(1), _at(10)), ("v", "2", _at(10), None)], VERSIONS)
    episodes = spark.createDataFrame([(f"R_{v}", v, _at(10), _at(20)) for v in ("v", "AGGREGATE")],
                                     "regression_id string, vehicle_id string, regression_start_timestamp timestamp, detection_timestamp timestamp")
    run = lambda e: regression_investigation(e, trips, events, versions, dt.date(2025, 5, 20)).collect()
    got = {(r.vehicle_id, r.attribute, r.value): (r.trips_before, r.trips_after, r.events_before, r.events_after, r.contribution) for r in run(episodes)}
    assert got["v", "weather_condition", "dry"] == (2, 1, 1, 0, -0.5)
    assert got["v", "weather_condition", "wet"] == (2, 1, 0, 2, 2.0)
    assert got["v", "firmware_version", "1"] == (2, 1, 1, 0, -0.5) and got["v", "firmware_version", "2"] == (2, 1, 0, 2, 2.0)
    assert got["v", "fault_code", None] == (2, 1, 1, 1, 0.5) and got["v", "fault_code", "F"] == (2, 1, 0, 1, 1.0)
    assert got["AGGREGATE", "firmware_version", None] == (2, 2, 0, 1, 0.5)
    assert got["AGGREGATE", "road_type", None] == (2, 2, 1, 3, 1.0)
    assert run(episodes.limit(0)) == []


def test_risk_factors_match_a_dense_fit(spark):
    make, rows, happened = np.random.default_rng(4), [], []
    for k in range(400):
        mode, weather = make.choice(["auto", " Auto", "manual"]), make.choice(["dry", "wet", "ice"], p=[0.5, 0.4, 0.1])
        hours = int(make.integers(1, 9))
        rows.append((f"t{k}", "v", _at(1 + k % 20), _at(1 + k % 20, hours), mode, None if k % 9 == 0 else weather, "road"))
        happened += [(f"t{k}", "critical", "a", "c", None)] * int(make.poisson(0.1 * hours * (3 if weather == "wet" else 1)))
    trips, events = spark.createDataFrame(rows, TRIPS), spark.createDataFrame(happened, EVENTS)
    versions = spark.createDataFrame([("v", "1", _at(1), _at(10)), ("v", "2", _at(10), None)], VERSIONS)
    got = {(r.factor, r.level): r for r in critical_event_risk_factors(trips, events, versions).collect()}

    levels = [[("operating_mode", r[4].strip().lower()), ("weather_condition", r[5]), ("road_type", "road"),
               ("firmware_version", "1" if r[2] < _at(10) else "2")] for r in rows]
    names = sorted({n for row in levels for n in row}, key=str)
    design = np.array([[1.0] + [n in row for n in names] for row in levels], float)
    hours = np.array([(r[3] - r[2]).seconds / 3600 for r in rows])
    count = np.array([sum(e[0] == r[0] for e in happened) for r in rows])
    prior, effects = np.diag([0.0] + [1.0] * len(names)), np.zeros(len(names) + 1)
    effects[0] = np.log(count.sum() / hours.sum())
    for _ in range(50):
        expected = hours * np.exp(design @ effects)
        bend = design.T @ (design * expected[:, None]) + prior
        effects = effects + np.linalg.solve(bend, design.T @ (count - expected) - prior @ effects)
    covariance = np.linalg.inv(bend)
    assert set(got) == set(names)
    for k, name in enumerate(names, 1):
        own = [n for n in names if n[0] == name[0]]
        usual = max(own, key=lambda n: sum(n in row for row in levels))
        diff = np.zeros(len(effects))
        diff[k] += 1
        diff[names.index(usual) + 1] -= 1
        error = np.sqrt(diff @ covariance @ diff)
        want = np.exp(diff @ effects + np.array([0, -1.96, 1.96]) * error)
        assert np.allclose([got[name].rate_ratio, got[name].lower_ci, got[name].upper_ci], want, rtol=1e-6)
        assert got[name].trips == sum(name in row for row in levels)
    quiet = critical_event_risk_factors(trips, events.limit(0), versions).collect()
    assert len(quiet) == len(names) and all(r.rate_ratio is None and r.critical_events == 0 for r in quiet)
    assert critical_event_risk_factors(trips.limit(0), events, versions).count() == 0
