"""Change-point posterior: documented check case, brute-force integral, and Spark plumbing."""

import datetime as dt

import numpy as np
import pytest

from fleetrisk.operators import changepoint

CHECK_EVENTS = [1, 0, 2, 1, 1, 0, 4, 5, 3, 6, 4, 5]


def brute_force(events, exposure):
    """Direct integral on a wide, dense grid of u = ln r for every tau."""
    ev = np.asarray(events, float)
    ex = np.asarray(exposure, float)
    u = np.linspace(-15, 10, 250001)
    du = u[1] - u[0]
    zs, ratio, pre = [], 0.0, 0.0
    lds = []
    for tau in range(1, len(ev)):
        s1, e1 = ev[:tau].sum(), ex[:tau].sum()
        s2, e2 = ev[tau:].sum(), ex[tau:].sum()
        s = s1 + s2
        lds.append((s2 + 2) * u - np.exp(u) / 2 - (s + 2) * np.log(1 + e1 + np.exp(u) * e2))
    top = max(ld.max() for ld in lds)
    for tau, ld in zip(range(1, len(ev)), lds):
        s1, e1 = ev[:tau].sum(), ex[:tau].sum()
        e2 = ex[tau:].sum()
        s = ev.sum()
        w = np.exp(ld - top)
        zs.append(w.sum() * du)
        ratio += (w * np.exp(u)).sum() * du
        pre += (w * (s + 2) / (1 + e1 + np.exp(u) * e2)).sum() * du
    total = sum(zs)
    return np.array(zs) / total, ratio / total, pre / total


def test_check_case_values():
    res = changepoint.series_posterior(CHECK_EVENTS, [2] * 12)
    assert res["mode_tau"] == 6
    assert res["ratio"] == pytest.approx(4.227804, rel=1e-6)
    assert res["pre"] == pytest.approx(0.588957, rel=1e-5)
    assert res["p_change"] == pytest.approx(0.995258, abs=1e-6)
    assert res["accuracy_ok"]


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    exposure = rng.integers(1, 40, 30)
    events = rng.poisson(0.2 * exposure * np.r_[np.ones(12), 2.5 * np.ones(18)])
    probs, ratio, pre = brute_force(events, exposure)
    res = changepoint.series_posterior(events, exposure)
    assert np.allclose(res["prob"], probs, atol=1e-8)
    assert res["ratio"] == pytest.approx(ratio, rel=1e-6)
    assert res["pre"] == pytest.approx(pre, rel=1e-6)
    assert res["lower"] < res["ratio"] < res["upper"]


def test_large_counts_stay_accurate():
    rng = np.random.default_rng(7)
    events = np.r_[rng.poisson(5000, 30), rng.poisson(10000, 60)]
    res = changepoint.series_posterior(events, np.full(90, 10000))
    assert res["mode_tau"] == 30
    assert res["ratio"] == pytest.approx(2.0, rel=0.01)
    assert res["accuracy_ok"]


def test_spark_detect_on_check_case(spark):
    start = dt.date(2024, 1, 1)
    rows = [("S", start + dt.timedelta(days=i), i, float(i), e, 2)
            for i, e in enumerate(CHECK_EVENTS)]
    rows.append(("ONE", start, 0, 0.0, 3, 1))
    series = spark.createDataFrame(
        rows, "series_id string, date_key date, idx long, t double, events long, exposure long")
    out = {r.series_id: r for r in changepoint.changepoint_detect(series).collect()}
    assert set(out) == {"S"}
    r = out["S"]
    assert r.changepoint_index == 6
    assert r.changepoint_timestamp == dt.datetime(2024, 1, 7)
    assert r.mttd_hours == pytest.approx(120.0)
    assert r.changepoint_detected
    post = changepoint.changepoint_posterior(series).filter("series_id = 'S'").collect()
    assert len(post) == 11
    assert sum(p.probability for p in post) == pytest.approx(1.0, abs=1e-12)


def test_verdict_boundaries(spark):
    df = spark.createDataFrame(
        [("a", True, 1.5, 1.2), ("b", True, 1.6, 1.01), ("c", True, 1.6, 0.9), ("d", False, 0.8, 0.5),
         ("e", False, 3.0, 2.0)],
        "series_id string, changepoint_detected boolean, hazard_ratio double, "
        "hazard_ratio_lower_ci double")
    got = {r.series_id: r.verdict for r in changepoint.regression_verdict(df).collect()}
    assert got == {"a": "none", "b": "regression", "c": "none", "d": "improvement", "e": "none"}


def test_interval_does_not_interpolate_position_by_position(monkeypatch):
    rng = np.random.default_rng(4)
    exposure = rng.integers(1, 8, 80)
    events = rng.poisson(exposure * np.where(np.arange(80) < 50, 0.2, 0.6))
    calls, interpolate = [], np.interp
    monkeypatch.setattr(np, "interp", lambda *args, **options: calls.append(1) or interpolate(*args, **options))
    found = changepoint.series_posterior(events, exposure)
    assert 1.0 < found["lower"] < found["ratio"] < found["upper"]
    assert len(calls) < 80
