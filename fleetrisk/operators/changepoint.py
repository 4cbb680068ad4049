"""Bayesian single change-point detection on daily critical-event counts.

Model, per series with rows i = 0..n-1 (one per date with trips):

    tau ~ Uniform{1..n-1};  lambda ~ Gamma(2, rate 1);  r ~ Gamma(2, rate 0.5)
    events_i ~ Poisson(exposure_i * lambda * (r if i >= tau else 1))

The Gamma prior lets lambda be integrated out exactly. With u = ln r, and S1, E1
(S2, E2) the event and exposure sums before (from) tau, S = S1 + S2:

    ln p(tau, u | data) = (S2 + 2) u - e^u / 2 - (S + 2) ln(1 + E1 + e^u E2) + const
    E[lambda | tau, u]  = (S + 2) / (1 + E1 + e^u E2)

The log density is concave in u, so each tau has one mode; it is found by Newton
steps and integrated on a grid centred on the mode and scaled by the local
curvature, which stays accurate however large the counts grow.

Spark does the heavy part: it reduces trip facts to one row per series and date.
The numeric posterior of a series (at most one row per day of the lookback, so
bounded independently of the data volume) runs in `applyInPandas`, one series
per group, spread over the executors.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.columns import midnight_utc, run_id, ts_literal
from fleetrisk.operators.facts import FACT_CTES

AGGREGATE = "AGGREGATE"
LOOKBACK_DAYS = 90
MIN_VEHICLE_POINTS = 10
MODEL_VERSION = "1.0.0"

# Prior and grid settings of the change-point model.
LAMBDA_SHAPE, LAMBDA_RATE = 2.0, 1.0
RATIO_SHAPE, RATIO_RATE = 2.0, 0.5
GRID_HALF_WIDTH_SD = 20.0
GRID_POINTS = 1601
EARLY_CHANGE_SHARE = 0.2
DETECTION_THRESHOLD = 0.5

HYPERPARAMETERS = json.dumps({
    "tau_prior": "discrete_uniform(1, n-1)",
    "lambda_prior": {"shape": LAMBDA_SHAPE, "rate": LAMBDA_RATE},
    "ratio_prior": {"shape": RATIO_SHAPE, "rate": RATIO_RATE},
    "integration": {"method": "mode_centred_grid", "half_width_sd": GRID_HALF_WIDTH_SD,
                    "points": GRID_POINTS},
    "threshold_probability": DETECTION_THRESHOLD,
    "early_change_share": EARLY_CHANGE_SHARE,
}, sort_keys=True)

POSTERIOR_SCHEMA = ("series_id string, tau long, date_key date, probability double, "
                    "post_ratio_mean double")

DETECT_SCHEMA = (
    "series_id string, changepoint_index long, changepoint_date date, "
    "changepoint_probability double, changepoint_detected boolean, "
    "pre_change_hazard_rate double, post_change_hazard_rate double, hazard_ratio double, "
    "hazard_ratio_lower_ci double, hazard_ratio_upper_ci double, mttd_hours double, "
    "accuracy_ok boolean"
)


def daily_hazard_series(facts: DataFrame, as_of: dt.date, lookback_days: int = LOOKBACK_DAYS
                        ) -> DataFrame:
    """Critical events and trips per vehicle and date over the lookback (both ends inclusive)."""
    lo = as_of - dt.timedelta(days=lookback_days)
    return facts.filter(F.col("date_key").between(F.lit(lo), F.lit(as_of))).groupBy(
        "vehicle_id", "date_key"
    ).agg(
        F.sum("critical_events").cast("long").alias("critical_events"),
        F.count(F.lit(1)).cast("long").alias("trips"),
    )


def changepoint_series(daily: DataFrame, min_points: int = MIN_VEHICLE_POINTS) -> DataFrame:
    """Indexed count series: vehicles with enough dated rows, plus the fleet series.

    The day offset `t` counts from the earliest date of the whole input; that one
    value comes from a one-row aggregate broadcast to every row.
    """
    per_vehicle = Window.partitionBy("vehicle_id")
    vehicles = daily.withColumn("_n", F.count(F.lit(1)).over(per_vehicle)).filter(
        F.col("_n") >= min_points
    ).select(F.col("vehicle_id").alias("series_id"), "date_key",
             F.col("critical_events").alias("events"), F.col("trips").alias("exposure"))
    fleet = daily.groupBy("date_key").agg(
        F.sum("critical_events").cast("long").alias("events"),
        F.sum("trips").cast("long").alias("exposure"),
    ).select(F.lit(AGGREGATE).alias("series_id"), "date_key", "events", "exposure")
    first_day = daily.agg(F.min("date_key").alias("_first"))
    order = Window.partitionBy("series_id").orderBy("date_key")
    return vehicles.unionByName(fleet).join(F.broadcast(first_day), F.lit(True), "inner").select(
        "series_id", "date_key",
        (F.row_number().over(order) - 1).cast("long").alias("idx"),
        F.datediff("date_key", "_first").cast("double").alias("t"),
        F.col("events").cast("long").alias("events"),
        F.col("exposure").cast("long").alias("exposure"),
    )


def series_posterior(events: np.ndarray, exposure: np.ndarray) -> dict | None:
    """Posterior of one series; None when it has fewer than two rows."""
    events = np.asarray(events, dtype=float)
    exposure = np.asarray(exposure, dtype=float)
    n = len(events)
    if n < 2:
        return None
    taus = np.arange(1, n)
    cs = np.concatenate([[0.0], np.cumsum(events)])
    ce = np.concatenate([[0.0], np.cumsum(exposure)])
    s_tot, e_tot = cs[-1], ce[-1]
    s1, e1 = cs[taus], ce[taus]
    s2, e2 = s_tot - s1, e_tot - e1
    a = s2 + RATIO_SHAPE
    big = s_tot + LAMBDA_SHAPE
    base = LAMBDA_RATE + e1

    def grad_hess(u):
        r = np.exp(u)
        q = r * e2 / (base + r * e2)
        g1 = a - RATIO_RATE * r - big * q
        g2 = -RATIO_RATE * r - big * q * base / (base + r * e2)
        return g1, g2

    u = np.log(a / (RATIO_RATE + big * e2 / base))
    for _ in range(100):
        g1, g2 = grad_hess(u)
        step = np.clip(-g1 / g2, -2.0, 2.0)
        u = u + step
        if np.max(np.abs(step)) < 1e-12:
            break
    _, g2 = grad_hess(u)
    sd = 1.0 / np.sqrt(-g2)
    z = np.linspace(-GRID_HALF_WIDTH_SD, GRID_HALF_WIDTH_SD, GRID_POINTS)
    h = sd * (z[1] - z[0])
    grid = u[:, None] + sd[:, None] * z[None, :]
    r = np.exp(grid)
    rate = base[:, None] + r * e2[:, None]
    logd = a[:, None] * grid - RATIO_RATE * r - big * np.log(rate)
    trap = np.ones(GRID_POINTS)
    trap[0] = trap[-1] = 0.5
    logw = logd + np.log(h)[:, None] + np.log(trap)[None, :]
    row_top = logw.max(axis=1)
    w = np.exp(logw - row_top[:, None])
    z_rel = w.sum(axis=1)
    log_z = row_top + np.log(z_rel)
    prob = np.exp(log_z - log_z.max())
    prob = prob / prob.sum()
    ratio_tau = np.einsum("ij,ij->i", w, r) / z_rel
    lam = w * (big / rate)
    pre = float(np.sum(prob * lam.sum(axis=1) / z_rel))
    post = float(np.sum(prob * np.einsum("ij,ij->i", lam, r) / z_rel))
    ratio = float(np.sum(prob * ratio_tau))

    # Accuracy checks: negligible mass at the grid edges, and the integral is stable
    # when every other grid point is dropped.
    edge = np.maximum(logd[:, 0], logd[:, -1]) - logd.max(axis=1)
    relevant = prob > 1e-12
    coarse = w[:, ::2].sum(axis=1) * 2.0
    stable = np.abs(coarse - z_rel) <= 1e-6 * z_rel
    accuracy_ok = bool(np.all(edge[relevant] < -25.0) and np.all(stable[relevant]))

    held = np.flatnonzero(prob > 1e-15)
    cdf = np.zeros((len(held), GRID_POINTS))
    np.cumsum((w[held, 1:] + w[held, :-1]) / 2.0, axis=1, out=cdf[:, 1:])
    cdf /= cdf[:, -1:]
    weight, start, spacing, row = prob[held], grid[held, 0], h[held], np.arange(len(held))

    def mixture_cdf(x):
        # each position's grid is evenly spaced, so all are interpolated at once
        place = np.minimum(np.maximum((x[:, None] - start) / spacing, 0.0), GRID_POINTS - 1)
        left = np.minimum(place.astype(int), GRID_POINTS - 2)
        low = cdf[row, left]
        return (low + (place - left) * (cdf[row, left + 1] - low)) @ weight

    def quantiles(q):
        lo, hi = np.full(len(q), grid[:, 0].min()), np.full(len(q), grid[:, -1].max())
        for _ in range(200):
            mid = 0.5 * (lo + hi)
            below = mixture_cdf(mid) < q
            lo, hi = np.where(below, mid, lo), np.where(below, hi, mid)
            if np.all(hi - lo < 1e-12):
                break
        return np.exp(0.5 * (lo + hi)).tolist()

    lower, upper = quantiles(np.array([0.025, 0.975]))
    best = prob.max()
    mode_pos = int(np.flatnonzero(prob >= best - 1e-9)[0])
    return {
        "taus": taus,
        "prob": prob,
        "ratio_tau": ratio_tau,
        "mode_tau": int(taus[mode_pos]),
        "p_change": float(prob[taus > EARLY_CHANGE_SHARE * n].sum()),
        "pre": pre,
        "post": post,
        "ratio": ratio,
        "lower": lower,
        "upper": upper,
        "accuracy_ok": accuracy_ok,
    }


def _posterior_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("idx")
    res = series_posterior(pdf["events"].to_numpy(), pdf["exposure"].to_numpy())
    if res is None:
        return pd.DataFrame({"series_id": [], "tau": [], "date_key": [], "probability": [],
                             "post_ratio_mean": []})
    dates = pdf["date_key"].to_numpy()
    return pd.DataFrame({
        "series_id": pdf["series_id"].iloc[0],
        "tau": res["taus"].astype("int64"),
        "date_key": dates[res["taus"]],
        "probability": res["prob"],
        "post_ratio_mean": res["ratio_tau"],
    })


def _detect_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("idx")
    res = series_posterior(pdf["events"].to_numpy(), pdf["exposure"].to_numpy())
    if res is None:
        return pd.DataFrame(columns=[c.split()[0] for c in DETECT_SCHEMA.split(", ")])
    t = pdf["t"].to_numpy()
    k = res["mode_tau"]
    return pd.DataFrame({
        "series_id": [pdf["series_id"].iloc[0]],
        "changepoint_index": [k],
        "changepoint_date": [pdf["date_key"].to_numpy()[k]],
        "changepoint_probability": [res["p_change"]],
        "changepoint_detected": [res["p_change"] > DETECTION_THRESHOLD],
        "pre_change_hazard_rate": [res["pre"]],
        "post_change_hazard_rate": [res["post"]],
        "hazard_ratio": [res["ratio"]],
        "hazard_ratio_lower_ci": [res["lower"]],
        "hazard_ratio_upper_ci": [res["upper"]],
        "mttd_hours": [24.0 * float(t[-1] - t[k])],
        "accuracy_ok": [res["accuracy_ok"]],
    })


def _fittable(series: DataFrame) -> DataFrame:
    """Series with at least two rows, spread by series over every core.

    A single row has no change position. Series tables are small in bytes, so
    without the explicit spread adaptive execution would pack all series into
    one partition and the numeric work would run in a single task.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    spread = 2 * series.sparkSession.sparkContext.defaultParallelism
    return series.withColumn("_n", n).filter(F.col("_n") >= 2).drop("_n").repartition(
        spread, "series_id")


def changepoint_posterior(series: DataFrame) -> DataFrame:
    """Posterior probability of every change position tau, and E[r | tau], per series."""
    return _fittable(series).groupBy("series_id").applyInPandas(_posterior_rows, POSTERIOR_SCHEMA)


def changepoint_detect_with_checks(series: DataFrame) -> DataFrame:
    """Per-series change summary with the numerical accuracy check."""
    return _fittable(series).groupBy("series_id").applyInPandas(_detect_rows, DETECT_SCHEMA).withColumn(
        "changepoint_timestamp", midnight_utc("changepoint_date")
    )


def changepoint_detect(series: DataFrame) -> DataFrame:
    """Modal change date, change probability, rates, ratio with 95% interval and delay."""
    return changepoint_detect_with_checks(series).select(
        "series_id", "changepoint_index", "changepoint_timestamp", "changepoint_probability",
        "changepoint_detected", "pre_change_hazard_rate", "post_change_hazard_rate",
        "hazard_ratio", "hazard_ratio_lower_ci", "hazard_ratio_upper_ci", "mttd_hours",
    )


def is_regression(min_ratio: float | Column = 1.5, interval_rule: bool | Column = True) -> Column:
    """A detected change to a rate more than `min_ratio` times higher, whose interval may have to exclude 1."""
    ratio, rule = (x if isinstance(x, Column) else F.lit(x) for x in (min_ratio, interval_rule))
    return (F.col("changepoint_detected") & (F.col("hazard_ratio") > ratio)
            & (~rule | (F.col("hazard_ratio_lower_ci") > 1.0)))


def changepoint_replay(series: DataFrame, first: dt.date, last: dt.date, lookback_days: int = LOOKBACK_DAYS,
                       min_points: int = MIN_VEHICLE_POINTS) -> DataFrame:
    """Change-point summaries as they would have been on each run date from `first` through `last`.

    `series` holds series_id, date_key, events and exposure of all dates. Each series is read once: the rows of a
    run date's lookback are a stretch of it, and run dates with the same stretch share one summary. Returns
    series_id, run_date (the first of those that share it) and the columns of `changepoint_detect` that verdicts need.
    Vehicle series need `min_points` rows in the lookback.
    """
    days = np.arange(np.datetime64(first), np.datetime64(last) + 1)

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date_key")
        dates = rows["date_key"].to_numpy().astype("datetime64[D]")
        events, exposure = rows["events"].to_numpy(), rows["exposure"].to_numpy()
        name, found, before = rows["series_id"].iloc[0], [], None
        stretches = zip(np.searchsorted(dates, days - lookback_days), np.searchsorted(dates, days, side="right"))
        for day, stretch in zip(days, stretches):
            begin, end = stretch
            if stretch == before:
                continue
            before = stretch
            enough = end - begin >= (2 if name == AGGREGATE else min_points)
            result = series_posterior(events[begin:end], exposure[begin:end]) if enough else None
            if result:
                found.append((name, day.item(), dates[begin + result["mode_tau"]].item(), result["p_change"] > DETECTION_THRESHOLD,
                              result["ratio"], result["lower"]))
            else:
                found.append((name, day.item(), None, False, None, None))
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    schema = ("series_id string, run_date date, changepoint_date date, changepoint_detected boolean, hazard_ratio double, "
              "hazard_ratio_lower_ci double")
    spread = 2 * series.sparkSession.sparkContext.defaultParallelism
    return series.select("series_id", "date_key", "events", "exposure").repartition(spread, "series_id").groupBy(
        "series_id").applyInPandas(replay, schema)


def changepoint_outputs(detected: DataFrame, run_timestamp: dt.datetime) -> DataFrame:
    """Model output rows of one run (from `changepoint_detect_with_checks`)."""
    run_date = run_timestamp.astimezone(dt.timezone.utc).date()
    return detected.select(
        F.lit(run_id("CP_", run_timestamp)).alias("model_run_id"),
        ts_literal(run_timestamp).alias("model_run_timestamp"),
        F.col("series_id").alias("vehicle_id"),
        F.lit(run_date).alias("date_key"),
        "changepoint_detected", "changepoint_timestamp", "changepoint_probability",
        "pre_change_hazard_rate", "post_change_hazard_rate", "hazard_ratio",
        "hazard_ratio_lower_ci", "hazard_ratio_upper_ci",
        F.col("accuracy_ok").alias("convergence_flag"),
        F.lit(None).cast("double").alias("rhat_max"),
        F.lit(MODEL_VERSION).alias("model_version"),
        F.lit(HYPERPARAMETERS).alias("hyperparameters"),
    )


def regression_verdict(detected: DataFrame) -> DataFrame:
    """'regression' for a detected change with ratio > 1.5 whose interval excludes 1."""
    verdict = (
        F.when(is_regression(), F.lit("regression"))
        .when(F.col("hazard_ratio") < 1.0, F.lit("improvement"))
        .otherwise(F.lit("none"))
    )
    return detected.select("series_id", "hazard_ratio", "hazard_ratio_lower_ci",
                           verdict.alias("verdict"))


# Reference SQL (DuckDB) for the two deterministic inputs of the model.

DAILY_HAZARD_SERIES_SQL = FACT_CTES + """
SELECT vehicle_id, date_key, CAST(sum(critical_events) AS BIGINT) AS critical_events,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS trips
FROM fact_trip_safety
WHERE date_key BETWEEN DATE '2025-06-01' - INTERVAL 90 DAY AND DATE '2025-06-01'
GROUP BY vehicle_id, date_key
"""

CHANGEPOINT_SERIES_SQL = FACT_CTES + """,
daily AS (
  SELECT vehicle_id, date_key, sum(critical_events) AS critical_events,
         count(DISTINCT trip_id) AS trips
  FROM fact_trip_safety
  WHERE date_key BETWEEN DATE '2025-06-01' - INTERVAL 90 DAY AND DATE '2025-06-01'
  GROUP BY vehicle_id, date_key),
series AS (
  SELECT vehicle_id AS series_id, date_key, critical_events AS events, trips AS exposure
  FROM daily WHERE vehicle_id IN (SELECT vehicle_id FROM daily GROUP BY 1 HAVING count(*) >= 10)
  UNION ALL
  SELECT 'AGGREGATE', date_key, sum(critical_events), sum(trips) FROM daily GROUP BY date_key)
SELECT series_id, date_key,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY date_key) - 1 AS BIGINT) AS idx,
       CAST(date_diff('day', (SELECT min(date_key) FROM daily), date_key) AS DOUBLE) AS t,
       CAST(events AS BIGINT) AS events, CAST(exposure AS BIGINT) AS exposure
FROM series
"""
