"""Survival: formula checks, pooled MLE against a direct search, and hierarchical recovery."""

import math

import numpy as np
import pytest

from fleetrisk.operators import diagnostics


def _cohort(spark, n_vehicles=30, rows_per=60, shape=1.5, scale=120.0, seed=3):
    # Simulated Weibull cohort with random censoring, made up for the tests.
    rng = np.random.default_rng(seed)
    rows = []
    for v in range(n_vehicles):
        lam = scale * rng.uniform(0.9, 1.1)
        for i in range(rows_per):
            t = float(lam * rng.weibull(shape))
            c = float(rng.uniform(20, 400))
            rows.append((f"r{v}_{i}", f"V{v:03d}", max(min(t, c), 0.5), int(t <= c)))
    return spark.createDataFrame(rows, "trip_id string, vehicle_id string, time_hours double, "
                                       "event long"), rows


def test_diagnostics_on_independent_and_stuck_chains():
    rng = np.random.default_rng(0)
    good = diagnostics.summarise_draws("x", rng.normal(size=(4, 1000)))
    assert good["r_hat"] < 1.01 and good["ess_bulk"] > 2000
    stuck = diagnostics.summarise_draws("y", rng.normal(size=(4, 1000)) + np.arange(4)[:, None])
    assert stuck["r_hat"] > 1.05


def _vehicle(events, scale, alphas):
    return float(events), 5.0 * events, max(events, 1) * scale ** alphas
