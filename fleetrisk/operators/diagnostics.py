"""Posterior draw diagnostics: rank-normalised split R-hat, bulk and tail ESS, grades.

Follows Vehtari, Gelman, Simpson, Carpenter and Buerkner (2021), "Rank-normalization,
folding, and localization: an improved R-hat for assessing convergence of MCMC".
Draws arrive as a long table (parameter, chain, draw, value); each parameter's
draws form one group whose size is fixed by the sampler settings (chains x
draws), never by the data volume, and groups are processed in parallel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = ("parameter string, mean double, sd double, hdi_3 double, hdi_97 double, "
                  "mcse_mean double, ess_bulk double, ess_tail double, r_hat double")

R_HAT_GOOD, R_HAT_ACCEPTABLE, ESS_MIN = 1.01, 1.05, 400.0


def _norm_ppf(p: np.ndarray) -> np.ndarray:
    """Inverse standard normal CDF (rational approximation, relative error < 1.2e-9)."""
    a = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
    b = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
         3.754408661907416e00]
    p = np.asarray(p, dtype=float)
    out = np.empty_like(p)
    lo, hi = p < 0.02425, p > 1 - 0.02425
    mid = ~(lo | hi)
    q = np.sqrt(-2 * np.log(p[lo]))
    out[lo] = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
        ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    q = np.sqrt(-2 * np.log(1 - p[hi]))
    out[hi] = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
        ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    q = p[mid] - 0.5
    r = q * q
    out[mid] = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / \
        (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    return out


def _split(x: np.ndarray) -> np.ndarray:
    """Split each chain in half: (chains, draws) -> (2 chains, draws // 2)."""
    half = x.shape[1] // 2
    return np.concatenate([x[:, :half], x[:, x.shape[1] - half:]], axis=0)


def _rank_normalise(x: np.ndarray) -> np.ndarray:
    flat = x.ravel()
    order = flat.argsort(kind="mergesort")
    ranks = np.empty(len(flat))
    ranks[order] = np.arange(1, len(flat) + 1)
    # average ranks of ties
    vals, inv = np.unique(flat, return_inverse=True)
    sums = np.bincount(inv, ranks)
    counts = np.bincount(inv)
    ranks = (sums / counts)[inv]
    return _norm_ppf((ranks - 0.375) / (len(flat) + 0.25)).reshape(x.shape)


def _r_hat(x: np.ndarray) -> float:
    m, n = x.shape
    chain_means = x.mean(axis=1)
    b = n * chain_means.var(ddof=1)
    w = x.var(axis=1, ddof=1).mean()
    if w == 0:
        return float("nan")
    return float(math.sqrt(((n - 1) / n * w + b / n) / w))


def _ess(x: np.ndarray) -> float:
    """Effective sample size with Geyer's initial monotone sequence over chains."""
    m, n = x.shape
    if n < 4:
        return float("nan")
    centred = x - x.mean(axis=1, keepdims=True)
    size = 2 ** int(np.ceil(np.log2(2 * n)))
    spec = np.fft.rfft(centred, n=size, axis=1)
    acov = np.fft.irfft(spec * np.conj(spec), n=size, axis=1)[:, :n] / n
    chain_var = acov[:, 0] * n / (n - 1)
    mean_var = chain_var.mean()
    var_plus = mean_var * (n - 1) / n + (x.mean(axis=1).var(ddof=1) if m > 1 else 0.0)
    if var_plus <= 0:
        return float("nan")
    rho = 1 - (mean_var - acov.mean(axis=0)) / var_plus
    rho[0] = 1.0
    pairs = rho[:-1:2][: (n - 1) // 2] + rho[1::2][: (n - 1) // 2]
    keep = []
    for p in pairs:
        if p <= 0:
            break
        keep.append(min(p, keep[-1]) if keep else p)
    tau = -1 + 2 * sum(keep) if keep else 1.0
    return float(m * n / max(tau, 1.0 / np.log10(m * n)))


def _hdi(v: np.ndarray, prob: float = 0.94) -> tuple[float, float]:
    s = np.sort(v)
    k = int(np.floor(prob * len(s)))
    widths = s[k:] - s[: len(s) - k]
    i = int(np.argmin(widths))
    return float(s[i]), float(s[i + k])


def summarise_draws(param: str, chains: np.ndarray) -> dict:
    """Summary of one parameter's (chain x draw) matrix."""
    flat = chains.ravel()
    split = _split(chains)
    z = _rank_normalise(split)
    folded = _rank_normalise(np.abs(split - np.median(split)))
    r_hat = max(_r_hat(z), _r_hat(folded))
    ess_bulk = _ess(z)
    q05, q95 = np.quantile(flat, [0.05, 0.95])
    ess_tail = min(_ess((split <= q05).astype(float)), _ess((split <= q95).astype(float)))
    sd = float(flat.std(ddof=1))
    lo, hi = _hdi(flat)
    return {"parameter": param, "mean": float(flat.mean()), "sd": sd, "hdi_3": lo, "hdi_97": hi,
            "mcse_mean": sd / math.sqrt(_ess(split)) if _ess(split) > 0 else float("nan"),
            "ess_bulk": ess_bulk, "ess_tail": ess_tail, "r_hat": r_hat}


def posterior_summary(draws: DataFrame) -> DataFrame:
    """Per parameter: mean, sd, 94% HDI, MCSE, bulk/tail ESS and R-hat from a draws table."""

    def per_parameter(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chain", "draw"])
        chains = np.stack([g["value"].to_numpy(float) for _, g in pdf.groupby("chain")])
        return pd.DataFrame([summarise_draws(pdf["parameter"].iloc[0], chains)])

    return draws.groupBy("parameter").applyInPandas(per_parameter, SUMMARY_SCHEMA)


_RANK = {"good": 0, "acceptable": 1, "not_converged": 2}


def convergence_grade(summary: DataFrame) -> DataFrame:
    """Grade per parameter from R-hat and ESS, plus an '__all__' row with the worst grade."""
    r = F.col("r_hat")
    grade = (F.when(r.isNull() | F.isnan(r), F.lit(None).cast("string"))
             .when(r < R_HAT_GOOD, "good").when(r <= R_HAT_ACCEPTABLE, "acceptable")
             .otherwise("not_converged"))
    ess = F.when(F.isnan("ess_bulk"), F.lit(None).cast("double")).otherwise(F.col("ess_bulk"))
    rhat = F.when(F.isnan(r), F.lit(None).cast("double")).otherwise(r)
    per = summary.select("parameter", rhat.alias("r_hat"), ess.alias("ess_bulk"),
                         grade.alias("grade"))
    per = per.withColumn("ess_ok", F.col("ess_bulk") >= ESS_MIN)
    rank = F.when(F.col("grade") == "good", 0).when(F.col("grade") == "acceptable", 1) \
        .when(F.col("grade") == "not_converged", 2)
    worst = per.agg(
        F.max("r_hat").alias("r_hat"), F.min("ess_bulk").alias("ess_bulk"),
        F.max(rank).alias("_worst"),
    ).select(
        F.lit("__all__").alias("parameter"), "r_hat", "ess_bulk",
        F.element_at(F.array(F.lit("good"), F.lit("acceptable"), F.lit("not_converged")),
                     (F.col("_worst") + 1).cast("int")).alias("grade"),
        (F.col("ess_bulk") >= ESS_MIN).alias("ess_ok"),
    )
    return per.unionByName(worst)
