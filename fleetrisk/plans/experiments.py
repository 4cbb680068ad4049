"""Sampling experiments over several run dates, with all results kept."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.functions.columns import run_id
from fleetrisk.operators import sampling
from fleetrisk.plans.storage import append_new_keys, read_or_none

RESULTS = "model_importance_sampling_results"
HISTORY = "sampling_experiment_history"
KEYS = ["experiment_id", "sampling_method"]


def sampling_experiment_history(spark: SparkSession, facts: DataFrame, root: str, run_dates: list[dt.date]) -> DataFrame:
    """Run the sampling experiment for each run date that has no stored result, and return all stored ones.

    Every method is compared with uniform sampling on the same rare test trips by an exact sign test. The results also
    join the model results under `root`, which dashboards read. A run date's history is written after them, so one that
    was interrupted is repeated, and nothing is stored twice.
    """
    path = os.path.join(root, HISTORY)
    for run_date in run_dates:
        end = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        name, stored = run_id("IS_", end), read_or_none(spark, path)
        if stored is not None and not stored.filter(F.col("experiment_id") == name).isEmpty():
            continue
        features = sampling.rare_event_features(facts, run_date).checkpoint()
        train_rows, scores = sampling.scored_by_method(features)
        comparison = sampling.compare_scored(train_rows, scores).checkpoint()
        hits = sampling.paired_hits(scores)
        results = sampling.sampling_results(comparison, sampling.improvement_vs_baseline(comparison),
                                            sampling.train_label_rate(features), end)
        results = results.drop("p_value").join(hits.select("sampling_method", "p_value"), "sampling_method").select(results.columns)
        append_new_keys(spark, results, os.path.join(root, RESULTS), KEYS)
        append_new_keys(spark, comparison.join(hits, "sampling_method").select(
            F.lit(name).alias("experiment_id"), F.lit(run_date).alias("run_date"), "sampling_method", "test_positives",
            "sensitivity", "false_positive_rate", "mttd_hours", "gained", "lost", "p_value"), path, KEYS)
    return spark.read.parquet(path)
