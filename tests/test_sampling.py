"""Sampling operators: exact sizes, partition independence and weight properties."""

import threading

import pytest
from pyspark.sql import functions as F

from fleetrisk.operators import sampling
from fleetrisk.sources.tables import Telemetry
from tests.conftest import sf_dir


def _features(spark, n=1000, rare=10):
    # Made-up trip ids and labels for the tests.
    rows = [(f"T{i:05d}", 1 if i < rare else 0) for i in range(n)]
    return spark.createDataFrame(rows, "trip_id string, label long")


def test_stratified_weights_check_case(spark):
    w = sampling.weights_stratified(_features(spark))
    got = {r.label: r.weight_stratified for r in w.select("label", "weight_stratified").distinct().collect()}
    assert got[1] == pytest.approx(10.0)
    assert got[0] == pytest.approx(0.909091, rel=1e-5)
    assert w.agg(F.avg("weight_stratified")).first()[0] == pytest.approx(1.0)


def test_stratified_weights_degenerate(spark):
    w = sampling.weights_stratified(_features(spark, 50, 0))
    assert {r.weight_stratified for r in w.collect()} == {1.0}


def test_resample_exact_size_and_partition_independent(spark):
    feats = _features(spark)
    weights = sampling.weights_stratified(feats).select("trip_id", "label", "weight_stratified")
    a = sampling.weighted_resample(weights, "weight_stratified", n=5000, seed=7)
    b = sampling.weighted_resample(weights.repartition(13), "weight_stratified", n=5000, seed=7)
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert len(ra) == 5000 and ra == rb
    assert sorted(r[0] for r in ra) == list(range(5000))
    share = sum(r[2] for r in ra) / 5000
    # weighted rare share is 0.1; 4 standard errors of a 5000-draw proportion
    assert abs(share - 0.1) < 4 * (0.1 * 0.9 / 5000) ** 0.5


def test_resample_zero_weight_never_drawn(spark):
    df = spark.createDataFrame([("a", 0, 0.0), ("b", 1, 1.0), ("c", 0, 3.0)],
                               "trip_id string, label long, w double")
    rows = sampling.weighted_resample(df, "w", n=2000).collect()
    ids = [r.trip_id for r in rows]
    assert len(ids) == 2000 and "a" not in ids
    assert abs(ids.count("c") / 2000 - 0.75) < 0.05


def test_split_exact_counts_and_order_independent(spark):
    feats = _features(spark, 1003, 17)
    a = sampling.stratified_split(feats)
    b = sampling.stratified_split(feats.repartition(7).orderBy(F.rand(3)))
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    counts = {(r.label, r.split): r["count"] for r in a.groupBy("label", "split").count().collect()}
    assert counts[(1, "test")] == 3  # round(0.2 * 17) = 3.4 -> 3
    assert counts[(0, "test")] == 197  # round(0.2 * 986) = 197.2 -> 197


def test_roc_auc_matches_pairwise_count(spark):
    import random
    rnd = random.Random(5)
    rows = [(f"t{i}", rnd.choice([0, 0, 0, 1]), round(rnd.random(), 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "trip_id string, label long, score double")
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    r = sampling.roc_auc(df).first()
    assert r.positives == len(pos) and r.negatives == len(neg)
    assert r.auc == pytest.approx(brute, abs=1e-12)


def test_confusion_and_first_hit(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    rows = [("a", t0, 0, 0.1, 0), ("b", t0 + dt.timedelta(hours=1), 1, 0.2, 0),
            ("c", t0 + dt.timedelta(hours=2), 1, 0.9, 1), ("d", t0 + dt.timedelta(hours=3), 0, 0.8, 1)]
    df = spark.createDataFrame(rows, "trip_id string, start_timestamp timestamp, label long, "
                                     "score double, prediction long")
    cm = sampling.confusion_metrics(df).first()
    assert (cm.tp, cm.fp, cm.tn, cm.fn) == (1, 1, 1, 1)
    assert cm.sensitivity == 0.5 and cm.false_positive_rate == 0.5
    d = sampling.first_detection_delay(df).first()
    assert d.first_hit_position == 2 and d.mttd_hours == 48.0
    one_class = sampling.confusion_metrics(df.filter("label = 0 AND prediction = 0")).first()
    assert (one_class.tn, one_class.sensitivity, one_class.precision) == (1, 0.0, 0.0)


def test_sign_test_is_exact():
    from math import comb

    for gained in (0, 1, 3, 10, 400):
        for lost in (0, 1, 4, 10, 390):
            count = gained + lost
            exact = min(1.0, 2 * sum(comb(count, k) for k in range(min(gained, lost) + 1)) / 2**count)
            assert sampling.sign_test(gained, lost) == pytest.approx(exact, rel=1e-9)
    assert 0 < sampling.sign_test(500_000, 501_000) < 1


def test_experiment_history_is_kept(spark, tmp_path):
    import datetime as dt

    from fleetrisk.operators.extracts import extract_mttd_comparison
    from fleetrisk.plans.experiments import RESULTS, sampling_experiment_history

    facts, root = Telemetry(spark, sf_dir("sf0.01")).fact_trip_safety.checkpoint(), str(tmp_path)
    run = lambda *days: sorted(map(tuple, sampling_experiment_history(spark, facts, root, [dt.date(2025, 5, d) for d in days]).collect()))
    first = run(18)
    both = run(18, 25)
    assert len(first) == 4 and len(both) == 8 and set(first) < set(both) and run(25) == both
    for _, day, method, positives, sensitivity, _, _, gained, lost, p in both:
        uniform = next(r for r in both if r[1:3] == (day, "uniform"))
        assert sensitivity - uniform[4] == pytest.approx((gained - lost) / positives)
        assert method != "uniform" or (gained, lost, p) == (0, 0, 1.0)
    listed = extract_mttd_comparison(spark.read.parquet(f"{root}/{RESULTS}")).collect()
    assert {(r.method, r.detection_event_id) for r in listed} == {(r[2], k) for r in first for k in (1, 2)}


def test_forest_computes_its_training_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # Made-up features for the test.
    rows = spark.range(300).select((F.col("id") % 3 == 0).cast("long").alias("label"), *(
        (F.col("id") * k % 17).cast("double").alias(c) for k, c in enumerate(sampling.FEATURES, 1)))
    sampling.fit_propensity(rows.mapInPandas(count, rows.schema))
    assert read.value == 300


def test_forest_training_rows_are_dealt_out_over_the_cores(spark, monkeypatch):
    monkeypatch.setattr(sampling, "FIT_ROWS", 100)
    feats = _features(spark).coalesce(1).checkpoint()
    dealt = sampling._dealt_out(feats)
    assert dealt.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, feats.collect()))
    assert sampling._dealt_out(feats.limit(150).checkpoint()).rdd.getNumPartitions() == 1
