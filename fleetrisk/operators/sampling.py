"""Rare-event sampling experiments: weights, exact-size resampling, splits, detectors, metrics.

Randomness comes from seeded hashes of row keys, never from `rand()`, so every
result is the same whatever the partitioning. Orderings that would need one
global sort (ranks inside a label, cumulative weights, ROC ranks) are computed
per range bucket plus a small table of bucket offsets, so no single task ever
holds a whole label or the whole table.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.columns import ratio_or_zero, run_id, safe_ratio, ts_literal
from fleetrisk.session import side_by_side
from fleetrisk.sources.tables import scratch_root

FEATURES = [
    "trip_duration_seconds", "total_events", "critical_events", "safety_interventions",
    "mode_transitions", "max_latency_ms", "avg_latency_ms", "safety_score",
]
METHODS = ["uniform", "stratified", "importance", "adaptive"]
LOOKBACK_DAYS = 30
TARGET_RATE = 0.1
TEST_SHARE = 0.2
SEED = 42
FOREST = {"numTrees": 100, "maxDepth": 10, "minInstancesPerNode": 10}
DETECTION_HOURS_PER_POSITION = 24.0
BUCKET_BITS = 10  # range buckets for distributed ranking: 2^10 per label
FIT_ROWS = 5_000  # least training rows per task of a forest's fit

_MANTISSA = (1 << 53) - 1


def rare_event_features(facts: DataFrame, as_of: dt.date, lookback_days: int = LOOKBACK_DAYS
                        ) -> DataFrame:
    """Labelled trip features of the lookback window (nulls kept)."""
    lo = as_of - dt.timedelta(days=lookback_days)
    return facts.filter(F.col("date_key").between(F.lit(lo), F.lit(as_of))).select(
        "trip_id", "vehicle_id", "start_timestamp",
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.when(F.col("has_rare_event"), 1).otherwise(0).cast("long").alias("label"),
    )


def seeded_uniform(seed: int, *cols) -> F.Column:
    """Uniform [0, 1) from a 64-bit hash of the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def _label_share(df: DataFrame) -> DataFrame:
    return df.agg(F.avg(F.col("label").cast("double")).alias("_p"))


def weights_stratified(features: DataFrame, target_rate: float = TARGET_RATE) -> DataFrame:
    """Uniform and stratified weights; stratified lifts the rare share to target_rate."""
    p = F.col("_p")
    q = F.lit(target_rate)
    raw = F.when(F.col("label") == 1, q / p).otherwise((F.lit(1.0) - q) / (F.lit(1.0) - p))
    mean = p * (q / p) + (F.lit(1.0) - p) * ((F.lit(1.0) - q) / (F.lit(1.0) - p))
    degenerate = (p <= 0) | (p >= 1)
    return features.join(F.broadcast(_label_share(features)), F.lit(True), "inner").select(
        "trip_id", "label",
        F.lit(1.0).alias("weight_uniform"),
        F.when(degenerate, F.lit(1.0)).otherwise(raw / mean).alias("weight_stratified"),
    )


def _forest(label_col: str, weight_col: str, seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol=label_col, weightCol=weight_col, seed=seed,
        probabilityCol="probability", rawPredictionCol="raw", predictionCol="pred", cacheNodeIds=True, **FOREST,
    )


def _pipeline(label_col: str, weight_col: str, seed: int) -> Pipeline:
    imputed = [c + "_imp" for c in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
        _forest(label_col, weight_col, seed),
    ])


def balanced_weight(df: DataFrame, power: int = 1) -> DataFrame:
    """Add `_w` = (n / (2 * rows of the row's class)) ** power."""
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("_c"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    classes = counts.join(total, F.lit(True), "inner")
    w = F.pow(F.col("_n") / (F.lit(2.0) * F.col("_c")), F.lit(float(power)))
    return df.join(F.broadcast(classes.select("label", w.alias("_w"))), "label", "inner")


def _dealt_out(rows: DataFrame) -> DataFrame:
    """Stored rows dealt out over all cores by trip, each part in a fixed order; few rows stay where they are.

    Feature rows are narrow, so adaptive execution packs them into very few partitions. A forest reads them
    dozens of times and does much work per row. More parts than cores would only multiply its partial statistics.
    """
    parts = min(rows.count() // FIT_ROWS, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, "trip_id").sortWithinPartitions("trip_id") if parts > 1 else rows


def _fit_balanced(rows: DataFrame, power: int, seed: int) -> PipelineModel:
    """Forest on class-balanced rows, which are stored first, as fitting reads them many times."""
    scratch_root(rows.sparkSession)
    return _pipeline("label", "_w", seed).fit(_dealt_out(balanced_weight(rows.checkpoint(), power)).checkpoint())


def fit_propensity(features: DataFrame, seed: int = SEED) -> PipelineModel:
    """Class-balanced forest (squared balanced weights) predicting the rare label."""
    return _fit_balanced(features, 2, seed)


def save_model(model: PipelineModel, path: str) -> None:
    """Store the fitted pipeline; its imputer and assembler stages keep the feature list."""
    model.write().overwrite().save(path)


def score(model: PipelineModel, df: DataFrame, column: str) -> DataFrame:
    return model.transform(df).withColumn(column, vector_to_array("probability")[1]).drop(
        "features", "raw", "probability", "pred", *[c + "_imp" for c in FEATURES]
    )


def rare_event_propensity(features: DataFrame, seed: int = SEED,
                          model: PipelineModel | None = None) -> DataFrame:
    """Forest probability of carrying a rare event for every feature row."""
    model = model or fit_propensity(features, seed)
    return score(model, features, "propensity").select("trip_id", "label", "propensity")


def weights_importance(propensity: DataFrame) -> DataFrame:
    """propensity / mean propensity: averages 1 and keeps the order of propensities."""
    if "propensity" not in propensity.columns:
        raise ValueError("importance weights need a fitted propensity column")
    mean = propensity.agg(F.avg("propensity").alias("_m"))
    return propensity.join(F.broadcast(mean), F.lit(True), "inner").select(
        "trip_id", "label", "propensity",
        (F.col("propensity") / F.col("_m")).alias("weight_importance"),
    )


def weights_adaptive(stratified: DataFrame, importance: DataFrame | None) -> DataFrame:
    """Half stratified plus half importance weight; stratified alone without a propensity."""
    if importance is None:
        return stratified.select("trip_id", "label", "weight_stratified",
                                 F.lit(None).cast("double").alias("weight_importance"),
                                 F.col("weight_stratified").alias("weight_adaptive"))
    return stratified.select("trip_id", "label", "weight_stratified").join(
        importance.select("trip_id", "weight_importance"), "trip_id", "inner"
    ).withColumn("weight_adaptive",
                 F.lit(0.5) * F.col("weight_stratified") + F.lit(0.5) * F.col("weight_importance"))


def weighted_resample(df: DataFrame, weight_col: str, n: int | None = None, seed: int = SEED,
                      key: str = "trip_id", carry: tuple[str, ...] = ("label",)) -> DataFrame:
    """Exactly n draws with replacement, row i drawn with probability w_i / sum(w).

    Each row owns the interval [lo, hi) of cumulative weight; cumulative sums run
    inside hash buckets ordered by key, plus broadcast bucket offsets. Draw d is
    the point U_d * total for a seeded hash uniform U_d, matched to its interval
    by an equi-join on a coarse bin and a range residual.
    """
    spark = df.sparkSession
    scratch_root(spark)
    rows = df.select(key, *carry, F.col(weight_col).cast("double").alias("_w")).checkpoint()
    if n is None:
        n = rows.count()
    rows = rows.filter(F.col("_w") > 0)
    count = rows.count()
    if n == 0 or count == 0:
        return spark.createDataFrame([], f"draw long, {key} string, "
                                     + ", ".join(f"{c} long" for c in carry))
    buckets = max(1, min(4096, count // 50_000 + 1))
    rows = rows.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    w = Window.partitionBy("_b").orderBy(key)
    ranged = rows.withColumn("_hi", F.sum("_w").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ranged = ranged.withColumn("_lo", F.coalesce(F.lag("_hi").over(w), F.lit(0.0)))
    totals = ranged.groupBy("_b").agg(F.max("_hi").alias("_t"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_t").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0.0))
    ).cache()
    total = float(offsets.agg(F.max(F.col("_off") + F.col("_t"))).first()[0])
    bin_width = total / count
    placed = ranged.join(F.broadcast(offsets.select("_b", "_off")), "_b").select(
        key, *carry, (F.col("_lo") + F.col("_off")).alias("lo"),
        (F.col("_hi") + F.col("_off")).alias("hi"),
    ).withColumn("_bin", F.explode(F.sequence(
        F.floor(F.col("lo") / bin_width).cast("long"),
        F.floor(F.col("hi") / bin_width).cast("long"))))
    draws = spark.range(n).select(F.col("id").alias("draw")).withColumn(
        "_x", seeded_uniform(seed, F.col("draw")) * F.lit(total)
    ).withColumn("_bin", F.floor(F.col("_x") / bin_width).cast("long"))
    matched = draws.join(placed, "_bin", "inner").filter(
        (F.col("_x") >= F.col("lo")) & (F.col("_x") < F.col("hi"))
    )
    return matched.select("draw", key, *carry)


def stratified_split(features: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
                     ) -> DataFrame:
    """Exactly round(test_share * c) test rows per label (halves up), chosen by a seeded hash.

    Rows are ranked within their label by the hash; the rank is the row's position
    inside its hash-range bucket plus the sizes of the label's earlier buckets.
    """
    h = F.xxhash64(F.lit(seed), F.col("trip_id"))
    keyed = features.withColumn("_h", h).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    sizes = keyed.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_c").over(Window.partitionBy("label").orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_k", F.floor(F.sum("_c").over(Window.partitionBy("label")) * F.lit(test_share)
                               + F.lit(0.5)))
    within = Window.partitionBy("label", "_b").orderBy("_h", "trip_id")
    ranked = keyed.join(F.broadcast(offsets.select("label", "_b", "_off", "_k")), ["label", "_b"])
    rank = F.col("_off") + F.row_number().over(within) - 1
    return ranked.withColumn("split", F.when(rank < F.col("_k"), "test").otherwise("train")).drop(
        "_h", "_b", "_off", "_k")


def method_weights(train: DataFrame, method: str, propensity_model: PipelineModel | None
                   ) -> DataFrame:
    """(trip_id, weight) of the training rows for a sampling method."""
    strat = weights_stratified(train)
    if method == "uniform":
        return strat.select("trip_id", F.col("weight_uniform").alias("weight"))
    if method == "stratified":
        return strat.select("trip_id", F.col("weight_stratified").alias("weight"))
    if method in ("importance", "adaptive"):
        if propensity_model is None and method == "importance":
            raise ValueError("importance sampling needs a fitted propensity model")
        if propensity_model is None:
            return strat.select("trip_id", F.col("weight_stratified").alias("weight"))
        imp = weights_importance(rare_event_propensity(train, model=propensity_model))
        if method == "importance":
            return imp.select("trip_id", F.col("weight_importance").alias("weight"))
        return weights_adaptive(strat, imp).select("trip_id", F.col("weight_adaptive").alias("weight"))
    raise ValueError(f"unknown sampling method: {method}")


def rare_event_detector(split: DataFrame, method: str = "stratified", seed: int = SEED,
                        propensity_model: PipelineModel | None = None) -> DataFrame:
    """Fit a balanced forest on resampled training rows and score the untouched test rows."""
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    if method in ("importance", "adaptive") and propensity_model is None:
        propensity_model = fit_propensity(train, seed)
    weights = method_weights(train, method, propensity_model)
    n_train = train.count()
    draws = weighted_resample(train.join(weights, "trip_id"), "weight", n=n_train, seed=seed,
                              carry=())
    resampled = draws.join(train, "trip_id", "inner").drop("draw")
    scored = score(_fit_balanced(resampled, 1, seed), test, "score")
    return scored.select("trip_id", "start_timestamp", "label", "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).cast("long")
                         .alias("prediction"))


def confusion_metrics(scored: DataFrame) -> DataFrame:
    """Confusion counts and rates; a rate with an empty denominator is 0."""
    y, p = F.col("label") == 1, F.col("prediction") == 1
    counts = scored.agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"),
    )
    return counts.select(
        "tp", "fp", "tn", "fn",
        ratio_or_zero("tp", F.col("tp") + F.col("fn")).alias("sensitivity"),
        ratio_or_zero("tn", F.col("tn") + F.col("fp")).alias("specificity"),
        ratio_or_zero("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero("fp", F.col("fp") + F.col("tn")).alias("false_positive_rate"),
    )


def roc_auc(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ranked correctly, ties counting half.

    Distinct scores are dealt out by ranges that hold about as many each. Negatives ranked below each are counted
    inside its range, plus a small table of what the ranges before it hold (no pairs are formed).
    """
    scratch_root(scored.sparkSession)
    by_score = scored.groupBy(F.col(score_col).alias("_s")).agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") != 1).alias("_neg")
    ).repartitionByRange("_s").withColumn("_b", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("_below", F.coalesce(F.sum("_neg").over(inside), F.lit(0)))
    offsets = by_score.groupBy("_b").agg(F.sum("_neg").alias("_bn")).withColumn(
        "_off", F.coalesce(F.sum("_bn").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    joined = ranked.join(F.broadcast(offsets.select("_b", "_off")), "_b")
    agg = joined.agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_off") + F.col("_below") + F.lit(0.5) * F.col("_neg")))
        .alias("_u"),
    )
    pairs = F.col("positives") * F.col("negatives")
    return agg.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        F.when(pairs > 0, F.col("_u") / pairs).otherwise(F.lit(0.0)).alias("auc"),
    )


def first_detection_delay(scored: DataFrame) -> DataFrame:
    """Zero-based time-order position of the first true positive, and 24 h per position."""
    order = F.struct("start_timestamp", "trip_id")
    first = scored.filter((F.col("label") == 1) & (F.col("prediction") == 1)).agg(
        F.min(order).alias("_first"))
    before = scored.join(F.broadcast(first), F.lit(True), "inner").agg(
        F.first("_first").alias("_first"),
        F.count_if(order < F.col("_first")).alias("_pos"),
    )
    pos = F.when(F.col("_first").isNotNull(), F.col("_pos")).cast("long")
    return before.select(pos.alias("first_hit_position"),
                         (pos * F.lit(DETECTION_HOURS_PER_POSITION)).cast("double")
                         .alias("mttd_hours"))


def scored_by_method(features: DataFrame, seed: int = SEED, methods: list[str] = METHODS
                     ) -> tuple[int, dict[str, DataFrame]]:
    """Training rows, and the test rows scored by one detector per sampling method, all on one split."""
    scratch_root(features.sparkSession)
    split = stratified_split(features, seed=seed).checkpoint()
    train = split.filter(F.col("split") == "train").drop("split")
    train_rows = train.count()
    model = fit_propensity(train, seed) if any(m in ("importance", "adaptive") for m in methods) \
        else None
    return train_rows, dict(zip(methods, side_by_side(
        features.sparkSession, lambda method: rare_event_detector(split, method, seed, model).checkpoint(), methods)))


def compare_sampling_methods(features: DataFrame, seed: int = SEED,
                             methods: list[str] = METHODS) -> DataFrame:
    """One detector per sampling method on one shared split; metrics per method."""
    return compare_scored(*scored_by_method(features, seed, methods))


def compare_scored(train_rows: int, scores: dict[str, DataFrame]) -> DataFrame:
    """Metrics of each method's scored test rows."""
    def metrics(method: str) -> DataFrame:
        scored = scores[method]
        auc = roc_auc(scored).select("auc")
        delay = first_detection_delay(scored).select("mttd_hours")
        return confusion_metrics(scored).join(auc, F.lit(True)).join(delay, F.lit(True)).select(
            F.lit(method).alias("sampling_method"), F.lit(train_rows).cast("long").alias("train_rows"),
            "sensitivity", "specificity", "precision", "false_positive_rate", "auc", "mttd_hours")

    spark = next(iter(scores.values())).sparkSession
    return reduce(DataFrame.unionByName, side_by_side(spark, metrics, scores))


def sign_test(gained: int, lost: int) -> float:
    """Two-sided p-value of the exact sign test: chance of a split at least as uneven if both outcomes are equally likely.

    The terms are added from the largest down; those too small to matter for a double are left out.
    """
    count, low = gained + lost, min(gained, lost)
    terms = min(low + 1, 100 + 40 * math.isqrt(count))
    log_choose = math.lgamma(count + 1) - math.lgamma(low + 1) - math.lgamma(count - low + 1)
    k = low - np.arange(terms - 1)
    logs = log_choose - count * math.log(2) + np.concatenate([[0.0], np.cumsum(np.log(k / (count - k + 1)))])
    return min(1.0, 2 * float(np.exp(logs).sum()))


def paired_hits(scores: dict[str, DataFrame], baseline: str = "uniform") -> DataFrame:
    """Per method, the rare test trips that it detects and the baseline misses (gained), and the reverse (lost)."""
    positives = lambda method, name: scores[method].filter("label = 1").select("trip_id", (F.col("prediction") == 1).alias(name))
    base, parts = positives(baseline, "before"), []
    for method in scores:
        parts.append(positives(method, "now").join(base, "trip_id").agg(
            F.count(F.lit(1)).alias("test_positives"), F.count_if(F.col("now") & ~F.col("before")).alias("gained"),
            F.count_if(~F.col("now") & F.col("before")).alias("lost")).withColumn("sampling_method", F.lit(method)))
    rows = [(r.sampling_method, r.test_positives, r.gained, r.lost, sign_test(r.gained, r.lost))
            for r in reduce(DataFrame.unionByName, parts).collect()]
    return scores[baseline].sparkSession.createDataFrame(
        rows, "sampling_method string, test_positives long, gained long, lost long, p_value double")


def improvement_vs_baseline(comparison: DataFrame, baseline: str = "uniform") -> DataFrame:
    """Sensitivity and delay gains of each method relative to the baseline method."""
    base = comparison.filter(F.col("sampling_method") == baseline).select(
        F.col("sensitivity").alias("_s0"), F.col("mttd_hours").alias("_m0"))
    sens = F.lit(100.0) * safe_ratio(F.col("sensitivity") - F.col("_s0"), "_s0")
    mttd = F.lit(100.0) * safe_ratio(F.col("_m0") - F.col("mttd_hours"), "_m0")
    return comparison.join(F.broadcast(base), F.lit(True), "left").select(
        "sampling_method",
        sens.alias("sensitivity_improvement_pct"),
        mttd.alias("mttd_improvement_pct"),
        (sens / F.lit(100.0)).alias("effect_size"),
    )


EXPERIMENT_CONFIG = json.dumps({
    "test_share": TEST_SHARE, "seed": SEED, "target_rate": TARGET_RATE,
    "forest": {"num_trees": FOREST["numTrees"], "max_depth": FOREST["maxDepth"],
               "min_instances_per_node": FOREST["minInstancesPerNode"]},
    "features": FEATURES,
}, sort_keys=True)


def sampling_results(comparison: DataFrame, improvement: DataFrame, train_label_rate: float,
                     run_timestamp: dt.datetime) -> DataFrame:
    """One experiment result row per method in the model output layout."""
    return comparison.join(improvement, "sampling_method", "left").select(
        F.lit(run_id("IS_", run_timestamp)).alias("experiment_id"),
        ts_literal(run_timestamp).alias("experiment_timestamp"),
        "sampling_method",
        F.lit(train_label_rate).cast("double").alias("rare_event_rate"),
        F.col("train_rows").alias("sample_size"),
        F.col("sampling_method").alias("reweighting_scheme"),
        F.col("sensitivity").alias("detection_sensitivity"),
        "false_positive_rate", "mttd_hours", "mttd_improvement_pct",
        F.lit(None).cast("double").alias("p_value"),
        "effect_size",
        F.lit(EXPERIMENT_CONFIG).alias("experiment_config"),
    )


def train_label_rate(features: DataFrame, seed: int = SEED) -> float:
    row = stratified_split(features, seed=seed).filter(F.col("split") == "train").agg(
        F.avg(F.col("label").cast("double"))).first()
    value = row[0]
    return float(value) if value is not None and not math.isnan(value) else 0.0
