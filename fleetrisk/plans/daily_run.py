"""The daily safety job: ingest, gate, rebuild facts, run the models, alert and publish.

Every step is idempotent (ledger-guarded ingestion, key-guarded inserts,
partition overwrites, batch-keyed result files and key-guarded publishing),
so a rerun, or a restart after a failure at any step, ends in the state of one
clean run. Models read the fact tables back from the warehouse, so their date
filters prune partitions instead of recomputing facts from staging.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.functions.columns import ts_literal
from fleetrisk.operators import changepoint, dimensions, regressions, sampling, survival
from fleetrisk.operators.quality import day_has_trips, landing_date
from fleetrisk.operators.staging import clean_rows
from fleetrisk.plans import exports, ingest, warehouse
from fleetrisk.plans.episodes import update_episodes
from fleetrisk.plans.storage import current_path, read_or_none, row_counts
from fleetrisk.session import side_by_side
from fleetrisk.sources.schemas import ALERTS
from fleetrisk.sources.tables import scratch_root


def to_alert_rows(df: DataFrame) -> DataFrame:
    """Fill the alerts layout: columns a source lacks are null."""
    present = set(df.columns)
    cols = []
    for part in ALERTS.split(", "):
        name, kind = part.split()[0], part.split()[1]
        cols.append(F.col(name).cast(kind) if name in present else F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def threshold_alert_rows(alerts: DataFrame, run_timestamp: dt.datetime) -> DataFrame:
    """Threshold alerts in the alerts layout, with an id made of rule, date and vehicle."""
    ident = F.concat_ws("_", F.lit("THR"), F.col("rule_id").cast("string"),
                        F.date_format("date_key", "yyyyMMdd"),
                        F.coalesce(F.col("vehicle_id"), F.lit("FLEET")))
    return to_alert_rows(alerts.select(
        ident.alias("alert_id"), ts_literal(run_timestamp).alias("alert_timestamp"),
        "alert_type", "severity", "vehicle_id", "alert_metric", "alert_value", "alert_threshold",
        F.lit(False).alias("is_acknowledged"), F.lit(False).alias("is_resolved"),
        F.lit(False).alias("notification_sent"),
        F.concat(F.col("alert_metric"), F.lit(" outside target on "),
                 F.col("date_key").cast("string")).alias("alert_message")))


def spike_alert_rows(spikes: DataFrame, run_timestamp: dt.datetime) -> DataFrame:
    ident = F.concat(F.lit("SPIKE_"), F.date_format("date_key", "yyyyMMdd"))
    return to_alert_rows(spikes.select(
        ident.alias("alert_id"), ts_literal(run_timestamp).alias("alert_timestamp"),
        "alert_type", F.lit("warning").alias("severity"),
        F.lit("rare_events").alias("alert_metric"),
        F.col("rare_events").cast("double").alias("alert_value"),
        F.col("threshold").alias("alert_threshold"),
        F.lit(False).alias("is_acknowledged"), F.lit(False).alias("is_resolved"),
        F.lit(False).alias("notification_sent"),
        F.concat(F.lit("Rare-event spike on "), F.col("date_key").cast("string")).alias(
            "alert_message")))


def model_results(facts: DataFrame, as_of: dt.date, run_timestamp: dt.datetime
                  ) -> dict[str, DataFrame]:
    """The run's change-point, survival and sampling results and regression alerts."""
    scratch_root(facts.sparkSession)

    def changes() -> tuple[DataFrame, ...]:
        series = changepoint.changepoint_series(changepoint.daily_hazard_series(facts, as_of))
        detected = changepoint.changepoint_detect_with_checks(series).checkpoint()
        return detected, changepoint.changepoint_outputs(detected, run_timestamp)

    def survival_rows() -> DataFrame:
        fit = survival.fit_survival_posterior(survival.survival_cohort(facts, as_of).checkpoint())
        return survival.survival_outputs(fit, survival.vehicle_summaries(fit), run_timestamp)

    def experiment() -> DataFrame:
        features = sampling.rare_event_features(facts, as_of).checkpoint()
        comparison = sampling.compare_sampling_methods(features).checkpoint()
        return sampling.sampling_results(comparison, sampling.improvement_vs_baseline(comparison),
                                         sampling.train_label_rate(features), run_timestamp)

    (detected, cp_out), surv_out, results = side_by_side(
        facts.sparkSession, lambda model: model(), [changes, survival_rows, experiment])
    alerts = to_alert_rows(regressions.regression_alerts(cp_out, detected, run_timestamp))
    return {
        "model_changepoint_outputs": cp_out,
        "model_survival_outputs": surv_out,
        "model_importance_sampling_results": results,
        "alerts": alerts,
        "_detected": detected,
    }


def write_result_files(results: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each result table of the run as a CSV folder with a header."""
    paths = {}
    for table, df in results.items():
        if table.startswith("_"):
            continue
        path = os.path.join(root, "results", table)
        exports.write_results_csv(df, path)
        paths[table] = path
    return paths


def ingest_up_to(spark: SparkSession, landed: dict[str, DataFrame], root: str,
                 last_day: dt.date) -> None:
    """Ingest, in one pass, every file in landing folders up to last_day that is not yet in the ledger."""
    days = reduce(lambda a, b: a.unionByName(b), [
        df.select(landing_date().alias("d")) for df in landed.values()]).filter(
        F.col("d").isNotNull() & (F.col("d") <= F.lit(last_day))).distinct()
    ingest.ingest_landing_days(spark, landed, root, sorted(r.d for r in days.collect())).collect()


def build_facts(spark: SparkSession, staging: dict[str, DataFrame], root: str, run_timestamp: dt.datetime) -> None:
    """Load the star schema, and build anew what files that the facts don't know yet change in it.

    The files are noted once the facts hold them. So those of a run that failed, and files that arrive late in an
    old landing folder, are applied by the next run whatever their ingestion times are.
    """
    noted = os.path.join(root, "built_files")
    files = reduce(DataFrame.union, (df.select("source_file") for df in staging.values())).distinct().checkpoint()
    built = read_or_none(spark, noted, "source_file string")
    built = spark.createDataFrame([], "source_file string") if built is None else built.distinct().checkpoint()
    new = files.join(built, "source_file", "left_anti")
    first_load = read_or_none(spark, os.path.join(root, "fact_trip_safety")) is None
    if not first_load and new.isEmpty():
        return
    star = warehouse.build_star(staging, run_timestamp)
    star |= {name: star[name].checkpoint() for name in ("fact_trip_safety", "fact_events")}
    warehouse.load_star_schema(spark, staging, root, run_timestamp, star).collect()
    if not first_load:
        warehouse.rebuild_late_partitions(spark, staging, root, None, run_timestamp, built, star).collect()
    new.write.mode("append").parquet(noted)


def daily_safety_run(spark: SparkSession, landed: dict[str, DataFrame],
                     lookups: dict[str, DataFrame], root: str, run_date: dt.date) -> DataFrame:
    """Run the whole daily job for run_date into the warehouse at root."""
    run_timestamp = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(),
                                        tzinfo=dt.timezone.utc)
    # A day's trips are uploaded from the next day on, so the run reads landing
    # folders through the day after run_date.
    ingest_up_to(spark, landed, root, run_date + dt.timedelta(days=1))
    staging = ingest.staging_tables(spark, root)
    if not day_has_trips(clean_rows(staging["staging_trips"], "staging_trips"), run_date):
        return spark.createDataFrame([], "table_name string, row_count long")

    build_facts(spark, staging, root, run_timestamp)
    versions = dimensions.vehicle_scd2_merge(lookups["vehicle_updates"])
    dimensions.write_dimension_snapshot(versions, os.path.join(root, "dim_vehicle_versions"),
                                        run_timestamp)

    facts = spark.read.parquet(os.path.join(root, "fact_trip_safety"))
    results = model_results(facts, run_date, run_timestamp)
    episodes_path = os.path.join(root, "fact_safety_regressions")
    update_episodes(spark, facts, episodes_path, run_date, run_timestamp)

    # completeness counts all delivered records, valid or not
    delivered = {table: df.filter(landing_date() <= F.lit(run_date + dt.timedelta(days=1)))
                 for table, df in landed.items()}
    threshold = regressions.threshold_alerts(facts, lookups["upload_manifests"], delivered,
                                             lookups["metric_targets"])
    spikes = regressions.rare_event_spike_alerts(facts)
    results["alerts"] = results["alerts"].unionByName(
        threshold_alert_rows(threshold, run_timestamp)).unionByName(
        spike_alert_rows(spikes, run_timestamp))

    run_dir = os.path.join(root, "runs", run_date.isoformat())
    paths = write_result_files(results, run_dir)
    exports.publish_model_results(spark, paths, root).collect()

    tables = {name: os.path.join(root, name) for name in (
        "dim_time", "dim_vehicles", "dim_drivers", "dim_event_types", "fact_trip_safety",
        "fact_events", "model_changepoint_outputs",
        "model_survival_outputs", "model_importance_sampling_results", "alerts")}
    return row_counts(spark, tables | {"fact_safety_regressions": current_path(spark, episodes_path)})
