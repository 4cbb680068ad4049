"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Every job reads the raw staging tables (and the small lookup tables) of
`data_dir`, derives what it needs with the operators, and returns a DataFrame
without collecting it. Jobs that must persist results write under the
session's shared checkpoint folder and return a summary read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.functions.columns import ts_literal
from fleetrisk.operators import (
    changepoint,
    diagnostics,
    dimensions,
    driving_modes,
    driving_time,
    extracts,
    facts,
    incidents,
    investigation,
    known_regressions,
    metrics,
    profile,
    quality,
    regressions,
    sampling,
    staging,
    survival,
    views,
)
from fleetrisk.plans import daily_run, episodes, experiments, exports, ingest, integrity, uploads, warehouse
from fleetrisk.plans import incidents as incident_store
from fleetrisk.plans.storage import append_new_keys, stored
from fleetrisk.sources.schemas import RECORD_TYPES
from fleetrisk.sources.tables import (
    DEFAULT_AS_OF,
    DEFAULT_CUTOFF,
    DEFAULT_RUN_TIMESTAMP,
    Telemetry,
    new_run_dir,
    read_table,
)

FRESHNESS_AS_OF = dt.datetime(2025, 6, 20, tzinfo=dt.timezone.utc)
DAILY_RUN_DATE = dt.date(2025, 6, 1)


def _t(spark: SparkSession, data_dir: str) -> Telemetry:
    return Telemetry(spark, data_dir, DEFAULT_RUN_TIMESTAMP)


# Staging quality -----------------------------------------------------------

def validate_staging_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected staging rows, which are also written to a quarantine table per record type."""
    tables = _t(spark, data_dir).staging()
    ingest.write_quarantine(tables, new_run_dir(spark, "validation"))
    return staging.validate_staging_records(tables)


def deduplicate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each record was kept; the deduplicated tables are written as well."""
    tables = _t(spark, data_dir).staging()
    staging.write_clean_staging(tables, new_run_dir(spark, "clean-staging"))
    return staging.deduplicate_staging(tables)


def partition_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.partition_has_rows(_t(spark, data_dir).clean_trips)


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.data_completeness(t.table("upload_manifests"), t.staging())


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_freshness(_t(spark, data_dir).staging(), FRESHNESS_AS_OF)


def incremental_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.incremental_new_rows(_t(spark, data_dir).trips, DEFAULT_CUTOFF)


# Facts and dimensions --------------------------------------------------------

def trip_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.trip_event_rollup(_t(spark, data_dir).clean_events)


def trip_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.trip_transition_counts(_t(spark, data_dir).clean_transitions)


def fact_trip_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip facts, written by date and read back."""
    return stored(spark, _t(spark, data_dir).fact_trip_safety, new_run_dir(spark, "fact-trip-safety"), ["date_key"])


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event facts, written by date and read back."""
    return stored(spark, _t(spark, data_dir).fact_events, new_run_dir(spark, "fact-events"), ["date_key"])


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_time(_t(spark, data_dir).clean_trips)


def dim_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_vehicles(_t(spark, data_dir).clean_trips, DEFAULT_RUN_TIMESTAMP)


def dim_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_drivers(_t(spark, data_dir).clean_trips, DEFAULT_RUN_TIMESTAMP)


def dim_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_event_types(_t(spark, data_dir).clean_events)


def vehicle_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle versions, written as a new snapshot of the dimension and read back."""
    versions = dimensions.vehicle_scd2_merge(read_table(spark, data_dir, "vehicle_updates"))
    return spark.read.parquet(dimensions.write_dimension_snapshot(
        versions, new_run_dir(spark, "vehicle-versions"), DEFAULT_RUN_TIMESTAMP))


# Views -------------------------------------------------------------------------

def daily_safety_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.daily_safety_summary(_t(spark, data_dir).fact_trip_safety)


def vehicle_safety_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vehicle_safety_trends(_t(spark, data_dir).fact_trip_safety)


def weekly_safety_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.weekly_safety_trends(_t(spark, data_dir).fact_trip_safety)


def vehicle_safety_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    dim = dimensions.dim_vehicles(t.clean_trips, DEFAULT_RUN_TIMESTAMP)
    return views.vehicle_safety_performance(t.fact_trip_safety, dim)


def rare_event_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return views.rare_event_analysis(t.fact_events, dimensions.dim_event_types(t.clean_events))


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return views.event_type_distribution(t.fact_events, dimensions.dim_event_types(t.clean_events))


# Metrics and profiles ----------------------------------------------------------

def safe_ride_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.safe_ride_rate(_t(spark, data_dir).fact_trip_safety)


def rare_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rare_event_rate(_t(spark, data_dir).fact_trip_safety)


def events_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.events_per_trip(_t(spark, data_dir).fact_trip_safety)


def critical_events_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.critical_events_per_trip(_t(spark, data_dir).fact_trip_safety)


def average_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return metrics.average_latency(t.fact_trip_safety, t.fact_events)


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.latency_quantiles_approx(_t(spark, data_dir).fact_events)


def approx_daily_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_daily_active_counts(_t(spark, data_dir).clean_trips)


def tag_regression_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return metrics.tag_regression_periods(t.clean_trips, t.table("regression_windows"))


def period_hazard_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    tags = metrics.tag_regression_periods(t.clean_trips, t.table("regression_windows"))
    return metrics.period_hazard_rates(t.fact_trip_safety, tags)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_profile(_t(spark, data_dir).fact_trip_safety)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return profile.category_counts(t.clean_trips, t.clean_events)


def rare_event_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rare_event_share(_t(spark, data_dir).clean_events)


# Change-point detection and regressions ---------------------------------------

def _detected(t: Telemetry) -> DataFrame:
    """Change-point summaries, written once so that later joins do not refit the series."""
    daily = changepoint.daily_hazard_series(t.fact_trip_safety, DEFAULT_AS_OF)
    return changepoint.changepoint_detect_with_checks(
        changepoint.changepoint_series(daily)).checkpoint()


def daily_hazard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return changepoint.daily_hazard_series(_t(spark, data_dir).fact_trip_safety, DEFAULT_AS_OF)


def changepoint_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return changepoint.changepoint_series(daily_hazard_series(spark, data_dir))


def changepoint_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    return changepoint.changepoint_posterior(changepoint_series(spark, data_dir))


def changepoint_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    return changepoint.changepoint_detect(changepoint_series(spark, data_dir))


def changepoint_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-point results of one run, appended to their table and written as CSV."""
    outputs = changepoint.changepoint_outputs(_detected(_t(spark, data_dir)), DEFAULT_RUN_TIMESTAMP)
    return exports.record_results(spark, outputs, "model_changepoint_outputs", new_run_dir(spark, "changepoint"))


def regression_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return changepoint.regression_verdict(_detected(_t(spark, data_dir)))


def fact_safety_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression episodes, appended to their table by vehicle and start, and read back."""
    t = _t(spark, data_dir)
    path = new_run_dir(spark, "regressions")
    episodes = regressions.fact_safety_regressions(_detected(t), t.fact_trip_safety, DEFAULT_RUN_TIMESTAMP)
    append_new_keys(spark, episodes, path, ["vehicle_id", "regression_start_timestamp"])
    return spark.read.parquet(path)


def regression_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    detected = _detected(t)
    outputs = changepoint.changepoint_outputs(detected, DEFAULT_RUN_TIMESTAMP)
    alerts = regressions.regression_alerts(outputs, detected, DEFAULT_RUN_TIMESTAMP)
    return exports.record_results(spark, alerts, "alerts", new_run_dir(spark, "alerts"))


def mean_time_to_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressions.mean_time_to_detection(fact_safety_regressions(spark, data_dir))


def safety_regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    episodes = regressions.fact_safety_regressions(_detected(t), t.fact_trip_safety,
                                                   DEFAULT_RUN_TIMESTAMP)
    dim = dimensions.dim_vehicles(t.clean_trips, DEFAULT_RUN_TIMESTAMP)
    return regressions.safety_regression_summary(episodes, dim)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return regressions.threshold_alerts(t.fact_trip_safety, t.table("upload_manifests"),
                                        t.staging(), t.table("metric_targets"))


def rare_event_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressions.rare_event_spike_alerts(_t(spark, data_dir).fact_trip_safety)


# Survival ------------------------------------------------------------------------

def survival_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.survival_cohort(_t(spark, data_dir).fact_trip_safety, DEFAULT_AS_OF)


def weibull_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.weibull_log_likelihood(survival_cohort(spark, data_dir))


def weibull_pooled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.weibull_pooled_fit(survival_cohort(spark, data_dir))


# Rare-event sampling experiment ------------------------------------------------------

def rare_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.rare_event_features(_t(spark, data_dir).fact_trip_safety, DEFAULT_AS_OF)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features written once, as weights, splits and forests read them several times."""
    return rare_event_features(spark, data_dir).checkpoint()


def weights_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.weights_stratified(_features(spark, data_dir))


def rare_event_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    model = sampling.fit_propensity(features)
    sampling.save_model(model, new_run_dir(spark, "propensity-model"))
    return sampling.rare_event_propensity(features, model=model)


def weights_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.weights_importance(rare_event_propensity(spark, data_dir))


def weights_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    model = sampling.fit_propensity(features)
    importance = sampling.weights_importance(sampling.rare_event_propensity(features, model=model))
    return sampling.weights_adaptive(sampling.weights_stratified(features), importance)


def weighted_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    weights = sampling.weights_stratified(features).select("trip_id", "weight_stratified")
    return sampling.weighted_resample(features.join(weights, "trip_id"), "weight_stratified")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_split(_features(spark, data_dir)).select("trip_id", "label", "split")


def rare_event_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    split = sampling.stratified_split(_features(spark, data_dir)).checkpoint()
    return sampling.rare_event_detector(split, "stratified")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return rare_event_detector(spark, data_dir).checkpoint()


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.confusion_metrics(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.roc_auc(_scored(spark, data_dir))


def first_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.first_detection_delay(_scored(spark, data_dir))


def compare_sampling_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.compare_sampling_methods(_features(spark, data_dir)).checkpoint()


def improvement_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.improvement_vs_baseline(compare_sampling_methods(spark, data_dir))


def sampling_results(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    comparison = sampling.compare_sampling_methods(features).checkpoint()
    improvement = sampling.improvement_vs_baseline(comparison)
    rate = sampling.train_label_rate(features)
    results = sampling.sampling_results(comparison, improvement, rate, DEFAULT_RUN_TIMESTAMP)
    return exports.record_results(spark, results, "model_importance_sampling_results", new_run_dir(spark, "sampling"))


EXPERIMENT_DATES = [dt.date(2025, 5, 11), dt.date(2025, 5, 18), dt.date(2025, 5, 25), DEFAULT_AS_OF]


def sampling_experiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment's results on four run dates, a week apart."""
    return experiments.sampling_experiment_history(
        spark, fact_trip_safety(spark, data_dir), new_run_dir(spark, "experiments"), EXPERIMENT_DATES)


# Dashboard extracts ----------------------------------------------------------------

def extract_fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.extract_fleet_overview(_t(spark, data_dir).fact_trip_safety)


def extract_rare_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.extract_rare_events(_t(spark, data_dir).fact_events)


def extract_changepoint_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    series = changepoint.changepoint_series(
        changepoint.daily_hazard_series(t.fact_trip_safety, DEFAULT_AS_OF))
    fleet = series.filter("series_id = 'AGGREGATE'")
    return extracts.extract_changepoint_timeline(fleet, changepoint.changepoint_detect(fleet))


def extract_mttd_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.extract_mttd_comparison(sampling_results(spark, data_dir))


def extract_vehicle_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    current = dimensions.current_vehicle_versions(t.table("vehicle_updates"))
    return extracts.extract_vehicle_details(t.fact_trip_safety, current)


def export_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = {
        "extract_fleet_overview": extract_fleet_overview(spark, data_dir),
        "extract_rare_events": extract_rare_events(spark, data_dir),
        "extract_changepoint_timeline": extract_changepoint_timeline(spark, data_dir),
        "extract_mttd_comparison": extract_mttd_comparison(spark, data_dir),
        "extract_vehicle_details": extract_vehicle_details(spark, data_dir),
    }
    return extracts.export_dashboard_extracts(spark, frames, new_run_dir(spark, "extracts"),
                                              DEFAULT_RUN_TIMESTAMP)


# Loading and publishing ------------------------------------------------------------------

INGEST_RUN_DATE = dt.date(2025, 3, 10)


def ingest_daily_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "ingest")
    return ingest.ingest_daily_folder(spark, _t(spark, data_dir).staging(), root, INGEST_RUN_DATE)


def export_staging_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_staging_jsonl(spark, _t(spark, data_dir).staging(),
                                        new_run_dir(spark, "jsonl"))


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "warehouse")
    return warehouse.load_star_schema(spark, _t(spark, data_dir).staging(), root,
                                      DEFAULT_RUN_TIMESTAMP)


def rebuild_late_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from the uploads seen before the cutoff, then rebuild what later ones touch."""
    staging_all = _t(spark, data_dir).staging()
    early = {k: v.filter(F.col("ingestion_timestamp") < ts_literal(DEFAULT_CUTOFF))
             for k, v in staging_all.items()}
    root = new_run_dir(spark, "rebuild")
    warehouse.load_star_schema(spark, early, root, DEFAULT_RUN_TIMESTAMP).collect()
    return warehouse.rebuild_late_partitions(spark, staging_all, root, DEFAULT_CUTOFF,
                                             DEFAULT_RUN_TIMESTAMP)


def _survival(spark: SparkSession, data_dir: str):
    cohort = survival_cohort(spark, data_dir).checkpoint()
    fit = survival.fit_survival_posterior(cohort)
    return fit, survival.vehicle_summaries(fit).checkpoint()


def survival_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, summaries = _survival(spark, data_dir)
    return survival.survival_posterior(fit, summaries)


def hazard_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, summaries = _survival(spark, data_dir)
    return survival.hazard_curve(fit, summaries)


def time_to_event(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, summaries = _survival(spark, data_dir)
    return survival.time_to_event(fit, summaries)


def survival_predictive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    _, summaries = _survival(spark, data_dir)
    return survival.survival_predictive_check(summaries)


def survival_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, summaries = _survival(spark, data_dir)
    outputs = survival.survival_outputs(fit, summaries, DEFAULT_RUN_TIMESTAMP)
    return exports.record_results(spark, outputs, "model_survival_outputs", new_run_dir(spark, "survival"))


def posterior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sd, 94% HDI, MCSE, bulk/tail ESS and R-hat of draws from the survival posterior."""
    cohort = survival_cohort(spark, data_dir).checkpoint()
    fit = survival.fit_survival_posterior(cohort)
    return diagnostics.posterior_summary(survival.posterior_draws(fit))


def convergence_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.convergence_grade(posterior_summary(spark, data_dir))


# Publishing and the daily run -------------------------------------------------------

def publish_model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one run's result and alert CSVs, publish them, then publish them again."""
    results = daily_run.model_results(fact_trip_safety(spark, data_dir), DEFAULT_AS_OF, DEFAULT_RUN_TIMESTAMP)
    root = new_run_dir(spark, "publish")
    paths = daily_run.write_result_files(results, root)
    first = exports.publish_model_results(spark, paths, root).checkpoint()
    exports.publish_model_results(spark, paths, root).collect()
    return first


def daily_safety_run(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "daily")
    return daily_run.daily_safety_run(spark, _t(spark, data_dir).staging(),
                                      {name: _t(spark, data_dir).table(name) for name in (
                                          "vehicle_updates", "upload_manifests",
                                          "metric_targets", "regression_windows")},
                                      root, DAILY_RUN_DATE)


# Added reports -----------------------------------------------------------------------

def driver_safety_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return views.driver_safety_performance(
        t.fact_trip_safety, dimensions.dim_drivers(t.clean_trips, DEFAULT_RUN_TIMESTAMP))


def upload_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.upload_delay_profile(_t(spark, data_dir).staging())


# Known regressions, driving modes and firmware ------------------------------------------

FIRST_RUN_DATE = dt.date(2025, 3, 3)


def _affected(t: Telemetry) -> DataFrame:
    versions = dimensions.vehicle_scd2_merge(t.table("vehicle_updates"))
    return known_regressions.affected_vehicles(t.table("known_regressions"), versions, FIRST_RUN_DATE, DEFAULT_AS_OF)


def mode_hazard_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return driving_modes.mode_hazard_rates(t.clean_trips, t.clean_transitions, t.clean_events)


def dim_event_types_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_event_types_unique(_t(spark, data_dir).clean_events)


def survival_by_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return survival.survival_by_firmware(
        t.fact_trip_safety, dimensions.vehicle_scd2_merge(t.table("vehicle_updates")), DEFAULT_AS_OF)


def vehicle_changepoint_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return known_regressions.vehicle_changepoint_sensitivity(_detected(t), _affected(t), t.table("regression_windows"))


def detection_delay_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection of each known regression by daily runs over the whole span of the data."""
    t = _t(spark, data_dir)
    daily = changepoint.daily_hazard_series(
        t.fact_trip_safety, DEFAULT_AS_OF, (DEFAULT_AS_OF - FIRST_RUN_DATE).days + changepoint.LOOKBACK_DAYS)
    return known_regressions.detection_delay_replay(
        daily, _affected(t), t.table("regression_windows"), FIRST_RUN_DATE, DEFAULT_AS_OF)


def resolve_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the regression episodes of the data, then close those whose hazard has fallen again."""
    return episodes.resolved_episodes(
        spark, fact_trip_safety(spark, data_dir), new_run_dir(spark, "episodes"), DEFAULT_AS_OF, DEFAULT_RUN_TIMESTAMP).select(
        "regression_id", "vehicle_id", "regression_start_timestamp", "regression_end_timestamp",
        "regression_duration_hours", "is_resolved", "resolution_timestamp")


def load_upload_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging tables as uploads in both formats, and load each into staging tables of its own."""
    root, found = new_run_dir(spark, "uploads"), []
    for name, write in (("jsonl", exports.write_jsonl), ("csv", uploads.write_csv)):
        for table, rows in _t(spark, data_dir).staging().items():
            write(rows, f"{root}/{name}/{RECORD_TYPES[table]}")
        found.append(uploads.load_upload_directory(spark, f"{root}/{name}", f"{root}/{name}-loaded").select(
            F.lit(name).alias("format"), "record_type", "rows_loaded", "rows_rejected"))
    return found[0].unionByName(found[1])


def hours_to_critical_event(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return driving_time.hours_to_critical_event(t.clean_trips, t.clean_events)


def warehouse_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, then check its keys and references."""
    root = new_run_dir(spark, "warehouse")
    warehouse.load_star_schema(spark, _t(spark, data_dir).staging(), root, DEFAULT_RUN_TIMESTAMP)
    return integrity.warehouse_integrity_checks(
        {name: spark.read.parquet(path) for name, path in warehouse.star_paths(root).items()})


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of all threshold and rare-event alerts, stored with their notifications."""
    t = _t(spark, data_dir)
    facts = fact_trip_safety(spark, data_dir)
    judged = incidents.judged_days(
        regressions.judged_targets(facts, t.table("upload_manifests"), t.staging(), t.table("metric_targets")),
        regressions.judged_rare_days(facts))
    return incident_store.record_incidents(spark, judged, new_run_dir(spark, "incidents"))


def regression_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    episodes = regressions.fact_safety_regressions(_detected(t), t.fact_trip_safety, DEFAULT_RUN_TIMESTAMP)
    return investigation.regression_investigation(
        episodes, t.clean_trips, t.clean_events, dimensions.vehicle_scd2_merge(t.table("vehicle_updates")), DEFAULT_AS_OF)


def critical_event_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return investigation.critical_event_risk_factors(
        t.clean_trips, t.clean_events, dimensions.vehicle_scd2_merge(t.table("vehicle_updates")))
