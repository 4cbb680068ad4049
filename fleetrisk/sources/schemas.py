"""Fixed schemas of the staging, warehouse, model output and alert tables.

Readers always pass these schemas, so no file schema is inferred and only the
referenced columns reach the scans.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

STAGING_TRIPS = (
    "trip_id STRING, vehicle_id STRING, driver_id STRING, start_timestamp TIMESTAMP, "
    "end_timestamp TIMESTAMP, start_location_lat DOUBLE, start_location_lon DOUBLE, "
    "end_location_lat DOUBLE, end_location_lon DOUBLE, trip_distance_km DOUBLE, "
    "trip_duration_seconds BIGINT, operating_mode STRING, weather_condition STRING, "
    "road_type STRING, ingestion_timestamp TIMESTAMP, source_file STRING, raw_data STRING"
)

STAGING_EVENTS = (
    "event_id STRING, trip_id STRING, vehicle_id STRING, event_timestamp TIMESTAMP, "
    "event_type STRING, event_severity STRING, event_category STRING, event_subcategory STRING, "
    "event_description STRING, intervention_type STRING, fault_code STRING, latency_ms DOUBLE, "
    "confidence_score DOUBLE, sensor_data STRING, metadata STRING, ingestion_timestamp TIMESTAMP, "
    "source_file STRING"
)

STAGING_MODE_TRANSITIONS = (
    "transition_id STRING, trip_id STRING, vehicle_id STRING, transition_timestamp TIMESTAMP, "
    "from_mode STRING, to_mode STRING, transition_reason STRING, "
    "transition_duration_seconds DOUBLE, context_data STRING, ingestion_timestamp TIMESTAMP, "
    "source_file STRING"
)

VEHICLE_UPDATES = (
    "vehicle_id STRING, effective_timestamp TIMESTAMP, vehicle_model STRING, vehicle_year BIGINT, "
    "firmware_version STRING, hardware_config STRING, recorded_at TIMESTAMP"
)

UPLOAD_MANIFESTS = (
    "source_file STRING, record_type STRING, declared_records BIGINT, delivered_at TIMESTAMP, "
    "gateway_id STRING, checksum STRING"
)

METRIC_TARGETS = (
    "rule_id BIGINT, metric STRING, grain STRING, comparator STRING, threshold DOUBLE, "
    "severity STRING, enabled BOOLEAN"
)

REGRESSION_WINDOWS = (
    "window_id BIGINT, label STRING, start_timestamp TIMESTAMP, end_timestamp TIMESTAMP, "
    "hazard_multiplier DOUBLE"
)

MODEL_CHANGEPOINT_OUTPUTS = (
    "model_run_id STRING, model_run_timestamp TIMESTAMP, vehicle_id STRING, date_key DATE, "
    "changepoint_detected BOOLEAN, changepoint_timestamp TIMESTAMP, changepoint_probability DOUBLE, "
    "pre_change_hazard_rate DOUBLE, post_change_hazard_rate DOUBLE, hazard_ratio DOUBLE, "
    "hazard_ratio_lower_ci DOUBLE, hazard_ratio_upper_ci DOUBLE, convergence_flag BOOLEAN, "
    "rhat_max DOUBLE, model_version STRING, hyperparameters STRING"
)

MODEL_SURVIVAL_OUTPUTS = (
    "model_run_id STRING, model_run_timestamp TIMESTAMP, vehicle_id STRING, date_key DATE, "
    "baseline_hazard_rate DOUBLE, hazard_rate_lower_ci DOUBLE, hazard_rate_upper_ci DOUBLE, "
    "predicted_time_to_event_hours DOUBLE, predicted_time_lower_ci DOUBLE, "
    "predicted_time_upper_ci DOUBLE, convergence_flag BOOLEAN, rhat_max DOUBLE, "
    "effective_sample_size BIGINT, model_version STRING, hyperparameters STRING"
)

MODEL_IMPORTANCE_SAMPLING_RESULTS = (
    "experiment_id STRING, experiment_timestamp TIMESTAMP, sampling_method STRING, "
    "rare_event_rate DOUBLE, sample_size BIGINT, reweighting_scheme STRING, "
    "detection_sensitivity DOUBLE, false_positive_rate DOUBLE, mttd_hours DOUBLE, "
    "mttd_improvement_pct DOUBLE, p_value DOUBLE, effect_size DOUBLE, experiment_config STRING"
)

ALERTS = (
    "alert_id STRING, alert_timestamp TIMESTAMP, alert_type STRING, severity STRING, "
    "vehicle_id STRING, trip_id STRING, event_id STRING, regression_id STRING, "
    "alert_message STRING, alert_metric STRING, alert_value DOUBLE, alert_threshold DOUBLE, "
    "is_acknowledged BOOLEAN, acknowledged_by STRING, acknowledged_timestamp TIMESTAMP, "
    "is_resolved BOOLEAN, resolved_timestamp TIMESTAMP, source_model_run_id STRING, "
    "notification_sent BOOLEAN"
)

FACT_SAFETY_REGRESSIONS = (
    "regression_id STRING, vehicle_id STRING, date_key DATE, regression_start_timestamp TIMESTAMP, "
    "regression_end_timestamp TIMESTAMP, regression_duration_hours DOUBLE, "
    "detection_timestamp TIMESTAMP, mttd_hours DOUBLE, detection_method STRING, "
    "baseline_hazard_rate DOUBLE, regression_hazard_rate DOUBLE, hazard_ratio DOUBLE, "
    "affected_trips BIGINT, affected_events BIGINT, is_resolved BOOLEAN, "
    "resolution_timestamp TIMESTAMP, load_timestamp TIMESTAMP"
)

KNOWN_REGRESSIONS = (
    "report_id BIGINT, vehicle_id STRING, firmware_version STRING, start_timestamp TIMESTAMP, "
    "end_timestamp TIMESTAMP, label STRING"
)

SOURCE_TABLES = {
    "staging_trips": STAGING_TRIPS,
    "staging_events": STAGING_EVENTS,
    "staging_mode_transitions": STAGING_MODE_TRANSITIONS,
    "vehicle_updates": VEHICLE_UPDATES,
    "upload_manifests": UPLOAD_MANIFESTS,
    "metric_targets": METRIC_TARGETS,
    "regression_windows": REGRESSION_WINDOWS,
    "known_regressions": KNOWN_REGRESSIONS,
}

RESULT_TABLES = {
    "model_changepoint_outputs": MODEL_CHANGEPOINT_OUTPUTS,
    "model_survival_outputs": MODEL_SURVIVAL_OUTPUTS,
    "model_importance_sampling_results": MODEL_IMPORTANCE_SAMPLING_RESULTS,
    "alerts": ALERTS,
}

# Columns that must be non-null for a staging record to load, in reporting order.
REQUIRED_COLUMNS = {
    "staging_trips": ["trip_id", "vehicle_id", "start_timestamp", "ingestion_timestamp"],
    "staging_events": [
        "event_id", "trip_id", "vehicle_id", "event_timestamp", "event_type", "ingestion_timestamp",
    ],
    "staging_mode_transitions": [
        "transition_id", "trip_id", "vehicle_id", "transition_timestamp", "from_mode", "to_mode",
        "ingestion_timestamp",
    ],
}

ID_COLUMNS = {
    "staging_trips": "trip_id",
    "staging_events": "event_id",
    "staging_mode_transitions": "transition_id",
}

RECORD_TYPES = {
    "staging_trips": "trips",
    "staging_events": "events",
    "staging_mode_transitions": "transitions",
}

TIMESTAMP_OF = {
    "staging_trips": "start_timestamp",
    "staging_events": "event_timestamp",
    "staging_mode_transitions": "transition_timestamp",
}


def struct_type(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL schema string (no nested types)."""
    return [part.strip().split()[0] for part in ddl.split(",")]


# Free-text and JSON payload columns; they are read only when a job asks for them.
PAYLOAD_COLUMNS = {"raw_data", "event_description", "sensor_data", "metadata", "context_data"}
