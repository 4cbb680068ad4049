"""What lies behind critical events: the conditions of a regression, and the share of each risk factor."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.columns import hours_between, ratio_or_zero, utc_date
from fleetrisk.operators.changepoint import AGGREGATE, LOOKBACK_DAYS
from fleetrisk.operators.dimensions import with_firmware
from fleetrisk.operators.driving_modes import mode_name
from fleetrisk.sources.tables import scratch_root

TRIP_ATTRIBUTES = ["operating_mode", "weather_condition", "road_type", "firmware_version"]
EVENT_ATTRIBUTES = ["event_type", "event_category", "fault_code"]


def regression_investigation(episodes: DataFrame, trips: DataFrame, events: DataFrame, versions: DataFrame,
                             as_of: dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """How each condition adds to the rise in critical events per trip of each regression episode.

    An episode's trips are those of its vehicle (of all for the fleet's episode) from its start through its detection,
    and the earlier ones of the lookback. One row per episode, attribute and value with critical events; the
    contributions of an attribute's values add up to the whole change. Null is a value.
    """
    scratch_root(trips.sparkSession)
    episode = ["regression_id", "owner", "regression_start_timestamp"]
    found = episodes.select("regression_id", F.col("vehicle_id").alias("owner"), "regression_start_timestamp", "detection_timestamp")
    driven = with_firmware(trips.filter(utc_date("start_timestamp") >= F.lit(as_of - dt.timedelta(days=lookback_days))), versions).select(
        "trip_id", "vehicle_id", "start_timestamp", *TRIP_ATTRIBUTES)
    known = F.col("start_timestamp") <= F.col("detection_timestamp")
    fleet = F.col("owner") == AGGREGATE
    sides = driven.join(found.filter(~fleet), (F.col("vehicle_id") == F.col("owner")) & known).unionByName(
        driven.join(F.broadcast(found.filter(fleet)), known)).select(  # a run finds one episode of the fleet at most
        *episode, "trip_id", *TRIP_ATTRIBUTES, (F.col("start_timestamp") >= F.col("regression_start_timestamp")).alias("after")).checkpoint()
    sizes = sides.groupBy(*episode).agg(F.count_if(~F.col("after")).alias("trips_before"), F.count_if("after").alias("trips_after"))
    critical = events.filter("event_severity = 'critical'").select("trip_id", *EVENT_ATTRIBUTES)
    counted = sides.join(critical, "trip_id").select(*episode, "after", F.explode(F.array(*(
        F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in TRIP_ATTRIBUTES + EVENT_ATTRIBUTES))).alias("of")).groupBy(
        *episode, "of.attribute", "of.value").agg(F.count_if(~F.col("after")).alias("events_before"), F.count_if("after").alias("events_after"))
    return counted.join(sizes, episode).select(
        "regression_id", F.col("owner").alias("vehicle_id"), "regression_start_timestamp", "attribute", "value",
        "trips_before", "trips_after", "events_before", "events_after",
        (ratio_or_zero("events_after", "trips_after") - ratio_or_zero("events_before", "trips_before")).alias("contribution"))


def _fit_rates(cells: DataFrame, place: dict[tuple[str, str | None], int], start: float) -> tuple[np.ndarray, np.ndarray]:
    """Effects that maximise the penalised likelihood, and their covariance. The first one is the common rate."""
    size = len(place) + 1

    def sums(effects: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Likelihood with its first and negated second derivatives; every partition of cells adds its own."""
        def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            value, slope, bend = np.zeros(1), np.zeros(size), np.zeros((size, size))
            for frame in frames:
                at = np.array([[0] * len(frame)] + [[place[c, v] for v in frame[c]] for c in TRIP_ATTRIBUTES], int)
                log_rate = effects[at].sum(axis=0)
                events, expected = frame["critical_events"].to_numpy(float), frame["hours"].to_numpy() * np.exp(log_rate)
                value += (events * log_rate - expected).sum()
                for i in at:
                    np.add.at(slope, i, events - expected)
                    for j in at:
                        np.add.at(bend, (i, j), expected)
            yield pd.DataFrame({"sums": [np.concatenate([value, slope, bend.ravel()]).tobytes()]})

        total = sum(np.frombuffer(r.sums) for r in cells.mapInPandas(add, "sums binary").toLocalIterator())
        shrunk = np.concatenate([[0.0], np.ones(size - 1)])
        return (total[0] - (shrunk * effects ** 2).sum() / 2, total[1:size + 1] - shrunk * effects,
                total[size + 1:].reshape(size, size) + np.diag(shrunk))

    effects = np.zeros(size)
    effects[0] = start
    value, slope, bend = sums(effects)
    while True:
        step = np.linalg.solve(bend, slope)
        if np.abs(step).max() < 1e-9:
            return effects, np.linalg.inv(bend)
        while (there := sums(effects + step))[0] < value - 1e-9 * (1 + abs(value)):  # too far
            step /= 2
        effects, (value, slope, bend) = effects + step, there


def critical_event_risk_factors(trips: DataFrame, events: DataFrame, versions: DataFrame) -> DataFrame:
    """How much each driving condition and firmware raises critical events per hour, all others being equal.

    A Poisson regression of critical events on the hours driven, with one effect per level, held back by a normal prior
    of variance 1. Trips are first summed over equal conditions. Rates are relative to the level of the same
    factor with most trips; the interval covers 95%. Null is a level. Without critical events there is no estimate.

    The levels, their effects and the square matrix of these reach Spark's driver, so factors must have few levels.
    """
    spark = trips.sparkSession
    scratch_root(spark)
    driven = trips.filter("end_timestamp > start_timestamp").select(
        "trip_id", "vehicle_id", "start_timestamp", hours_between("start_timestamp", "end_timestamp").alias("hours"),
        *(mode_name(c).alias(c) for c in TRIP_ATTRIBUTES[:3]))
    critical = events.filter("event_severity = 'critical'").groupBy("trip_id").agg(F.count(F.lit(1)).alias("critical_events"))
    sums = [F.sum(c).alias(c) for c in ("trips", "hours", "critical_events")]
    cells = with_firmware(driven, versions).join(critical, "trip_id", "left").withColumns({
        "trips": F.lit(1), "critical_events": F.coalesce("critical_events", F.lit(0))}).groupBy(*TRIP_ATTRIBUTES).agg(*sums).checkpoint()
    levels = [(c, *row) for c in TRIP_ATTRIBUTES for row in cells.groupBy(c).agg(*sums).collect()]
    place = {(factor, level): k for k, (factor, level, *_) in enumerate(levels, 1)}
    hours, happened = (sum(row[k] for row in levels if row[0] == TRIP_ATTRIBUTES[0]) for k in (3, 4))
    if happened:
        effects, covariance = _fit_rates(cells, place, np.log(happened / hours))
    rows = []
    for factor, level, count, driven_hours, critical_events in levels:
        usual = min((row for row in levels if row[0] == factor), key=lambda r: (-r[2], r[1] is None, (r[1] or "").encode()))
        ratio = [None] * 3
        if happened:
            i, j = place[factor, level], place[factor, usual[1]]
            error = np.sqrt(max(covariance[i, i] + covariance[j, j] - 2 * covariance[i, j], 0.0))
            ratio = [float(np.exp(effects[i] - effects[j] + k * 1.96 * error)) for k in (0, -1, 1)]
        rows.append((factor, level, count, driven_hours, critical_events, *ratio))
    return spark.createDataFrame(rows, "factor string, level string, trips long, hours double, critical_events long, "
                                       "rate_ratio double, lower_ci double, upper_ci double")
