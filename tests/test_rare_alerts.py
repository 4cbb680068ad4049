"""The rare-event stream counts on after an event with a wrong date."""

import datetime as dt

from fleetrisk.sources.schemas import STAGING_EVENTS, column_names
from fleetrisk.streaming.common import run_until_caught_up
from fleetrisk.streaming.rare_alerts import current_rare_alerts, start_rare_event_alerts


def test_event_dated_far_ahead_drops_nothing(spark, tmp_path):
    # made-up events; each file is one micro-batch
    day = lambda k: dt.datetime(2025, 3, 3, 10, 30) + dt.timedelta(days=k)
    files = [[("a", day(0), day(1)), ("wrong", dt.datetime(2099, 1, 1), day(1))], [("b", day(2), day(3))], [("c", day(3), day(4)), ("a", day(0), day(4))],
             [("d", day(4), day(5)), ("e", day(4), day(5))]]
    start = lambda: start_rare_event_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state")
    for rows in files:
        filled = [{"event_id": i, "trip_id": "t", "vehicle_id": "v", "event_timestamp": at, "event_type": "RARE_X", "ingestion_timestamp": seen}
                  for i, at, seen in rows]
        spark.createDataFrame([tuple(r.get(c) for c in column_names(STAGING_EVENTS)) for r in filled], STAGING_EVENTS).coalesce(
            1).write.mode("append").parquet(f"{tmp_path}/in")
        run_until_caught_up(start())
    got = {r.window_start: r.rare_events for r in current_rare_alerts(spark, f"{tmp_path}/out").collect()}
    hour = lambda at: at.replace(minute=0)
    assert got == {hour(day(0)): 1, dt.datetime(2099, 1, 1): 1, hour(day(2)): 1, hour(day(3)): 1, hour(day(4)): 2}
