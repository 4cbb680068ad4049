"""Persistent jobs: reruns change nothing, rebuilds equal full builds, files round-trip."""

import datetime as dt
import os
import tempfile
from fleetrisk.sources.schemas import SOURCE_TABLES

CUTOFF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def _rows(df, drop=()):
    cols = [c for c in sorted(df.columns) if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_ensure_tables_creates_once(spark):
    from fleetrisk.plans.storage import ensure_tables
    from fleetrisk.sources.schemas import RESULT_TABLES

    root = tempfile.mkdtemp(prefix="tables-")
    assert sorted(ensure_tables(spark, root, RESULT_TABLES)) == sorted(RESULT_TABLES)
    assert ensure_tables(spark, root, RESULT_TABLES) == []
    assert spark.read.parquet(os.path.join(root, "alerts")).columns[0] == "alert_id"


def test_quartiles_of_mostly_equal_values(spark):
    from fleetrisk.operators.profile import exact_quantiles

    values = {"zeros": [0.0] * 50 + [1.0] * 5, "wide": [-1e308, 0.0, 5e-324, 1.0, 1e308],
              "spread": [float(k * k % 9973) for k in range(20_000)]}
    rows = spark.createDataFrame([(n, v) for n, vs in values.items() for v in vs], "column_name string, value double")
    got = {(r.column_name, r.q): r.value for r in exact_quantiles(rows, [0.25, 0.5, 0.75], buckets=8).collect()}
    for name, vs in values.items():
        for q in (0.25, 0.5, 0.75):
            at = q * (len(vs) - 1)
            low, high = sorted(vs)[int(at)], sorted(vs)[-int(-at // 1)]
            assert got[name, q] == low + (high - low) * (at - int(at))
