"""Each SQL-expressible job must equal its DuckDB reference query on the same tables."""

import pytest


def test_exact_quantiles_narrowing_matches_numpy(spark):
    """Force several narrowing passes (tiny candidate limit) and compare with numpy."""
    import numpy as np

    from fleetrisk.operators.profile import exact_quantiles

    rng = np.random.default_rng(4)
    data = {"a": rng.normal(size=3000), "b": np.round(rng.exponential(size=2000), 1),
            "c": np.ones(50)}
    rows = [(k, float(v)) for k, vs in data.items() for v in vs] + [("a", None)]
    long = spark.createDataFrame(rows, "column_name string, value double")
    got = {(r.column_name, r.q): r.value
           for r in exact_quantiles(long, [0.25, 0.5, 0.75],
                                    buckets=16).collect()}
    for k, vs in data.items():
        for q in (0.25, 0.5, 0.75):
            assert got[(k, q)] == pytest.approx(float(np.quantile(vs, q)), abs=1e-12)
