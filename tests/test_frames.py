"""Rolling statistics of series against plain pandas."""

import numpy as np
import pandas as pd

from panelcast.operators.windows import rolling_rows

STATS = ["mean", "median", "std", "min", "max"]


def test_rolling_rows_over_many_batches(spark):
    rng = np.random.default_rng(7)
    rows = pd.DataFrame({"series": np.where(rng.random(3000) < 0.6, -1, rng.integers(0, 60, 3000)), "id": np.arange(3000), "x": rng.normal(5, 1, 3000)})
    rows.loc[rows.series == 3, "x"] = 0.1
    table = spark.createDataFrame(rows).selectExpr("nullif(series, 5) series", "id", "if(id % 7 = 0, null, x) x")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        ready = rolling_rows(table, "x", ["series"], [1, 5, 120], STATS, order=["id"])
        assert "collect_list" not in ready._jdf.queryExecution().toString()
        found = ready.toPandas().set_index("id").sort_index()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    rows.loc[::7, "x"] = np.nan
    assert len(found) == len(rows)
    for w in (1, 5, 120):
        for stat in STATS:
            expected = rows.groupby("series").x.transform(lambda x: getattr(x.rolling(w, min_periods=1), stat)().shift(1))
            np.testing.assert_allclose(found[f"{stat}{w}"], expected, atol=1e-7)
    assert (found.std5[rows.series == 3].dropna() == 0).all()
