"""Pooled medians and pairwise correlations against plain pandas."""

import numpy as np
import pandas as pd

from panelcast.operators import windows
from panelcast.operators.correlation import pairwise_correlation
from panelcast.operators.windows import pooled_median_table


def test_pooled_medians_with_ties_outliers_and_a_large_group(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"group": np.where(rng.random(3000) < 0.8, "hot", "small"), "week": rng.integers(1, 40, 3000), "x": rng.normal(5, 1, 3000)})
    rows.loc[::3, "x"] = 5.0
    rows.loc[::50, "x"] = 1e12
    rows = pd.concat([rows, pd.DataFrame({"group": "single", "week": [7], "x": [2.5]})])
    found = pooled_median_table(spark.createDataFrame(rows).selectExpr("`group`", "int(week) week", "x"), "x", ["group"], [1, 5, 30], until=45).toPandas()
    found = found.set_index(["group", "week"])
    expected = 0
    for group, part in rows.groupby("group"):
        for week in range(1, 46):
            for w in (1, 5, 30):
                frame = part.x[(part.week < week) & (part.week >= week - w)]
                if len(frame):
                    expected += 1
                    assert np.isclose(found.loc[(group, week), f"median{w}"], frame.median(), rtol=1e-12)
    assert found[["median1", "median5", "median30"]].notna().sum().sum() == expected


def test_correlation_uses_the_rows_that_both_columns_fill(spark):
    rng = np.random.default_rng(6)
    rows = pd.DataFrame(rng.normal(1e4, 1, (500, 4)), columns=["b", "a.x", "C", "d"])
    rows["d"] = rows["b"] * 2 + rng.normal(0, 0.1, 500)
    rows = rows.mask(rng.random(rows.shape) < 0.3)
    rows["constant"], rows["empty"] = 0.1, np.nan
    rows["once"] = [1.0] + [np.nan] * 499
    found = pairwise_correlation(spark.createDataFrame(rows)).toPandas()
    assert len(found) == 21 and (found.feature_a < found.feature_b).all()
    for a, b, n, r in found.itertuples(index=False):
        both = rows[[a, b]].dropna()
        assert n == len(both)
        if n < 2 or both[a].nunique() == 1 or both[b].nunique() == 1:
            assert np.isnan(r)
        else:
            assert abs(r - np.corrcoef(both[a], both[b])[0, 1]) < 1e-7


def test_correlation_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    rows = spark.range(500).selectExpr("double(id) a", "double(id % 7) b").mapInPandas(counted, "a double, b double")
    assert [r.n_rows for r in pairwise_correlation(rows).collect()] == [500]
    assert read.value == 500


def test_correlation_of_an_empty_table(spark):
    found = pairwise_correlation(spark.createDataFrame([], "x double, y int")).collect()
    assert [tuple(r) for r in found] == [("x", "y", 0, None)]


def test_pooled_statistics_of_small_and_crowded_groups(spark, monkeypatch):
    monkeypatch.setattr(windows, "CROWDED_ROWS", 1000)
    rng = np.random.default_rng(8)
    rows = pd.DataFrame({"a": rng.choice(["hot", "b", "c"], 3000, p=[0.7, 0.2, 0.1]), "b": rng.choice([1, 2, 3], 3000, p=[0.8, 0.1, 0.1])})
    rows = rows.assign(week=rng.integers(1, 40, 3000), x=rng.normal(5, 1, 3000)).mask(rng.random((3000, 4)) < [0, 0.01, 0, 0.1])
    table = spark.createDataFrame(rows).selectExpr("a", "int(nanvl(b, null)) b", "int(week) week", "nanvl(x, null) x")
    assert [tuple(r) for r in windows.crowded_groups(table, ["a", "b"]).collect()] == [("hot", 1)]
    found = windows.pooled_period_table(table, "x", ["a", "b"], [1, 5, 30], ["mean", "median"]).toPandas().set_index(["a", "b", "week"])
    assert found.index.is_unique
    for (a, b), part in rows.groupby(["a", "b"]):
        for week in part.week.unique():
            for w in (1, 5, 30):
                frame = part.x[(part.week < week) & (part.week >= week - w)]
                np.testing.assert_allclose(found.loc[(a, b, week), [f"mean{w}", f"median{w}"]].astype(float), [frame.mean(), frame.median()])
