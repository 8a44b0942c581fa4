"""Rolling features of several key sets against plain pandas, and the exchanges that they need."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import windows
from panelcast.operators.grids import Feature, history_features
from panelcast.operators.windows import lag_value

KEY_SETS = [("center_id", "meal_id"), ("center_id",), ("center_id", "category"), ("meal_id",)]
FEATURES = [Feature(keys, stat, w) for keys in KEY_SETS for stat in ("mean", "median") for w in (3, 30)]


def panel() -> pd.DataFrame:
    rng = np.random.default_rng(9)
    rows = pd.DataFrame({"id": np.arange(2000), "week": rng.integers(1, 40, 2000), "center_id": rng.choice([1, 2, 3], 2000, p=[0.6, 0.3, 0.1])})
    rows["meal_id"] = rng.integers(1, 9, 2000)
    rows["category"] = (rows.meal_id % 3).where(rows.meal_id != 8)
    return rows.assign(_x=pd.Series(rng.normal(5, 1, 2000)).mask(rng.random(2000) < 0.1))


def on_spark(spark, rows: pd.DataFrame):
    types = "id", "int(week) week", "center_id", "meal_id", "int(nanvl(category, null)) category", "nanvl(_x, null) _x", "id % 5 > 0 labelled"
    return spark.createDataFrame(rows).selectExpr(*types)


@pytest.mark.parametrize("crowded_rows", [50_000, 900])
def test_features_of_all_key_sets(spark, monkeypatch, crowded_rows):
    monkeypatch.setattr(windows, "CROWDED_ROWS", crowded_rows)
    rows = panel()
    table = on_spark(spark, rows)
    steps = {"previous": lag_value("id", ["center_id", "meal_id"])}
    found = history_features(table, FEATURES, pooled_rows=table.filter("labelled"), apart=["labelled"], steps=steps).toPandas().set_index("id").sort_index()
    ordered = rows.sort_values(["week", "id"])
    previous = ordered.groupby(["center_id", "meal_id"]).id.shift(1).sort_index()
    np.testing.assert_array_equal(found.previous.astype(float), previous)
    labelled = ordered[ordered.id % 5 > 0]
    for f in FEATURES:
        expected = {}
        for _, part in labelled.groupby(list(f.keys)):
            for place, row in enumerate(part.itertuples()):
                earlier = part._x.iloc[max(0, place - f.window) : place] if f.keys == KEY_SETS[0] else part._x[(part.week < row.week) & (part.week >= row.week - f.window)]
                expected[row.id] = getattr(earlier, f.stat)()
        np.testing.assert_allclose(found.loc[labelled.id, f.name].astype(float), labelled.id.map(expected), err_msg=f.name)


def test_key_sets_within_a_center_share_one_exchange(spark):
    inner = [f for f in FEATURES if f.keys[0] == "center_id"]
    ready = history_features(on_spark(spark, panel()), inner).select(F.count("*"), *[F.sum(f.name) for f in inner])
    plan = ready._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
