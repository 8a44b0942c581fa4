"""Approximate summaries checked against the exact values they approximate.

A quantile estimate is right when it is one of the group's values and its
rank lies within max(1, ceil(0.01 n)) of the exact rank; a distinct count is
right within 5% (at least 1).
"""

import math

import pytest

from panelcast.plans import quality
from panelcast.plans.inputs import FACTS_CTE_SQL

from .conftest import data_root
from .oracle import duck

SCALES = ["sf0.001", "odd"]


def _rank_ok(values, estimate, exact_rank) -> bool:
    values = sorted(v for v in values if v is not None and not math.isnan(v))
    if not values:
        return estimate is None
    if estimate is None:
        return False
    tol = max(1, math.ceil(0.01 * len(values)))
    ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, estimate, rel_tol=1e-9, abs_tol=1e-12)]
    return any(abs(r - exact_rank) <= tol for r in ranks)


def _by_key(rows, key):
    return {r[key]: r for r in rows}


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_median_within_rank_error(spark, scale):
    folder = f"{data_root()}/{scale}"
    got = _by_key([r.asDict() for r in quality.approx_snapshot_median(spark, folder).collect()], "id")
    sql = f"""
    WITH {FACTS_CTE_SQL}, h AS (SELECT *, ln(1 + num_orders) AS x FROM history WHERE week < 146),
    a AS (SELECT max(week) AS m FROM h),
    s AS (SELECT center_id, meal_id, list(x) AS vals FROM h, a WHERE week > m - 120 GROUP BY center_id, meal_id)
    SELECT z.id, s.vals FROM horizon z LEFT JOIN s USING (center_id, meal_id)
    """
    want = duck(folder).execute(sql).fetchall()
    assert len(got) == len(want)
    for id_, vals in want:
        vals = [v for v in (vals or []) if v is not None]
        assert _rank_ok(vals, got[id_]["median120"], (len(vals) + 1) / 2), id_


@pytest.mark.parametrize("scale", SCALES)
def test_rolling_median_within_rank_error(spark, scale):
    folder = f"{data_root()}/{scale}"
    got = _by_key([r.asDict() for r in quality.approx_rolling_median(spark, folder).collect()], "id")
    sql = f"""
    WITH {FACTS_CTE_SQL}, h AS (SELECT *, ln(1 + num_orders) AS x FROM history WHERE week < 146)
    SELECT id, list(x) OVER (PARTITION BY center_id, meal_id ORDER BY week, id ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING)
    FROM h
    """
    want = duck(folder).execute(sql).fetchall()
    assert len(got) == len(want)
    for id_, vals in want:
        vals = [v for v in (vals or []) if v is not None]
        assert _rank_ok(vals, got[id_]["median120"], (len(vals) + 1) / 2), id_


@pytest.mark.parametrize("scale", SCALES)
def test_meal_quantiles_within_rank_error(spark, scale):
    folder = f"{data_root()}/{scale}"
    got = _by_key([r.asDict() for r in quality.demand_quantiles_by_meal(spark, folder).collect()], "meal_id")
    sql = f"""
    WITH {FACTS_CTE_SQL}
    SELECT meal_id, list(num_orders) FROM history WHERE week < 146 AND num_orders IS NOT NULL GROUP BY meal_id
    """
    want = duck(folder).execute(sql).fetchall()
    assert sorted(got) == sorted(m for m, _ in want)
    for meal, vals in want:
        row = got[meal]
        assert row["n"] == len(vals)
        for q, col in [(0.1, "q10"), (0.5, "q50"), (0.9, "q90")]:
            assert _rank_ok(vals, row[col], max(1, math.ceil(q * len(vals)))), (meal, col)


@pytest.mark.parametrize("scale", SCALES)
def test_series_count_within_five_percent(spark, scale):
    folder = f"{data_root()}/{scale}"
    got = {r["center_id"]: r["n_series"] for r in quality.approx_series_count(spark, folder).collect()}
    sql = f"""
    WITH {FACTS_CTE_SQL}
    SELECT center_id, count(DISTINCT meal_id)
    FROM (SELECT center_id, meal_id FROM history UNION ALL SELECT center_id, meal_id FROM horizon)
    GROUP BY center_id
    """
    want = dict(duck(folder).execute(sql).fetchall())
    assert sorted(got, key=str) == sorted(want, key=str)
    for center, exact in want.items():
        assert abs(got[center] - exact) <= max(1, 0.05 * exact), center
