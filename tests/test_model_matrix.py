"""The model matrix on a few rows, and how it brings columns of a row together."""

import re

import pytest

from panelcast.plans import inputs, matrix
from panelcast.plans.inputs import PanelInputs
from panelcast.plans.matrix import build_model_matrix

FACTS = "id bigint, week int, center_id bigint, meal_id bigint, checkout_price double, base_price double, emailer_for_promotion int, homepage_featured int"


def few_rows(spark) -> PanelInputs:
    rows = [(1, 120, 7, 3, 9.0, 10.0, 0, 0), (2, 128, 7, 3, 9.0, 12.0, 0, 1), (3, 131, 7, 3, 9.0, 11.0, 1, 0)]
    history = spark.createDataFrame([(*r, n) for r, n in zip(rows, (50.0, None, 70.0))], f"{FACTS}, num_orders double")
    horizon = spark.createDataFrame([(4, 146, 7, 3, 9.0, 14.0, 0, 0)], FACTS)
    meals = spark.createDataFrame([(3, "soup", "thai")], "meal_id bigint, category string, cuisine string")
    centers = spark.createDataFrame([(7, 20, 5, "A", 2.5)], "center_id bigint, city_code int, region_code int, center_type string, op_area double")
    return PanelInputs(history, horizon, meals, centers)


def test_folds_copy_history_rows_without_joining_them_by_id(spark, capsys):
    matrix = build_model_matrix(few_rows(spark))
    found = {(r.cutoff, r.id): (r.split, r.week_gap, r.last_order, r.week_start) for r in matrix.collect()}
    assert found == {
        (130, 1): ("history", None, None, 120),
        (130, 2): ("history", 8, 50.0, 120),
        (130, 3): ("horizon", 3, 50.0, 120),
        (146, 1): ("history", None, None, 120),
        (146, 2): ("history", 8, 50.0, 120),
        (146, 3): ("history", 3, None, 120),
        (146, 4): ("horizon", 15, 70.0, 120),
    }
    capsys.readouterr()
    matrix.explain()
    plan = capsys.readouterr().out
    assert "Join [" in plan and not re.search(r"Join \[[^\]]*\bid#", plan)


@pytest.mark.parametrize("job, rows", [("standard_scaled", 7), ("scaler_params", 26), ("network_input_matrix", 7)])
def test_scaled_inputs_need_no_copy_of_the_matrix(spark, monkeypatch, job, rows):
    folders = []
    for module in (inputs, matrix):
        make = module.new_work_dir
        monkeypatch.setattr(module, "new_work_dir", lambda spark, name, make=make: folders.append(name) or make(spark, name))
    monkeypatch.setattr(matrix, "load_inputs", lambda spark, data_dir: few_rows(spark))
    assert getattr(matrix, job)(spark, "").count() == rows
    assert "stepped_facts" in folders and "model_matrix" not in folders
