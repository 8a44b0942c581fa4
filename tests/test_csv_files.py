"""The panel from source files depends on header names only, not on the order of columns or rows."""

from datetime import datetime

import pytest

from panelcast.plans import prep
from panelcast.plans.ingest import panel_from_files
from panelcast.sources.csv_files import read_headed_csv
from panelcast.sources.tables import SCHEMAS

HISTORY = """ Week ,ID,center_id,meal_id,num_orders,base_price,checkout_price,homepage_featured,emailer_for_promotion,note
3,1,10,7,25,12.5,0.1,0,1,x
4,2,11,8,NA,,1e-7,1,0,
"""
HORIZON = """id,week,center_id,meal_id,checkout_price,base_price,emailer_for_promotion,homepage_featured
5,146,10,9,"",null,0,0
"""
MEALS = 'cuisine,meal_id,category\n" Thai, hot ",7,"Rice ""Bowl""\nlarge"\nNull,8,Salat \\ Süß\n'
CENTERS = "center_id,city_code,region_code,center_type,op_area\n10,1,2,TYPE_A,3.5\n"


def _write(folder, **texts):
    paths = {}
    for name, text in texts.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
        paths[name] = str(folder / f"{name}.csv")
    return paths


def test_panel_of_handwritten_files(spark, tmp_path):
    paths = _write(tmp_path, history=HISTORY, horizon=HORIZON, meals=MEALS, centers=CENTERS)
    assert [tuple(r) for r in panel_from_files(spark, **paths).orderBy("id").collect()] == [
        (1, 3, 10, 7, 0.1, 12.5, 1, 0, 25.0, 'Rice "Bowl"\nlarge', " Thai, hot ", 1, 2, "TYPE_A", 3.5),
        (2, 4, 11, 8, 1e-7, None, 0, 1, None, "Salat \\ Süß", None, None, None, None, None),
        (5, 146, 10, 9, None, None, 0, 0, None, None, None, 1, 2, "TYPE_A", 3.5),
    ]


def test_missing_or_repeated_column_is_named(spark, tmp_path):
    paths = _write(tmp_path, missing="meal_id,category\n1,a\n", twice="meal_id,category,cuisine,Cuisine\n1,a,b,c\n")
    for path in paths.values():
        with pytest.raises(ValueError, match="cuisine"):
            read_headed_csv(spark, path, SCHEMAS["meal_info"])


def test_file_with_a_header_only(spark, tmp_path):
    paths = _write(tmp_path, meals="meal_id,category,cuisine\n")
    assert read_headed_csv(spark, paths["meals"], SCHEMAS["meal_info"]).collect() == []


def test_exported_folds_are_compressed_and_keep_their_header(spark, tmp_path):
    day = datetime(2024, 1, 1)
    rows = {
        "weekly_demand": {"id": 1, "week": 120, "center_id": 7, "meal_id": 3, "emailer_for_promotion": 0, "homepage_featured": 0, "num_orders": 5.0, "loaded_at": day},
        "demand_requests": {"id": 2, "week": 146, "center_id": 7, "meal_id": 3, "emailer_for_promotion": 0, "homepage_featured": 0, "loaded_at": day},
        "meal_info": {"meal_id": 3, "category": "soup", "cuisine": "thai"},
        "center_info": {"center_id": 7, "city_code": 20, "region_code": 5, "center_type": "A"},
    }
    for name, row in rows.items():
        spark.createDataFrame([row], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    back = prep.csv_fold_export(spark, str(tmp_path))
    files = back.inputFiles()
    assert sorted((r.cutoff, r.id, r.split) for r in back.collect()) == [(110, 1, "horizon"), (120, 1, "horizon"), (130, 1, "history"), (146, 1, "history"), (146, 2, "horizon")]
    assert files and all(name.endswith(".csv.gz") for name in files)
    assert spark.read.text(files[0]).first().value.startswith("id,week,center_id,meal_id,")
