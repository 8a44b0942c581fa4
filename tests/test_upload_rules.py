"""Which rule an uploaded line breaks, stated by hand rather than by a second query."""

import pytest

from panelcast.sources.csv_lines import checked_records

HEADER = "id,week,center_id,meal_id,checkout_price,base_price,emailer_for_promotion,homepage_featured,num_orders"

# made-up upload lines
LINES = {
    "1,5,10,20,100.5,120,0,1,12": None,
    "2,99999999999,10,20,100.5,120,0,1,12": "out_of_range",
    "3,5,10,20,100.5,120,99999999999,1,12": "out_of_range",
    "4,156,10,20,100.5,120,0,1,12": "out_of_range",
    "5,w12,10,20,100.5,120,0,1,12": "bad_integer",
    "99999999999999999999,5,10,20,100.5,120,0,1,12": "bad_integer",
    ",5,10,20,100.5,120,0,1,12": "missing_key",
    "8,5,10,20,100.5,120,0,1,12.5": "bad_number",
    "9,5,10,20,100.5,120,0,1,-3": "negative",
    "10,5,10": "field_count",
}


@pytest.fixture(scope="module")
def reasons(spark):
    rows = [("a.csv", i + 1, line) for i, line in enumerate([HEADER, *LINES])]
    return {r["line"]: r["reason"] for r in checked_records(spark.createDataFrame(rows, "file_name string, line_no int, line string")).collect()}


@pytest.mark.parametrize("line", LINES)
def test_first_broken_rule(reasons, line):
    assert reasons[line] == LINES[line]
