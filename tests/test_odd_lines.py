"""Lines and landings at the edge of what the jobs accept; all values are made up for the tests."""

import pytest

from lakecurate.lake import Lake
from lakecurate.operators import records
from lakecurate.plans import publish, staff
from lakecurate.session import scratch_dir


@pytest.mark.parametrize("limit", [records.LONG_LINE, 10])
def test_repeated_keys_and_long_arrays_keep_their_records(spark, monkeypatch, limit):
    monkeypatch.setattr(records, "LONG_LINE", limit)
    lines = ['[{"id": 1, "id": 2}, {"id": 3, "note": "a]\\"{,"}, null]', '[]', '[{"id": 4}, {"id"', '"text"', ' [{"id": 5.50}]']
    frame = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    found = records.explode_records(frame).selectExpr(
        "line_no", "pos", "try_variant_get(_rec, '$.id', 'double') AS id").orderBy("line_no", "pos").collect()
    assert list(map(tuple, found)) == [(0, 1, 2.0), (0, 2, 3.0), (0, 3, None), (4, 1, 5.5)]
    assert sorted(row.line_no for row in records.bad_lines(frame).collect()) == [2, 3]


def test_no_rows_when_no_scan_has_landed(spark):
    lake = Lake(scratch_dir(spark, "lake"))
    staff.land_scans(spark.createDataFrame([], "run_date date, id bigint, name string"), lake)
    assert staff.read_landed_scans(spark, lake).count() == 0


def test_load_refuses_an_id_beyond_the_column(spark):
    location = scratch_dir(spark, "warehouse")
    sales = spark.sql("SELECT id AS id_venda, 7L AS id_funcionario, 1L AS id_categoria, DATE'2025-01-01' AS data_venda, "
                      "1.5D AS venda FROM VALUES (1L), (1099511627776L) AS t(id)")
    database = "wh_" + location[-12:]
    assert publish.load_by_position(spark, sales, publish.VENDA, database, location).count() == 0
    assert publish.load_by_position(spark, sales.where("id_venda = 1"), publish.VENDA, database, location).count() == 1
