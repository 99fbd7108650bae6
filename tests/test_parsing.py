"""JSON records, quarantine reasons and sale dates, on lines built here."""

import datetime as dt

import pytest

from lakecurate.functions.dates import parse_sale_date
from lakecurate.plans.sales import json_records, quarantine

D = dt.date(2025, 5, 5)


def raw(spark, lines):
    rows = [(f"raw/{D}/s000/venda.json", D, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, run_date date, line_no bigint, line string")


def records(spark, lines):
    out = json_records(raw(spark, lines)).orderBy("line_no", "pos").collect()
    return [(r.line_no, r.pos, r.id_venda, r.data_venda, r.venda) for r in out]


def test_objects_arrays_and_non_records(spark):
    got = records(spark, [
        '{"id_venda": 1, "venda": 2}',
        '[{"id_venda": 1, "z": 1}]',
        '[]',
        '[null]',
        '[{"id_venda": 3000000000, "venda": 1.0}, {"id_venda": 2, "venda": 3.5}]',
        '[{"id_venda": 1, "venda": 1.0}, {"id_venda":',   # truncated on purpose
        '5',
        '  {"id_venda": 9}  ',
    ])
    assert got == [(1, 1, 1, None, 2.0), (2, 1, 1, None, None), (4, 1, None, None, None),
                   (5, 1, 3000000000, None, 1.0), (5, 2, 2, None, 3.5), (8, 1, 9, None, None)]


def test_loose_field_types(spark):
    got = records(spark, [
        '{"id_venda": "42", "venda": " 7.5 ", "data_venda": "2025-01-02"}',
        '{"id_venda": 12.0, "venda": "12.50"}',
        '{"id_venda": 99999999999999999999, "venda": "abc"}',
        '{"id_venda": true, "data_venda": 20240101, "venda": null}',
        '{"id_venda": "-5", "venda": -3}',
        '{"ID_VENDA": 7}',
    ])
    assert got == [(1, 1, 42, "2025-01-02", 7.5), (2, 1, None, None, 12.5), (3, 1, None, None, None),
                   (4, 1, None, None, None), (5, 1, None, None, -3.0), (6, 1, None, None, None)]


def test_quarantine_reasons(spark):
    lines = [
        '{"id_venda": 1, "data_venda": "2025-02-30", "venda": "x"}',
        '{"id_venda": 2, "data_venda": "2025-02-03", "venda": 1}',
        '[{"id_venda": null}, {"id_venda": 3, "data_venda": ""}]',
        '{"id_venda": 4, "venda":',   # truncated on purpose
        '"just text"',
        '{"id_venda": 5, "data_venda": "2025-02-03", "venda": "1.0"}',
        '{"id_venda": 5, "data_venda": "2025-02-03", "venda": "1.0"}',
        '{"id_venda": 6, "venda": null}',
    ]
    got = sorted((r.line_no, r.pos, r.reason) for r in quarantine(raw(spark, lines)).collect())
    assert got == [(1, 1, "bad_amount"), (1, 1, "bad_date"), (3, 1, "null_key"), (3, 2, "bad_date"),
                   (4, None, "bad_json"), (5, None, "bad_json")]


@pytest.mark.parametrize("text,expected", [
    ("2024-03-01", dt.date(2024, 3, 1)), ("2024-3-1", dt.date(2024, 3, 1)),
    ("2024-03-01 10:00:00", dt.date(2024, 3, 1)), ("2024-03-01 23:00:00-03:00", dt.date(2024, 3, 1)),
    ("2024-03-01T23:59", dt.date(2024, 3, 1)), (" 2024-03-01\n", dt.date(2024, 3, 1)),
    ("2024-3", dt.date(2024, 3, 1)), ("2024", dt.date(2024, 1, 1)),
    ("2024-02-30", None), ("01/03/2024", None), ("", None), ("2024-13-01", None), ("2024-03-01x", None),
    ("24-03-01", None), (None, None),
])
def test_sale_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_sale_date(df.t).alias("d")).first().d == expected
