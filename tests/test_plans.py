"""Physical plans and file layouts: the shapes that keep the jobs cheap on large inputs."""

import datetime as dt
import glob
import os
import re

from pyspark.sql import functions as F

from lakecurate.operators.contract import violation_counts
from lakecurate.operators.joins import lookup_join
from lakecurate.plans.extract import extract_sales
from lakecurate.plans.publish import VENDA, write_fact
from lakecurate.plans.sales import latest_sales, typed_sales
from lakecurate.session import Tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.001")


def test_latest_sale_is_one_exchange_with_a_map_side_limit(spark, data_root):
    text = plan(latest_sales(typed_sales(tables(spark, data_root).venda_raw)))
    assert len(re.findall(r"Exchange hashpartitioning\(id_venda", text)) == 1
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text


def test_sales_parsing_runs_no_python(spark, data_root):
    text = plan(latest_sales(typed_sales(tables(spark, data_root).venda_raw)))
    assert not any(node in text for node in PYTHON_NODES)


def test_contract_check_reads_and_shuffles_sales_once(spark, data_root):
    silver = latest_sales(typed_sales(tables(spark, data_root).venda_raw))
    text = plan(violation_counts(silver, VENDA))
    assert text.count("FileScan parquet") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(id_venda", text)) == 1


def test_incremental_extract_filter_reaches_the_scan(spark, data_root):
    t = tables(spark, data_root)
    files = spark.createDataFrame([("raw/2025-05-09/s000/venda.json", 10, dt.datetime(2025, 5, 9))],
                                  "path string, size_bytes bigint, modified timestamp")
    extract, bound = extract_sales(t.venda_db, files, dt.date(2025, 5, 10))
    assert bound == dt.date(2025, 5, 6)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(data_venda,2025-05-06\)", plan(extract))


def test_small_dimension_is_broadcast_without_shuffling_the_fact(spark, data_root):
    silver = latest_sales(typed_sales(tables(spark, data_root).venda_raw))
    staff = spark.createDataFrame([(1, "Ana"), (2, "Bia")], "id_funcionario bigint, nome string")
    text = plan(lookup_join(silver, staff, "id_funcionario"))
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning(id_funcionario" not in text


def test_fact_buckets_are_sorted_as_a_whole(spark, tmp_path):
    # One hot employee (a third of the rows), many ordinary ones, and a null employee.
    rows = [(i, 7 if i % 3 == 0 else (None if i % 97 == 0 else i % 50), i % 5, dt.date(2025, 5, 1), float(i))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id_venda bigint, id_funcionario bigint, id_categoria bigint, "
                                     "data_venda date, venda double")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS layout_check LOCATION '{tmp_path}/db'")
    write_fact(df, "layout_check.venda", f"{tmp_path}/venda", buckets=4)
    files = glob.glob(os.path.join(str(tmp_path), "venda", "*.parquet"))
    held = {}
    for f in sorted(files):  # part files are named in the order of their tasks
        bucket = int(re.search(r"_(\d+)\.c\d+\.", os.path.basename(f)).group(1))
        got = spark.read.parquet(f).select(
            F.pmod(F.hash("id_funcionario"), F.lit(4)).alias("b"), "id_categoria", "id_funcionario").collect()
        assert {r["b"] for r in got} == {bucket}
        held.setdefault(bucket, []).extend((r["id_categoria"], r["id_funcionario"] or -1) for r in got)
    assert len(held) == 4 and all(rows == sorted(rows) for rows in held.values())
    assert spark.table("layout_check.venda").count() == 3000
