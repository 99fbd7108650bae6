"""Daily runs from an empty lake, and sales landed as one long line."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakecurate.lake import Lake
from lakecurate.operators.array_line import array_line_objects, read_array_line, write_array_line
from lakecurate.plans import cold_start, extract, publish, quarantined_load
from lakecurate.plans.sales_batches import SalesLake
from lakecurate.session import scratch_dir
from tests.frames import assert_same, duck, rows_of_spark


@pytest.fixture
def small_splits(spark):
    """Files are read in parts of 700 bytes, so that records lie across their borders."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_any_text_survives_a_line_read_in_parts(spark, small_splits):
    # Made-up notes full of the characters that structure JSON.
    noise = random.Random(3)
    notes = [None, "", "  ", "}", '{"a":[1,2]}', "\\", '\\"}', '"},{"', "],[", "a\nb\r\n}é", "\\\\}"]
    notes += ["".join(noise.choices('{}[]",\\ \n:x', k=noise.randint(0, 30))) for _ in range(300)]
    path = scratch_dir(spark, "line")
    write_array_line(spark.createDataFrame(list(enumerate(notes)), "id int, obs string").repartition(5), path)
    line = spark.read.text(path)
    assert line.count() == 1 and spark.read.text(path).select(F.col("_metadata.file_path")).distinct().count() == 1
    assert array_line_objects(spark, path).rdd.getNumPartitions() > 1
    found = read_array_line(spark, path, "id int, obs string").collect()
    assert sorted(row.pos for row in found) == list(range(1, len(notes) + 1))
    assert {row.id: row.obs for row in found} == dict(enumerate(notes))


def test_an_empty_table_is_an_empty_array(spark):
    path = scratch_dir(spark, "line")
    write_array_line(spark.createDataFrame([], "id int"), path)
    assert [row.value for row in spark.read.text(path).collect()] == ["[]"]
    assert read_array_line(spark, path, "id int").isEmpty()


def test_the_source_comes_back_from_one_line(spark, data_root):
    tables = f"{data_root}/odd"
    assert_same(extract.sales_one_line_landing(spark, tables).drop("pos"), duck(tables), extract.SALES_FULL_EXTRACT_SQL)


@pytest.mark.parametrize("query,statement", [("sales_cold_start", "SALES_COLD_START_SQL"), ("lake_cold_start", "LAKE_COLD_START_SQL")])
def test_runs_from_an_empty_lake_match_their_sql(spark, data_root, query, statement):
    tables = f"{data_root}/odd"
    assert_same(getattr(cold_start, query)(spark, tables), duck(tables), getattr(cold_start, statement))


def test_a_run_that_stopped_before_bronze_does_not_move_the_mark(spark, monkeypatch):
    first, second, third = (dt.date(2025, 5, day) for day in (1, 10, 20))
    source = spark.createDataFrame([(1, 1, 1, first, 1.0, None), (2, 1, 1, dt.date(2025, 5, 8), 2.0, None)],
                                   extract.SALES_SOURCE_SCHEMA)
    sales = SalesLake(spark, Lake(scratch_dir(spark, "lake")))
    cold_start.run_sales(sales, cold_start.source_on(source, first), first)
    with monkeypatch.context() as stopped:
        stopped.setattr(sales.bronze, "append", lambda *rest: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cold_start.run_sales(sales, source, second)
    assert cold_start.run_sales(sales, source, third)[0] == first
    once = rows_of_spark(sales.silver.read())
    cold_start.run_sales(sales, source, third)
    assert rows_of_spark(sales.silver.read()) == once and sum(once.values()) == 2


def test_judged_rows_are_published_from_where_they_are_stored(spark, monkeypatch):
    stored = []
    for module in (publish, quarantined_load):
        monkeypatch.setattr(module, "scratch_dir", lambda session, name: stored.append(name) or scratch_dir(session, name))
    names = spark.createDataFrame([(1, "a"), (None, "b")], "id long, name string")
    sales = spark.createDataFrame([(1, 1, 1, dt.date(2025, 5, 1), 1.0)],
                                  "id_venda long, id_funcionario long, id_categoria long, data_venda date, venda double")
    quarantined_load.load_good_rows(
        spark, {"categoria": names.toDF("id", "nome_categoria"), "funcionario": names.toDF("id", "nome"), "venda": sales},
        "stored_once", scratch_dir(spark, "warehouse"), scratch_dir(spark, "set-aside"))
    assert sorted(stored) == ["judged-categoria", "judged-funcionario", "judged-venda"]
    assert [tuple(row) for row in spark.table("stored_once.funcionario").collect()] == [(1, "a")]
