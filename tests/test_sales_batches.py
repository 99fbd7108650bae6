"""Histories with batches that replace one another, and jobs built on them, on small tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakecurate.lake import Lake
from lakecurate.operators.asof import value_at
from lakecurate.operators.contract import violation_counts
from lakecurate.operators.snapshots import BatchHistory, SnapshotTable
from lakecurate.plans import compaction, quarantined_load, sales_batches
from lakecurate.plans.publish import CATEGORIA
from lakecurate.plans.sales import SILVER_COLUMNS, VALUES
from lakecurate.session import Tables, scratch_dir

DAY = dt.date(2025, 5, 1)


def days(*offsets):
    return [DAY + dt.timedelta(days=offset) for offset in offsets]


def test_readers_keep_the_last_complete_version(spark):
    table = SnapshotTable(spark, scratch_dir(spark, "table"))
    assert table.read("id int").count() == 0
    table.replace(spark.range(3))
    # The next version is made from the one before it, and one that never ended doesn't count.
    table.replace(table.read().where("id > 0"))
    with pytest.raises(Exception):
        table.replace(spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id")))
    assert sorted(row.id for row in table.read().collect()) == [1, 2]


def test_batches_replace_one_another_and_survive_compaction(spark):
    history = BatchHistory(spark, scratch_dir(spark, "history"), "value string, run_date date")

    def rows(*values):
        return spark.createDataFrame(list(values), history.schema.removeprefix("batch long, "))

    def found():
        return sorted((row.source, row.value or "", row.run_date) for row in history.read().collect())

    first, second, third = days(0, 1, 2)
    history.append(rows(("a", first), ("a", first), (None, second)), "one", [first, second, third])
    history.append(rows(("b", second)), "two", [second])
    both = [("one", "a", first), ("one", "a", first), ("two", "b", second)]
    assert [row for row in found() if row[1]] == both and history.read().count() == 4
    history.append(rows(), "one", [second])  # a rerun without rows clears its own batch only
    assert found() == both
    before = history.data_files().count()
    history.compact()
    assert found() == both and history.data_files().count() < before
    history.append(rows(("c", first)), "one", [first], replaced=F.col("run_date") == F.lit(first))
    assert found() == [("one", "c", first), ("two", "b", second)]
    assert history.batches().agg(F.max("batch")).first()[0] == 6


def test_value_at_matches_a_nested_loop(spark):
    dice = random.Random(3)
    versions = {}
    for key in range(6):
        for day in dice.sample(range(40), 5):
            versions[key, day] = dice.choice([f"name {day}", None])
    # Half of all rows share one key, so its rows fall to several tasks.
    rows = [(i, dice.choice([1, 1, 1, 0, 2, 3, 9, None]), dice.choice([*range(-3, 45), None])) for i in range(800)]
    left = spark.createDataFrame([(i, key, None if day is None else days(day)[0]) for i, key, day in rows], "i int, key int, at date")
    right = spark.createDataFrame([(key, days(day)[0], name) for (key, day), name in versions.items()],
                                  "key int, since date, name string")
    got = {row.i: row.found for row in value_at(left, right, "key", "at", "since", "name", "found").collect()}
    assert len(got) == len(rows)
    for i, key, day in rows:
        own = sorted(since for other, since in versions if other == key)
        want = None
        if own and day is not None:
            want = versions[key, max([since for since in own if since <= day], default=own[0])]
        assert got[i] == want


def test_redoing_a_landing_twice_changes_nothing(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    sales = sales_batches.SalesLake(spark, Lake(scratch_dir(spark, "lake")))
    sales.ingest(t.venda_raw, "landed")
    day = sales_batches.REDONE_RUN
    extract = t.venda_db.where(F.col("data_venda") >= F.lit(day - dt.timedelta(days=3)))
    once = sales_batches.redo_landing(sales, extract, day)
    again = sales_batches.redo_landing(sales, extract, day)
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    # An empty extract leaves no trace of the date.
    emptied = sales_batches.redo_landing(sales, extract.limit(0), day)
    assert emptied.where(F.col("run_date") == F.lit(day)).isEmpty()
    assert sales.quarantine.read().where(F.col("run_date") == F.lit(day)).isEmpty()


def test_a_second_repair_keeps_everything(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    sales = sales_batches.SalesLake(spark, Lake(scratch_dir(spark, "lake")))
    sales.ingest(t.venda_raw, "landed")
    sales.rebuild_silver()
    source = t.venda_db.dropDuplicates(["id_venda"])
    first = sales_batches.resync(sales, source, DAY)
    assert first.where("action <> 'delete'").select(*SILVER_COLUMNS).exceptAll(source.select("id_venda", *VALUES)).isEmpty()
    second = sales_batches.resync(sales, source, DAY)
    assert [row.action for row in second.select("action").distinct().collect()] == ["keep"]


def test_compaction_loses_no_row(spark, data_root):
    report = {row.entity: row for row in compaction.bronze_compaction(spark, f"{data_root}/sf0.001").collect()}
    assert set(report) == {"venda", "funcionario", "categoria"}
    assert report["categoria"].rows == Tables(spark, f"{data_root}/sf0.001").categoria_drop.count()
    assert all(row.files_after < row.files_before for row in report.values())


def test_rows_without_broken_rules_keep_the_contract(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b" * 101), (3, "c"), (3, None), (None, "d" * 200), (None, "e")],
                                 "id long, nome_categoria string")
    judged = quarantined_load.with_broken_rules(rows, CATEGORIA)
    assert sorted(bin(row._broken).count("1") for row in judged.collect()) == [0, 1, 1, 1, 1, 2]
    assert violation_counts(judged.where("_broken = 0"), CATEGORIA).agg(F.sum("violations")).first()[0] == 0
