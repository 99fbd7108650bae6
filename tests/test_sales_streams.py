"""Arriving sales lines: even work for every task, and one parse for all outputs."""

import datetime as dt

from pyspark.sql import functions as F

from lakecurate.operators.records import spread
from lakecurate.streaming import jobs


def test_lines_of_one_large_split_are_dealt_to_every_core(spark):
    cores = spark.sparkContext.defaultParallelism
    lines = spark.range(0, 16000 * cores, 1, 2 * cores).where("id < 8000")  # one full split, the others empty
    sizes = [row["count"] for row in spread(lines, always=True).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8000 and max(sizes) <= 2 * 8000 / cores


def test_silver_takes_the_records_that_the_stream_typed(spark, tmp_path, monkeypatch):
    source, plans = str(tmp_path / "arrivals"), []
    table = type(spark.range(1))
    checkpoint = table.checkpoint

    def noted(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return checkpoint(rows, *args)

    monkeypatch.setattr(table, "checkpoint", noted)
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    # Made up for the test: one sale in two versions.
    lines = [("a.json", dt.date(2025, 1, 3), n, f'{{"id_venda": 7, "data_venda": "2025-01-0{n}", "venda": {n}.5}}') for n in (1, 2)]
    spark.createDataFrame(lines, jobs.RAW_LINES_SCHEMA).write.parquet(source)
    silver = jobs.stream_sales_silver(spark, source, *[str(tmp_path / name) for name in ("silver", "bad", "checkpoint")])
    assert [(row.id_venda, row.venda) for row in silver.collect()] == [(7, 2.5)]
    assert plans and all("InMemoryTableScan" in plan for plan in plans)  # no line is parsed again for silver
