"""Silver's log of changes and the bronze history cut by age, on random small landings."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from lakecurate.lake import Lake
from lakecurate.plans.sales import SILVER_COLUMNS, latest_sales, typed_sales
from lakecurate.plans.sales_batches import SalesLake
from lakecurate.plans.silver_log import SilverLog, differing_rows, prune_bronze
from lakecurate.session import scratch_dir
from tests.frames import rows_of_spark

FIRST = dt.date(2025, 5, 1)


@pytest.fixture
def raw(spark):
    """Eight days of landings with corrections, backdated ones and records without an id."""
    choose = random.Random(5)
    rows = []
    for day in range(8):
        for line in range(0 if day == 3 else 12):
            record = {"id_venda": choose.choice([None, *range(9)]), "id_funcionario": 1, "id_categoria": choose.randint(1, 2),
                      "data_venda": f"2025-04-{choose.randint(1, 28):02d}", "venda": choose.randint(1, 3)}
            rows.append((f"raw/{day}", FIRST + dt.timedelta(days=day), line + 1, json.dumps(record)))
        rows += [(f"raw/{day}", FIRST + dt.timedelta(days=day), 99, "[]")]
    return spark.createDataFrame(rows, "path string, run_date date, line_no long, line string")


def test_a_resumed_replay_equals_an_unbroken_one(spark, raw):
    whole = SilverLog(spark, scratch_dir(spark, "log"))
    whole.merge(raw)
    for stops in ([-1], [2, 3], [0, 5, 20]):
        log = SilverLog(spark, scratch_dir(spark, "log"))
        for stop in stops:
            log.merge(raw.where(F.col("run_date") <= F.lit(FIRST + dt.timedelta(days=stop))))
        log.merge(raw)
        assert differing_rows(whole, log).where("delta <> 0").isEmpty()
        assert rows_of_spark(log.changes()) == rows_of_spark(whole.changes())
    half = SilverLog(spark, scratch_dir(spark, "log"))
    half.merge(raw.where(F.col("run_date") < F.lit(FIRST + dt.timedelta(days=5))))
    assert not differing_rows(whole, half).where("delta > 0").isEmpty()


def test_silver_never_misses_a_pruned_record(spark, raw):
    cut = FIRST + dt.timedelta(days=5)
    sales = SalesLake(spark, Lake(scratch_dir(spark, "lake")))
    sales.ingest(raw.where(F.col("run_date") < F.lit(cut)), "landed")
    all_rows = sales.bronze.read().count()
    prune_bronze(sales.bronze, cut)
    kept = rows_of_spark(sales.bronze.read().drop("batch"))
    assert 0 < sum(kept.values()) < all_rows
    prune_bronze(sales.bronze, cut)
    assert rows_of_spark(sales.bronze.read().drop("batch")) == kept
    sales.ingest(raw.where(F.col("run_date") >= F.lit(cut)), "landed")
    whole = SalesLake(spark, Lake(scratch_dir(spark, "lake")))
    whole.ingest(raw, "landed")
    assert rows_of_spark(sales.rebuild_silver().select(*SILVER_COLUMNS)) == rows_of_spark(latest_sales(whole.bronze.read()))


def test_typed_records_at_hand_are_merged_without_parsing(spark, raw):
    kept = typed_sales(raw)
    lines = raw.withColumn("line", F.lit("made up for the test: not a sale"))  # nothing can be read from these
    logs = [SilverLog(spark, scratch_dir(spark, "log")) for _ in range(2)]
    logs[0].merge(raw)
    logs[1].merge(lines, kept)
    assert rows_of_spark(logs[0].changes()) == rows_of_spark(logs[1].changes())


def test_pruning_ranks_the_old_history_once(spark, raw, monkeypatch):
    sales, plans = SalesLake(spark, Lake(scratch_dir(spark, "lake"))), []
    sales.ingest(raw, "landed")
    append = sales.bronze.append

    def noted(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return append(rows, *args, **kwargs)

    monkeypatch.setattr(sales.bronze, "append", noted)
    prune_bronze(sales.bronze, raw.agg(F.max("run_date")).first()[0])
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]
