"""Packing the bronze histories' many small batch files into fewer large ones."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.lake import Lake
from lakecurate.operators.snapshots import BatchHistory
from lakecurate.plans import category, staff
from lakecurate.plans.sales import typed_sales
from lakecurate.plans.sales_runs import BRONZE_SCHEMA
from lakecurate.session import Tables, scratch_dir

STAFF_SCHEMA = f"{staff.NAMES_SCHEMA}, run_date date"
REPORT = "entity string, rows bigint, run_dates bigint, files_before bigint, files_after bigint"


def pack_histories(histories: dict[str, BatchHistory]) -> DataFrame:
    """Compact each history; returns its rows, run dates and data files before and after."""
    def pack(entity: str) -> tuple[str, int, int, int, int]:
        history = histories[entity]
        before = history.data_files().count()
        history.compact()
        rows, dates = history.read().agg(F.count("*"), F.count_distinct("run_date")).first()
        return entity, rows, dates, before, history.data_files().count()

    with ThreadPoolExecutor(max_workers=len(histories)) as pool:  # independent jobs
        report = list(pool.map(pack, histories))
    return next(iter(histories.values())).spark.createDataFrame(report, REPORT)


def bronze_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Build the three bronze histories, a file or more for each run date, and pack their files."""
    t = Tables(spark, tables)
    lake = Lake(scratch_dir(spark, "lake"))
    batches = {"venda": (typed_sales(t.venda_raw), BRONZE_SCHEMA), "funcionario": (staff.scan(t.funcionario_http)[1], STAFF_SCHEMA),
               "categoria": (category.bronze_rows(t.categoria_drop), category.BRONZE_SCHEMA)}
    histories = {}
    for entity, (rows, schema) in batches.items():
        histories[entity] = BatchHistory(spark, f"{lake.bronze(entity)}_batches", schema)
        dates = [row.run_date for row in rows.select("run_date").distinct().collect()]
        histories[entity].append(rows, "landed", dates)
    return pack_histories(histories)
