"""The daily run: three feed branches in parallel, then the star schema reload.

Each branch is a chain of Spark jobs over one lake folder.  The branches are
submitted from driver threads, so Spark schedules their jobs side by side;
the reload runs only when all three branches succeeded, and it is itself all
or none.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.lake import Lake
from lakecurate.plans import category as cat
from lakecurate.plans import publish
from lakecurate.plans import sales_runs as sr
from lakecurate.plans import staff as st
from lakecurate.plans.sales import SILVER_COLUMNS
from lakecurate.session import Tables, scratch_dir

REPORT_SCHEMA = "step string, status string, rows bigint, detail string"


def prepare_history(spark: SparkSession, tables: Tables, lake: Lake, run_date: dt.date) -> None:
    """Bronze of every feed for the run dates before ``run_date`` (one job per feed)."""
    before = F.col("run_date") < F.lit(run_date)
    sr.backfill_sales_bronze(tables.venda_raw.where(before), lake)
    _, names = st.scan(tables.funcionario_http)
    st.land_scans(names.where(before), lake)
    st.ingest_staff_bronze(spark, lake)
    cat.ingest_drop(tables.categoria_drop.where(before), lake)


def sales_branch(spark: SparkSession, tables: Tables, lake: Lake, run_date: dt.date) -> DataFrame:
    sr.ingest_sales_day(tables.venda_raw, lake, run_date)
    return sr.rebuild_sales_silver(spark, lake).select(*SILVER_COLUMNS)


def staff_branch(spark: SparkSession, tables: Tables, lake: Lake, run_date: dt.date) -> DataFrame:
    outcomes, names = st.scan(tables.funcionario_http.where(F.col("run_date") == F.lit(run_date)))
    ok = outcomes.where(F.col("outcome") == "ok").count() > 0
    if not ok:
        raise RuntimeError(f"staff scan of {run_date} failed; nothing landed")
    st.land_scans(names, lake)
    st.ingest_staff_bronze(spark, lake, run_date)
    return st.rebuild_staff_silver(spark, lake).select("id", F.col("name").alias("nome"))


def category_branch(spark: SparkSession, tables: Tables, lake: Lake, run_date: dt.date) -> DataFrame:
    cat.ingest_drop(tables.categoria_drop, lake, run_date)
    return cat.rebuild_category_silver(spark, lake).select("id", "nome_categoria")


def daily_run(spark: SparkSession, tables: Tables, lake: Lake, run_date: dt.date, database: str,
              warehouse: str) -> DataFrame:
    """Run the three branches in parallel, then publish; returns one report row per step."""
    branches = {"venda": sales_branch, "funcionario": staff_branch, "categoria": category_branch}
    results: dict[str, DataFrame] = {}
    report = []
    with ThreadPoolExecutor(max_workers=len(branches)) as pool:
        futures = {name: pool.submit(fn, spark, tables, lake, run_date) for name, fn in branches.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
                report.append((f"{name}_branch", "ok", results[name].count(), None))
            except Exception as exc:  # a failed branch blocks the reload but is reported
                report.append((f"{name}_branch", "failed", None, str(exc).splitlines()[0][:200]))
    if len(results) == len(branches):
        try:
            published = publish.publish_star(spark, results, database, warehouse)
            for row in published.collect():
                report.append((f"publish_{row['table_name']}", row["status"], row["rows"], None))
        except publish.PublishBlocked as blocked:
            for row in blocked.report.collect():
                report.append((f"publish_{row['table_name']}", row["status"], row["rows"],
                               "contract violations; previous tables kept"))
    else:
        report.append(("publish", "skipped", None, "a branch failed"))
    return spark.createDataFrame(report, REPORT_SCHEMA)


# -- registered query --------------------------------------------------------------------------

def lake_daily_run(spark: SparkSession, tables: str, run_date: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """The whole daily run for ``run_date`` on a lake holding every earlier batch."""
    t = Tables(spark, tables)
    lake = Lake(scratch_dir(spark, "lake"))
    prepare_history(spark, t, lake, run_date)
    return daily_run(spark, t, lake, run_date, f"wh_{uuid.uuid4().hex[:12]}", scratch_dir(spark, "warehouse"))
