"""Daily runs from the sources themselves, on a lake that starts empty.

Each run extracts sales, scans the staff endpoint and takes the day's category
file, lands and appends what it got, brings silver up to date, and reloads the
star schema once all three feeds succeeded.  A run knows only what earlier runs
landed.  Bronze batches and silver versions count once they are complete, so
repeating a run after a stop at any step gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.lake import Lake
from lakecurate.operators.sinks import land_json_lines
from lakecurate.operators.snapshots import BatchHistory, SnapshotTable
from lakecurate.operators.versions import null_safe_differs
from lakecurate.plans import category, staff
from lakecurate.plans import extract as ex
from lakecurate.plans.compaction import STAFF_SCHEMA
from lakecurate.plans.publish import CONTRACTS, create_schema
from lakecurate.plans.quarantined_load import load_good_rows
from lakecurate.plans.sales import SILVER_COLUMNS
from lakecurate.plans.sales_batches import SalesLake
from lakecurate.session import Tables, scratch_dir

SALES_RUNS = tuple(dt.date(2025, month, day) for month, day in ((6, 20), (6, 21), (6, 25), (6, 25), (7, 2)))
LAKE_RUNS = tuple(dt.date(2025, 6, day) for day in range(17, 31))
SALES_REPORT = "run_no int, run_date date, mark date, bound date, extracted bigint, silver_rows bigint"
LAKE_REPORT = "run_date date, table_name string, reloaded boolean, rows bigint, added bigint, removed bigint, changed bigint"


def source_on(source: DataFrame, run_date: dt.date) -> DataFrame:
    """The sales that the source holds on a day, taken from its later state: those not dated after it."""
    return source.where(F.col("data_venda").isNull() | (F.col("data_venda") <= F.lit(run_date)))


def run_sales(sales: SalesLake, source: DataFrame, run_date: dt.date) -> tuple[dt.date | None, dt.date | None]:
    """Extract since the latest earlier batch of this lake, land, append to bronze and rebuild silver.

    Returns the mark and the bound of the extract.  The batch is the next run's
    mark, so a run that stopped before it doesn't move the mark.
    """
    mark = sales.bronze.batches().where(F.col("run_date") < F.lit(run_date)).agg(F.max("run_date")).first()[0]
    extract, bound = ex.extract_since(source, mark)
    sales.land(extract, run_date, ex.SHARD)
    sales.rebuild_silver()
    return mark, bound


class DailyLake:
    """The three feeds in one lake folder, and the star schema that they are published to."""

    def __init__(self, spark: SparkSession, lake: Lake, database: str, warehouse: str):
        self.spark, self.lake, self.database, self.warehouse = spark, lake, database, warehouse
        self.sales = SalesLake(spark, lake)
        self.histories = {"funcionario": BatchHistory(spark, f"{lake.bronze('funcionario')}_batches", STAFF_SCHEMA),
                          "categoria": BatchHistory(spark, f"{lake.bronze('categoria')}_batches", category.BRONZE_SCHEMA)}
        self.silver = {name: SnapshotTable(spark, f"{lake.silver(name)}_versions") for name in self.histories}
        create_schema(spark, database, warehouse)

    def run_staff(self, responses: DataFrame, run_date: dt.date) -> bool:
        """Land and append the names of the day's scan; False if it failed or is missing."""
        outcomes, names = staff.scan(responses.where(F.col("run_date") == F.lit(run_date)))
        if outcomes.where("outcome = 'ok'").isEmpty():
            return False
        landing = self.lake.raw(run_date, "funcionario")
        land_json_lines(names.select("id", "name"), landing)
        landed = self.spark.read.schema(staff.NAMES_SCHEMA).option("mode", "FAILFAST").json(landing)
        self._append("funcionario", landed.withColumn("run_date", F.lit(run_date)), run_date, staff.current_names)
        return True

    def run_categories(self, drops: DataFrame, run_date: dt.date) -> bool:
        """Append the day's dropped file; False if nobody dropped one."""
        drop = drops.where(F.col("run_date") == F.lit(run_date))
        if drop.isEmpty():
            return False
        self._append("categoria", category.bronze_rows(drop), run_date, category.current_categories)
        return True

    def _append(self, name: str, rows: DataFrame, run_date: dt.date, current) -> None:
        self.histories[name].append(rows, name, [run_date])
        self.silver[name].replace(current(self.histories[name].read()))

    def published(self) -> dict[str, DataFrame]:
        """The star tables as they are now; a later reload doesn't change these DataFrames."""
        return {name: self.spark.table(f"{self.database}.{name}") for name in CONTRACTS}

    def reload(self) -> None:
        """Publish every silver row that keeps its table's contract; the others go to the lake's quarantine."""
        snaps = {"categoria": self.silver["categoria"].read().select("id", "nome_categoria"),
                 "funcionario": self.silver["funcionario"].read().select("id", F.col("name").alias("nome")),
                 "venda": self.sales.silver.read().select(*SILVER_COLUMNS)}
        load_good_rows(self.spark, snaps, self.database, self.warehouse,
                       f"{self.lake.quarantine('published')}/load-{uuid.uuid4().hex}")

    def run(self, source: DataFrame, responses: DataFrame, drops: DataFrame, run_date: dt.date) -> bool:
        """One day: the three feeds side by side, then the reload if all of them succeeded; returns whether it was made."""
        with ThreadPoolExecutor(max_workers=3) as pool:
            sales = pool.submit(run_sales, self.sales, source_on(source, run_date), run_date)
            feeds = [pool.submit(self.run_staff, responses, run_date), pool.submit(self.run_categories, drops, run_date)]
            sales.result()
            complete = all([feed.result() for feed in feeds])
        if complete:
            self.reload()
        return complete


def table_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per published table: its rows after, and the ids added, removed and changed in any other column."""
    def compare(name: str) -> DataFrame:
        key, *values = after[name].columns
        old, new = (table.select(key, F.struct(*values).alias(side))
                    for side, table in (("old", before[name]), ("new", after[name])))
        both = F.col("old").isNotNull() & F.col("new").isNotNull()
        return old.join(new, key, "full").agg(
            F.count("new").alias("rows"), F.count_if(F.col("old").isNull()).alias("added"),
            F.count_if(F.col("new").isNull()).alias("removed"),
            F.count_if(both & null_safe_differs(values, "old", "new")).alias("changed")).select(
            F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [compare(name) for name in after])


# -- registered queries ------------------------------------------------------------------------

def sales_cold_start(spark: SparkSession, tables: str, run_dates: Sequence[dt.date] = SALES_RUNS) -> DataFrame:
    """Run the daily sales job on several dates, a rerun among them, from an empty lake; returns a row per run."""
    source = Tables(spark, tables).venda_db
    sales = SalesLake(spark, Lake(scratch_dir(spark, "lake")))
    report = []
    for number, run_date in enumerate(run_dates, 1):
        mark, bound = run_sales(sales, source_on(source, run_date), run_date)
        extracted = sales.bronze.read().where(F.col("run_date") == F.lit(run_date)).count()
        report.append((number, run_date, mark, bound, extracted, sales.silver.read().count()))
    return spark.createDataFrame(report, SALES_REPORT)


def lake_cold_start(spark: SparkSession, tables: str, run_dates: Sequence[dt.date] = LAKE_RUNS) -> DataFrame:
    """Run the whole daily job on successive days from an empty lake; returns what each day changed in the star tables."""
    t = Tables(spark, tables)
    lake = DailyLake(spark, Lake(scratch_dir(spark, "lake")), f"wh_{uuid.uuid4().hex[:12]}", scratch_dir(spark, "warehouse"))
    reloads = []
    # Published versions stay as they are, so a day's changes are counted while the next day runs.
    with ThreadPoolExecutor(max_workers=1) as pool:
        for run_date in run_dates:
            before = lake.published()
            complete = lake.run(t.venda_db, t.funcionario_http, t.categoria_drop, run_date)
            reloads.append(pool.submit(table_changes(before, lake.published()).collect) if complete else None)
    report, rows = [], dict.fromkeys(CONTRACTS, 0)
    for run_date, reload in zip(run_dates, reloads):
        if reload:
            changes = reload.result()  # a row for each table
            rows = {change.table_name: change.rows for change in changes}
            report += [(run_date, change.table_name, True, *change[1:]) for change in changes]
        else:
            report += [(run_date, name, False, rows[name], 0, 0, 0) for name in rows]
    return spark.createDataFrame(report, LAKE_REPORT)


# -- the same rules as DuckDB statements, for the test-suite --------------------------------

_RUNS_SQL = ", ".join(f"({number}, DATE '{run_date}')" for number, run_date in enumerate(SALES_RUNS, 1))

SALES_COLD_START_SQL = f"""
WITH runs AS (SELECT * FROM (VALUES {_RUNS_SQL}) r(run_no, run_date)),
marked AS (
  SELECT r.run_no, r.run_date, max(e.run_date) AS mark, CAST(max(e.run_date) - INTERVAL 3 DAY AS DATE) AS bound
  FROM runs r LEFT JOIN runs e ON e.run_no < r.run_no AND e.run_date < r.run_date GROUP BY ALL),
taken AS (
  SELECT m.run_no, v.id_venda FROM marked m JOIN venda_db v
    ON (v.data_venda IS NULL OR v.data_venda <= m.run_date) AND (m.bound IS NULL OR v.data_venda >= m.bound))
SELECT m.*, (SELECT count(*) FROM taken t WHERE t.run_no = m.run_no) AS extracted,
       (SELECT count(DISTINCT id_venda) FROM taken t WHERE t.run_no <= m.run_no) AS silver_rows
FROM marked m
"""

_FIT = "BETWEEN -2147483648 AND 2147483647"

LAKE_COLD_START_SQL = f"""
WITH days AS (SELECT unnest(generate_series(DATE '{LAKE_RUNS[0]}', DATE '{LAKE_RUNS[-1]}', INTERVAL 1 DAY))::DATE AS run_date),
names AS ({staff.EMPLOYEE_API_SCAN_SQL}),
reloads AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous
  FROM days WHERE run_date IN (SELECT run_date FROM categoria_drop)
    AND run_date IN (SELECT run_date FROM ({staff.HTTP_SCAN_STOP_SQL}) WHERE outcome = 'ok')),
landed AS (
  SELECT v.*, min(d.run_date) AS first_run FROM venda_db v JOIN days d
    ON (v.data_venda IS NULL OR v.data_venda <= d.run_date)
   AND (d.run_date = DATE '{LAKE_RUNS[0]}' OR v.data_venda >= d.run_date - INTERVAL 4 DAY) GROUP BY ALL),
held AS (
  SELECT r.run_date, 'categoria' AS table_name, c.id, c.nome_categoria AS value
  FROM reloads r JOIN categoria_drop c ON c.run_date BETWEEN DATE '{LAKE_RUNS[0]}' AND r.run_date
  QUALIFY row_number() OVER (PARTITION BY r.run_date, c.id ORDER BY c.run_date DESC, c.row_seq) = 1
  UNION ALL
  SELECT r.run_date, 'funcionario', n.id, n.name
  FROM reloads r JOIN names n ON n.run_date BETWEEN DATE '{LAKE_RUNS[0]}' AND r.run_date
  QUALIFY row_number() OVER (PARTITION BY r.run_date, n.id ORDER BY n.run_date DESC) = 1
  UNION ALL
  SELECT r.run_date, 'venda', l.id_venda, '' FROM reloads r JOIN landed l ON l.first_run <= r.run_date
  WHERE l.id_venda {_FIT} AND l.id_funcionario {_FIT} AND l.id_categoria {_FIT}),
good AS (SELECT * FROM held WHERE id IS NOT NULL AND (value IS NULL OR length(value) <= 100)),
changes AS (
  SELECT r.run_date, t.table_name, count(n.id) AS rows, count(*) FILTER (WHERE n.id IS NOT NULL AND o.id IS NULL) AS added,
         count(*) FILTER (WHERE n.id IS NULL AND o.id IS NOT NULL) AS removed,
         count(*) FILTER (WHERE n.id IS NOT NULL AND o.id IS NOT NULL AND n.value IS DISTINCT FROM o.value) AS changed
  FROM reloads r CROSS JOIN (VALUES ('categoria'), ('funcionario'), ('venda')) t(table_name)
  JOIN (SELECT DISTINCT table_name, id FROM good) i ON i.table_name = t.table_name
  LEFT JOIN good n ON n.run_date = r.run_date AND n.table_name = t.table_name AND n.id = i.id
  LEFT JOIN good o ON o.run_date = r.previous AND o.table_name = t.table_name AND o.id = i.id
  GROUP BY ALL)
SELECT d.run_date, t.table_name, c.run_date IS NOT NULL AS reloaded,
       coalesce(c.rows, last_value(c.rows IGNORE NULLS) OVER (PARTITION BY t.table_name ORDER BY d.run_date), 0) AS rows,
       coalesce(c.added, 0) AS added, coalesce(c.removed, 0) AS removed, coalesce(c.changed, 0) AS changed
FROM days d CROSS JOIN (VALUES ('categoria'), ('funcionario'), ('venda')) t(table_name)
LEFT JOIN changes c ON c.run_date = d.run_date AND c.table_name = t.table_name
"""
