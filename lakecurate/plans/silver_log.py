"""Every state that silver has had, kept as a log of the records that became current.

A record that became a sale's current version did so on the day it landed, and a
later one takes its place only by winning against it.  The records that won on
their own day therefore hold silver as it stood after every run date, at the size
of its changes instead of a copy per date.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.lake import Lake
from lakecurate.operators.joins import lookup_join
from lakecurate.operators.snapshots import BatchHistory
from lakecurate.operators.versions import null_safe_differs
from lakecurate.plans.sales import BRONZE_COLUMNS, SALES_BRONZE_SQL, VALUES, typed_sales
from lakecurate.plans.sales_batches import SalesLake, changed_blocks
from lakecurate.plans.sales_runs import (BRONZE_SCHEMA, SALES_BACKFILL_REPLAY_SQL, SILVER_LINEAGE, latest_with_lineage,
                                         running_silver)
from lakecurate.session import Tables, scratch_dir

STOP_AFTER = dt.date(2025, 3, 31)
KEEP_DAYS = 90


def winning_records(typed: DataFrame) -> DataFrame:
    """The records that were their sale's current version after the day on which they landed, one per sale and day."""
    return running_silver(typed).where(F.col("win.run_date") == F.col("run_date")).select(*SILVER_LINEAGE)


class SilverLog:
    """Silver after each run date that was merged, in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.history = BatchHistory(spark, path, BRONZE_SCHEMA)

    def merge(self, raw: DataFrame, typed: DataFrame | None = None) -> None:
        """Merge the landings after the last completed run date, all in one pass over them alone.

        Silver as it stood takes part with its own days.  A run that stops before
        its end leaves the log as it was.  ``typed`` gives the typed records of
        ``raw`` where they are at hand, so that no line is parsed again.
        """
        last = self.history.batches().agg(F.max("run_date")).first()[0]
        pending = raw.where(F.col("run_date") > F.lit(last)) if last else raw
        dates = [row.run_date for row in pending.select("run_date").distinct().collect()]
        if not dates:
            return
        records = (typed_sales(pending) if typed is None else typed.where(F.col("run_date").isin(dates))).select(*SILVER_LINEAGE)
        if last:
            records = records.unionByName(latest_with_lineage(self.history.read()))
        won = winning_records(records)
        self.history.append(won.where(F.col("run_date") > F.lit(last)) if last else won, "replay", dates)

    def changes(self) -> DataFrame:
        """Per run date with any: sales that are new in silver, and sales whose values changed."""
        row = self.history.read().withColumn("now", F.struct(*VALUES))
        before = F.lag("now").over(Window.partitionBy("id_venda").orderBy("run_date"))
        return row.withColumn("before", before).groupBy("run_date").agg(
            F.count_if(F.col("before").isNull()).alias("new_ids"),
            F.count_if(F.col("before").isNotNull() & null_safe_differs(VALUES, "now", "before")).alias("changed_ids"))


def differing_rows(one: SilverLog, other: SilverLog) -> DataFrame:
    """``run_date, delta``: by how many the sales that differ between two logs grew or shrank after each date."""
    sides = [log.history.read().select("id_venda", "run_date", F.struct(*VALUES).alias("now"), F.lit(side).alias("side"))
             for side, log in enumerate((one, other))]
    days = sides[0].unionByName(sides[1]).groupBy("id_venda", "run_date").agg(
        *[F.max(F.when(F.col("side") == side, F.col("now"))).alias(f"now{side}") for side in (0, 1)])
    order = Window.partitionBy("id_venda").orderBy("run_date")
    differs = ~F.last("now0", ignorenulls=True).over(order).eqNullSafe(F.last("now1", ignorenulls=True).over(order))
    return days.withColumn("differs", differs.cast("int")).withColumn(
        "delta", F.col("differs") - F.lag("differs", 1, 0).over(order)).groupBy("run_date").agg(F.sum("delta").alias("delta"))


def prune_bronze(bronze: BatchHistory, keep_from: dt.date) -> None:
    """Remove the records that landed before ``keep_from``, but for those that are still current.

    A record that lost against a current one loses against every later one too,
    so silver never misses it.  The shorter history is stored and must give the
    same silver before it replaces the old batches.
    """
    is_old = F.col("run_date") < F.lit(keep_from)
    rows = bronze.read().select(*BRONZE_COLUMNS)
    dates = [row.run_date for row in bronze.batches().where(is_old).select("run_date").distinct().collect()]
    if not dates:
        return
    current = latest_with_lineage(rows).persist(StorageLevel.DISK_ONLY)  # ranked once for the check and the new batches
    try:
        kept = current.where(is_old).select(*BRONZE_COLUMNS)
        if not changed_blocks(current, latest_with_lineage(rows.where(~is_old).unionByName(kept))).isEmpty():
            raise RuntimeError(f"without the records before {keep_from} silver would change; all of them stay")
        bronze.append(kept, "kept", dates, replaced=is_old)
    finally:
        current.unpersist()


def month_close(raw: DataFrame, source: DataFrame) -> DataFrame:
    """Each month's sales as known at its close against the source today, with the reasons for the difference.

    A month closes with the first run date after its end.  A version of a sale
    belongs to the month of its own date, so no sale is compared with every month.
    """
    month = F.trunc("data_venda", "month").alias("month")
    run_dates = sorted(row.run_date for row in raw.select("run_date").distinct().collect())
    versions = winning_records(typed_sales(raw)).withColumn(
        "until", F.lead("run_date").over(Window.partitionBy("id_venda").orderBy("run_date"))).select("*", month).checkpoint()
    today = source.select("id_venda", month, F.col("venda").alias("amount_now"), F.lit(True).alias("is_current"))
    later = F.filter(F.lit(run_dates), lambda day: day > F.last_day("month"))
    closes = versions.select("month").unionByName(today.select("month")).distinct().select(
        "month", F.array_min(later).alias("close_date")).where("close_date IS NOT NULL").checkpoint()  # a row per month
    closed = lookup_join(versions, closes, "month").where(
        "run_date <= close_date AND (until IS NULL OR until > close_date)").select(
        "id_venda", "month", F.col("venda").alias("amount_then"), F.lit(True).alias("was_closed"))
    known = versions.groupBy("id_venda").agg(F.min("run_date").alias("first_seen")).where("id_venda IS NOT NULL").join(
        source.select("id_venda", F.lit(True).alias("in_source")), "id_venda", "full")
    sales = closed.join(today.where("month IS NOT NULL"), ["id_venda", "month"], "full").join(known, "id_venda", "left")
    only_now, only_then = "was_closed IS NULL", "is_current IS NULL"
    late = "(first_seen IS NULL OR first_seen > close_date)"

    def number(condition: str, name: str):
        return F.count_if(F.expr(condition)).alias(name)

    return lookup_join(sales, closes, "month", "inner").groupBy("month", "close_date").agg(
        number("was_closed", "closed_sales"), F.coalesce(F.sum("amount_then"), F.lit(0.0)).alias("closed_total"),
        number(f"{only_now} AND {late}", "late"), number(f"{only_now} AND NOT {late}", "moved_in"),
        number(f"{only_then} AND in_source IS NULL", "deleted"), number(f"{only_then} AND in_source", "moved_out"),
        number("was_closed AND is_current AND NOT amount_then <=> amount_now", "corrected"),
        number("is_current", "current_sales"), F.coalesce(F.sum("amount_now"), F.lit(0.0)).alias("current_total"))


# -- registered queries ------------------------------------------------------------------------

def sales_replay_resume(spark: SparkSession, tables: str, stop_after: dt.date = STOP_AFTER) -> DataFrame:
    """Replay all landings twice, once with a stop after a date, and compare silver after every run date."""
    raw = Tables(spark, tables).venda_raw
    whole, stopped = (SilverLog(spark, scratch_dir(spark, "silver-log")) for _ in range(2))
    typed = typed_sales(raw).persist(StorageLevel.DISK_ONLY)  # each line parsed once for all runs
    try:
        whole.merge(raw, typed)
        stopped.merge(raw.where(F.col("run_date") <= F.lit(stop_after)), typed)
        stopped.merge(raw, typed)
    finally:
        typed.unpersist()
    days = raw.select("run_date").distinct().join(stopped.changes(), "run_date", "left").join(
        differing_rows(whole, stopped), "run_date", "left").fillna(0)
    upto = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per run date
    return days.select("run_date", (F.col("run_date") > F.lit(stop_after)).alias("resumed"),
                       F.sum("new_ids").over(upto).alias("silver_rows"), "new_ids", "changed_ids",
                       F.sum("delta").over(upto).alias("differing_rows"))


def sales_bronze_retention(spark: SparkSession, tables: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Drop bronze records older than ``keep_days`` that are no longer current; returns the history that stays."""
    raw = Tables(spark, tables).venda_raw
    sales = SalesLake(spark, Lake(scratch_dir(spark, "lake")))
    sales.ingest(raw, "landed")
    latest = raw.agg(F.max("run_date")).first()[0]
    if latest:
        prune_bronze(sales.bronze, latest - dt.timedelta(days=keep_days))
    return sales.bronze.read().select(*BRONZE_COLUMNS)


def sales_month_close(spark: SparkSession, tables: str) -> DataFrame:
    """Explain how each month's sales moved between its close and today."""
    t = Tables(spark, tables)
    return month_close(t.venda_raw, t.venda_db)


# -- the same rules as DuckDB statements, for the test-suite --------------------------------

SALES_REPLAY_RESUME_SQL = f"""
SELECT *, run_date > DATE '{STOP_AFTER}' AS resumed, 0 AS differing_rows FROM ({SALES_BACKFILL_REPLAY_SQL})
"""

_ORDER_SQL = "data_venda DESC NULLS LAST, run_date DESC, path DESC, line_no DESC, pos DESC"

SALES_BRONZE_RETENTION_SQL = f"""
SELECT * FROM ({SALES_BRONZE_SQL})
QUALIFY run_date >= (SELECT max(run_date) FROM venda_raw) - INTERVAL {KEEP_DAYS} DAY
     OR row_number() OVER (PARTITION BY id_venda ORDER BY {_ORDER_SQL}) = 1
"""

SALES_MONTH_CLOSE_SQL = f"""
WITH b AS ({SALES_BRONZE_SQL}),
dated AS (SELECT DISTINCT date_trunc('month', data_venda)::DATE AS month
          FROM (SELECT data_venda FROM b UNION ALL SELECT data_venda FROM venda_db) WHERE data_venda IS NOT NULL),
closes AS (SELECT month, min(run_date) AS close_date
           FROM dated JOIN (SELECT DISTINCT run_date FROM venda_raw) ON run_date > last_day(month) GROUP BY month),
then_known AS (
  SELECT c.month, b.* FROM closes c JOIN b ON b.run_date <= c.close_date
  QUALIFY row_number() OVER (PARTITION BY c.month, b.id_venda ORDER BY {_ORDER_SQL}) = 1),
closed AS (
  SELECT k.month, count(*) AS closed_sales, coalesce(sum(k.venda), 0) AS closed_total,
         count(*) FILTER (WHERE d.id_venda IS NULL) AS deleted,
         count(*) FILTER (WHERE d.id_venda IS NOT NULL AND date_trunc('month', d.data_venda) IS DISTINCT FROM k.month) AS moved_out
  FROM then_known k LEFT JOIN venda_db d ON d.id_venda = k.id_venda
  WHERE date_trunc('month', k.data_venda) = k.month GROUP BY k.month),
now_held AS (
  SELECT c.month, count(*) AS current_sales, coalesce(sum(d.venda), 0) AS current_total,
         count(*) FILTER (WHERE k.month IS NULL) AS late,
         count(*) FILTER (WHERE k.month IS NOT NULL AND date_trunc('month', k.data_venda) IS DISTINCT FROM c.month) AS moved_in,
         count(*) FILTER (WHERE date_trunc('month', k.data_venda) = c.month AND k.venda IS DISTINCT FROM d.venda) AS corrected
  FROM closes c JOIN venda_db d ON date_trunc('month', d.data_venda) = c.month
  LEFT JOIN then_known k ON k.month = c.month AND k.id_venda = d.id_venda GROUP BY c.month)
SELECT month, close_date, coalesce(closed_sales, 0) AS closed_sales, coalesce(closed_total, 0) AS closed_total,
       coalesce(late, 0) AS late, coalesce(moved_in, 0) AS moved_in, coalesce(deleted, 0) AS deleted,
       coalesce(moved_out, 0) AS moved_out, coalesce(corrected, 0) AS corrected,
       coalesce(current_sales, 0) AS current_sales, coalesce(current_total, 0) AS current_total
FROM closes LEFT JOIN closed USING (month) LEFT JOIN now_held USING (month)
WHERE closed_sales IS NOT NULL OR current_sales IS NOT NULL
"""
