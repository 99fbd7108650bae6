"""Sales runs on a bronze history whose batches can replace one another.

Landings are sometimes wrong, late or superseded.  The jobs here keep bronze in a
:class:`BatchHistory` and silver in a :class:`SnapshotTable`: a landing is redone,
a second source added, or silver brought in line with the source by naming other
batches, never by changing files that readers use.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.lake import Lake
from lakecurate.operators.joins import lookup_join
from lakecurate.operators.snapshots import BatchHistory, SnapshotTable
from lakecurate.operators.versions import null_safe_differs
from lakecurate.plans import extract as ex
from lakecurate.plans.lake import batch_sequence
from lakecurate.plans.sales import (BRONZE_COLUMNS, SALES_BRONZE_SQL, SALES_SILVER_LATEST_SQL, SILVER_COLUMNS, VALUES,
                                    bronze_of, checked_records, problems_of)
from lakecurate.plans.sales_runs import BRONZE_SCHEMA, RANK_FIELDS, latest_with_lineage
from lakecurate.session import Tables, scratch_dir

QUARANTINE_SCHEMA = "path string, line_no bigint, pos int, reason string, run_date date"
ID_BLOCK = 1_000_000  # sale ids that are compared by one checksum
REDONE_RUN = dt.date(2025, 3, 31)
SECOND_SOURCE_RUN = dt.date(2025, 6, 30)


class SalesLake:
    """Bronze, quarantine and silver of the sales feed in one lake folder."""

    def __init__(self, spark: SparkSession, lake: Lake, extra_columns: str = ""):
        self.spark, self.lake = spark, lake
        self.bronze = BatchHistory(spark, f"{lake.bronze('venda')}_batches", BRONZE_SCHEMA + extra_columns)
        self.quarantine = BatchHistory(spark, f"{lake.quarantine('venda')}_batches", QUARANTINE_SCHEMA)
        self.silver = SnapshotTable(spark, f"{lake.silver('venda')}_versions")

    def ingest(self, raw: DataFrame, source: str) -> None:
        """Type raw lines into one batch per run date, and quarantine their problems; each line is parsed once."""
        dates = [row.run_date for row in raw.select("run_date").distinct().collect()]
        checked = checked_records(raw).persist(StorageLevel.DISK_ONLY)
        try:
            self.quarantine.append(problems_of(checked), source, dates)
            self.bronze.append(bronze_of(checked), source, dates)
        finally:
            checked.unpersist()

    def land(self, extract: DataFrame, run_date: dt.date, source: str, replaced: Column | None = None) -> None:
        """Land an extract in a file of its source, and append it to bronze in place of the batches that it replaces."""
        path = ex.land_extract(extract, self.lake, run_date, source)
        records = ex.read_landing(self.spark, path).select(
            F.lit(path.removeprefix(f"{self.lake.root}/")).alias("path"), F.lit(run_date).alias("run_date"),
            F.col("id_venda").alias("line_no"), F.lit(1).alias("pos"), "id_venda", *VALUES)
        problems = records.where("id_venda IS NULL").select("path", "run_date", "line_no", "pos", F.lit("null_key").alias("reason"))
        self.quarantine.append(problems, source, [run_date], replaced)
        self.bronze.append(records, source, [run_date], replaced)

    def rebuild_silver(self) -> DataFrame:
        """The current version of every sale in the batches that count, as a new version of silver."""
        return self.silver.replace(latest_with_lineage(self.bronze.read()))


def redo_landing(sales: SalesLake, extract: DataFrame, run_date: dt.date, source: str = ex.SHARD) -> DataFrame:
    """Put a fresh extract in place of everything that landed on ``run_date``, and rebuild silver.

    Batches of other dates stay as they are, and so does the latest landing date,
    from which the next run's mark is taken.  Doing it again changes nothing.
    """
    sales.land(extract, run_date, source, replaced=F.col("run_date") == F.lit(run_date))
    return sales.rebuild_silver()


def trace(bronze: DataFrame) -> DataFrame:
    """Where each current sale comes from: file, line and batch, the number of files with it, and its first date.

    Records are first reduced to one per sale and file, which also bounds the
    group of records without an id.
    """
    best = F.max(F.struct(*RANK_FIELDS, "batch_seq"))
    in_file = bronze.groupBy("id_venda", "path").agg(best.alias("win"), F.min("run_date").alias("first_run_date"))
    sales = in_file.groupBy("id_venda").agg(F.max("win").alias("win"), F.count("*").alias("landings"),
                                            F.min("first_run_date").alias("first_run_date"))
    return sales.select("id_venda", "win.path", "win.run_date", "win.line_no", "win.pos", "win.batch_seq", "landings",
                        "first_run_date")


def changed_blocks(old: DataFrame, new: DataFrame, block_ids: int = ID_BLOCK) -> DataFrame:
    """``block``: the ranges of sale ids whose rows differ between two tables, by count and checksum."""
    def sums(table: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64(*SILVER_COLUMNS, *[F.col(column).isNull() for column in SILVER_COLUMNS])
        return table.groupBy(_block(block_ids).alias("block")).agg(
            F.struct(F.count("*"), F.sum(row.cast("decimal(38,0)"))).alias(name))

    both = sums(old, "old").join(sums(new, "new"), "block", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("block")


def _block(block_ids: int) -> Column:
    return F.coalesce(F.floor(F.col("id_venda") / block_ids), F.lit(-2**62)).cast("long")


def repair_actions(old: DataFrame, new: DataFrame, block_ids: int = ID_BLOCK) -> DataFrame:
    """Per sale of either table, what turns ``old`` into ``new``: insert, delete, update or keep.

    Only ranges of ids whose checksums differ are compared row by row.  The
    values are those of ``new``.
    """
    changed = changed_blocks(old, new, block_ids).withColumn("changed", F.lit(True)).checkpoint()  # a row per block
    old, new = (lookup_join(table.select(*SILVER_COLUMNS, _block(block_ids).alias("block")), changed, "block")
                for table in (old, new))
    kept = new.where("changed IS NULL").select("id_venda", F.lit("keep").alias("action"), *VALUES)
    before, after = (table.where("changed").select("id_venda", F.struct(*VALUES).alias(name))
                     for table, name in ((old, "before"), (new, "after")))
    both = before.join(after, before["id_venda"].eqNullSafe(after["id_venda"]), "full").select(
        F.coalesce(before["id_venda"], after["id_venda"]).alias("id_venda"), "before", "after")
    action = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete") \
        .when(null_safe_differs(VALUES, "before", "after"), "update").otherwise("keep")
    return kept.unionByName(both.select("id_venda", action.alias("action"), "after.*"))


def resync(sales: SalesLake, source: DataFrame, run_date: dt.date) -> DataFrame:
    """Make silver hold exactly the source's sales; returns the actions that this took.

    The whole source lands as a new batch that replaces all earlier ones, so
    deleted sales and old values don't come back with a later rebuild.
    """
    before = sales.silver.read()
    sales.land(source, run_date, "resync", replaced=F.lit(True))
    return repair_actions(before, sales.rebuild_silver())


# -- registered queries ------------------------------------------------------------------------

def _filled_lake(spark: SparkSession, raw: DataFrame) -> SalesLake:
    sales = SalesLake(spark, Lake(scratch_dir(spark, "lake")))
    sales.ingest(raw, "landed")
    return sales


def sales_landing_redo(spark: SparkSession, tables: str, run_date: dt.date = REDONE_RUN) -> DataFrame:
    """Redo one past landing with a fresh extract; returns the silver that follows, with each sale's landing date."""
    t = Tables(spark, tables)
    extract, _ = ex.extract_sales(t.venda_db, t.lake_files, run_date)
    return redo_landing(_filled_lake(spark, t.venda_raw), extract, run_date).select(*SILVER_COLUMNS, "run_date")


def sales_two_sources_one_day(spark: SparkSession, tables: str, run_date: dt.date = SECOND_SOURCE_RUN) -> DataFrame:
    """Land a second source's extract beside the first source's files; returns every bronze record of both."""
    t = Tables(spark, tables)
    sales = _filled_lake(spark, t.venda_raw)
    sales.land(ex.extract_sales(t.venda_db, t.lake_files, run_date)[0], run_date, "second")
    return sales.bronze.read().select(
        F.when(F.col("source") == "landed", 1).otherwise(2).alias("source"), "run_date", "id_venda", *VALUES)


def sales_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """The file, line and batch that supplied each current sale, from a bronze history that keeps all three."""
    raw = Tables(spark, tables).venda_raw
    sales = SalesLake(spark, Lake(scratch_dir(spark, "lake")), ", batch_seq long")
    records = bronze_of(checked_records(raw)).select(*BRONZE_COLUMNS)
    dates = [row.run_date for row in raw.select("run_date").distinct().collect()]
    sales.bronze.append(lookup_join(records, batch_sequence(raw), ["path", "run_date"]), "landed", dates)
    return trace(sales.bronze.read())


def sales_source_resync(spark: SparkSession, tables: str, run_date: dt.date = ex.DEFAULT_RUN) -> DataFrame:
    """Bring silver in line with the source; returns what happened to each sale."""
    t = Tables(spark, tables)
    sales = _filled_lake(spark, t.venda_raw)
    sales.rebuild_silver()
    return resync(sales, t.venda_db, run_date)


# -- the same rules as DuckDB statements, for the test-suite --------------------------------

def _extract_sql(run_date: dt.date) -> str:
    return ex.SALES_INCREMENTAL_EXTRACT_SQL.replace(ex.DEFAULT_RUN.isoformat(), run_date.isoformat())


SALES_LANDING_REDO_SQL = f"""
WITH b AS (
  SELECT path, run_date, line_no, pos, id_venda, id_funcionario, id_categoria, data_venda, venda
  FROM ({SALES_BRONZE_SQL}) WHERE run_date <> DATE '{REDONE_RUN}'
  UNION ALL
  SELECT '', DATE '{REDONE_RUN}', id_venda, 1, id_venda, id_funcionario, id_categoria, data_venda, venda
  FROM ({_extract_sql(REDONE_RUN)}))
SELECT id_venda, id_funcionario, id_categoria, data_venda, venda, run_date FROM b
QUALIFY row_number() OVER (PARTITION BY id_venda ORDER BY data_venda DESC NULLS LAST, run_date DESC, path DESC,
                           line_no DESC, pos DESC) = 1
"""

SALES_TWO_SOURCES_ONE_DAY_SQL = f"""
SELECT 1 AS source, run_date, id_venda, id_funcionario, id_categoria, data_venda, venda FROM ({SALES_BRONZE_SQL})
UNION ALL
SELECT 2, DATE '{SECOND_SOURCE_RUN}', id_venda, id_funcionario, id_categoria, data_venda, venda
FROM ({_extract_sql(SECOND_SOURCE_RUN)})
"""

SALES_LINEAGE_SQL = f"""
WITH b AS ({SALES_BRONZE_SQL}),
files AS (SELECT path, row_number() OVER (ORDER BY run_date, path) AS batch_seq
          FROM (SELECT DISTINCT path, run_date FROM venda_raw)),
seen AS (SELECT id_venda, count(DISTINCT path) AS landings, min(run_date) AS first_run_date FROM b GROUP BY id_venda)
SELECT b.id_venda, b.path, b.run_date, b.line_no, b.pos, f.batch_seq, s.landings, s.first_run_date
FROM b JOIN files f USING (path) JOIN seen s ON s.id_venda IS NOT DISTINCT FROM b.id_venda
QUALIFY row_number() OVER (PARTITION BY b.id_venda ORDER BY b.data_venda DESC NULLS LAST, b.run_date DESC, b.path DESC,
                           b.line_no DESC, b.pos DESC) = 1
"""

SALES_SOURCE_RESYNC_SQL = f"""
SELECT coalesce(d.id_venda, s.id_venda) AS id_venda,
       CASE WHEN s.found IS NULL THEN 'insert' WHEN d.found IS NULL THEN 'delete'
            WHEN (s.id_funcionario, s.id_categoria, s.data_venda, s.venda) IS DISTINCT FROM
                 (d.id_funcionario, d.id_categoria, d.data_venda, d.venda) THEN 'update' ELSE 'keep' END AS action,
       d.id_funcionario, d.id_categoria, d.data_venda, d.venda
FROM (SELECT *, true AS found FROM venda_db) d
FULL JOIN (SELECT *, true AS found FROM ({SALES_SILVER_LATEST_SQL})) s ON s.id_venda = d.id_venda
"""
