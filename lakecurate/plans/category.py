"""Category feed: files dropped by hand -> bronze batches -> one row per category.

A drop is one file per run date; ``row_seq`` is the 0-based row position in
the file.  Bronze keeps every dropped row.  Silver keeps, per id, the row of
the newest drop, and inside that drop the first occurrence of the id.  Rows
without an id form one group, as the null key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.functions.jsonvalues import trim_space
from lakecurate.lake import Lake
from lakecurate.operators.dedup import first_per_key
from lakecurate.operators.sinks import (MissingInput, append_batch, overwrite_snapshot, read_history,
                                        require_data_files)
from lakecurate.session import Tables, scratch_dir

DROP_COLUMNS = ["run_date", "row_seq", "id", "nome_categoria", "descricao"]
# The widest bronze schema: drops before descricao existed read it as null.
BRONZE_SCHEMA = "row_seq bigint, id bigint, nome_categoria string, descricao string, run_date date"


def bronze_rows(drops: DataFrame) -> DataFrame:
    """Dropped rows as bronze keeps them; a drop without descricao gives null there."""
    if "descricao" not in drops.columns:
        drops = drops.withColumn("descricao", F.lit(None).cast("string"))
    return drops.select(*DROP_COLUMNS)


def current_categories(bronze: DataFrame) -> DataFrame:
    """Silver: per id, the newest drop's first row holding it."""
    return first_per_key(bronze, ["id"], [F.col("run_date").desc(), F.col("row_seq").asc()]).select(
        "id", "nome_categoria", "descricao")


def names_per_drop(bronze: DataFrame) -> DataFrame:
    """The name of each non-null id in each drop: that of its lowest row_seq."""
    rows = bronze.where(F.col("id").isNotNull())
    return first_per_key(rows, ["id", "run_date"], [F.col("row_seq").asc()]).select(
        "id", "run_date", F.col("nome_categoria").alias("name"))


def renames(bronze: DataFrame) -> DataFrame:
    """Name changes between consecutive drops holding an id; real_change ignores case and spacing."""
    names = names_per_drop(bronze)
    w = Window.partitionBy("id").orderBy("run_date")
    paired = names.select("id", "run_date", "name",
                          F.lag("run_date").over(w).alias("previous_run_date"),
                          F.lag("name").over(w).alias("old_name"))
    norm_old = F.lower(trim_space(F.col("old_name")))
    norm_new = F.lower(trim_space(F.col("name")))
    return (paired.where(F.col("previous_run_date").isNotNull() & ~F.col("name").eqNullSafe(F.col("old_name")))
                  .select("id", "run_date", "previous_run_date", "old_name", F.col("name").alias("new_name"),
                          (~norm_old.eqNullSafe(norm_new)).alias("real_change")))


# -- jobs over a lake ------------------------------------------------------------------------

def ingest_drop(drops: DataFrame, lake: Lake, run_date=None) -> None:
    """Append dropped files to bronze, one batch per run date, row positions kept.

    With ``run_date`` only that day's drop is read, and a missing drop fails
    the job; without it every drop is appended in one job.
    """
    if run_date is not None:
        drops = drops.where(F.col("run_date") == F.lit(run_date))
        if drops.isEmpty():
            raise MissingInput(f"no category drop for {run_date}")
    append_batch(bronze_rows(drops), lake.bronze("categoria"))


def read_category_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_history(spark, lake.bronze("categoria"), BRONZE_SCHEMA).select(*DROP_COLUMNS)


def rebuild_category_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rewrite the category snapshot from every bronze batch, compacted by size; fails first if there is none."""
    require_data_files(spark, lake.bronze("categoria"))
    overwrite_snapshot(current_categories(read_category_bronze(spark, lake)), lake.silver("categoria"))
    return spark.read.parquet(lake.silver("categoria"))


def category_lake(spark: SparkSession, tables: str) -> Lake:
    lake = Lake(scratch_dir(spark, "lake"))
    ingest_drop(Tables(spark, tables).categoria_drop, lake)
    return lake


# -- registered queries ------------------------------------------------------------------------

def category_bronze_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every dropped category row, as the bronze history keeps it."""
    return bronze_rows(Tables(spark, tables).categoria_drop)


def category_silver_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per category id from all drops, newest drop first."""
    return current_categories(bronze_rows(Tables(spark, tables).categoria_drop))


def category_bronze_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Append every drop to the category bronze history and read it back."""
    return read_category_bronze(spark, category_lake(spark, tables))


def category_silver_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the one-file category snapshot from bronze and read it back."""
    return rebuild_category_silver(spark, category_lake(spark, tables)).select("id", "nome_categoria", "descricao")


def category_name_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Category renames between consecutive drops, real ones apart from case and spacing noise."""
    return renames(bronze_rows(Tables(spark, tables).categoria_drop))


def category_drop_missing_days(spark: SparkSession, tables: str) -> DataFrame:
    """Run dates with no category drop, with the latest earlier drop."""
    t = Tables(spark, tables)
    runs = t.venda_raw.select("run_date").distinct()
    drops = t.categoria_drop.select("run_date").distinct()
    # Both sides are one row per calendar day, so the as-of lookup is a window
    # over a calendar-sized union.
    both = runs.select("run_date", F.lit(False).alias("is_drop")).unionByName(
        drops.select("run_date", F.lit(True).alias("is_drop")))
    w = Window.orderBy("run_date", "is_drop").rowsBetween(Window.unboundedPreceding, -1)
    marked = both.withColumn("last_drop", F.max(F.when(F.col("is_drop"), F.col("run_date"))).over(w))
    return (marked.where(~F.col("is_drop"))
                  .join(drops, "run_date", "left_anti")
                  .select("run_date", "last_drop"))


# -- the same rules as DuckDB statements, for the test-suite --------------------------------

CATEGORY_SILVER_SNAPSHOT_SQL = """
SELECT id, nome_categoria, descricao FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date DESC, row_seq ASC) AS rn FROM categoria_drop
) WHERE rn = 1
"""

CATEGORY_NAME_CHANGES_SQL = """
WITH names AS (
  SELECT id, run_date, nome_categoria AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY id, run_date ORDER BY row_seq) AS rn
    FROM categoria_drop WHERE id IS NOT NULL) WHERE rn = 1),
paired AS (
  SELECT id, run_date, name,
         lag(run_date) OVER (PARTITION BY id ORDER BY run_date) AS previous_run_date,
         lag(name) OVER (PARTITION BY id ORDER BY run_date) AS old_name
  FROM names)
SELECT id, run_date, previous_run_date, old_name, name AS new_name,
       lower(trim(old_name)) IS DISTINCT FROM lower(trim(name)) AS real_change
FROM paired WHERE previous_run_date IS NOT NULL AND name IS DISTINCT FROM old_name
"""

CATEGORY_DROP_MISSING_DAYS_SQL = """
SELECT r.run_date, (SELECT max(d.run_date) FROM categoria_drop d WHERE d.run_date < r.run_date) AS last_drop
FROM (SELECT DISTINCT run_date FROM venda_raw) r
WHERE r.run_date NOT IN (SELECT run_date FROM categoria_drop)
"""

CATEGORY_BRONZE_INGEST_SQL = "SELECT run_date, row_seq, id, nome_categoria, descricao FROM categoria_drop"
