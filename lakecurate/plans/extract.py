"""Sales extraction: high-water mark, incremental extract and the raw landing.

The mark of a run is the latest sales landing date strictly before the run
date (so a same-day rerun keeps the earlier mark); the extract takes source
rows dated on or after the mark minus the lookback, or everything on a first
run.  Only the one-row mark reaches the driver, and it becomes a literal that
the source scan (JDBC or Parquet) can push down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.functions import jsonvalues as J
from lakecurate.lake import Lake
from lakecurate.operators.array_line import read_array_line, write_array_line
from lakecurate.operators.sinks import land_json_lines, path_exists
from lakecurate.plans.lake import LOOKBACK_DAYS, sales_landings
from lakecurate.session import Tables, scratch_dir
from lakecurate.sources.database import SALES_SOURCE_SCHEMA, since

DEFAULT_RUN = dt.date(2025, 7, 1)
SHARD = "s000"


def sales_mark(files: DataFrame, run_date: dt.date) -> dt.date | None:
    """The latest sales landing date strictly before ``run_date``, or None."""
    row = sales_landings(files).where(F.col("landing_date") < F.lit(run_date)).agg(
        F.max("landing_date").alias("mark")).first()
    return row["mark"] if row else None


def completed_mark(spark: SparkSession, lake: Lake, run_date: dt.date) -> dt.date | None:
    """The latest date before ``run_date`` whose sales reached bronze in this lake, or None.

    A run that landed its extract but failed before bronze has no mark, so the
    next run extracts those days again.
    """
    if not path_exists(spark, lake.marks("venda")):
        return None
    return spark.read.schema("run_date date").parquet(lake.marks("venda")).where(
        F.col("run_date") < F.lit(run_date)).agg(F.max("run_date")).first()[0]


def extract_sales(source: DataFrame, files: DataFrame, run_date: dt.date,
                  lookback: int = LOOKBACK_DAYS) -> tuple[DataFrame, dt.date | None]:
    """(extract, bound) since the last landing of a file listing; see :func:`extract_since`."""
    return extract_since(source, sales_mark(files, run_date), lookback)


def extract_since(source: DataFrame, mark: dt.date | None,
                  lookback: int = LOOKBACK_DAYS) -> tuple[DataFrame, dt.date | None]:
    """(extract, bound): rows since ``mark`` less the lookback, or all rows on a first run (bound None)."""
    bound = mark - dt.timedelta(days=lookback) if mark else None
    return since(source, "data_venda", bound), bound


def land_extract(extract: DataFrame, lake: Lake, run_date: dt.date, shard: str = SHARD) -> str:
    """Land the extract as JSON Lines under raw/<run date>/<shard>/venda.json, replacing that day's file."""
    path = lake.raw(run_date, "venda", shard)
    land_json_lines(extract.select(*[c.split()[0] for c in SALES_SOURCE_SCHEMA.split(", ")]), path)
    return path


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """A landed extract read back with the source schema; broken lines fail the read."""
    return spark.read.schema(SALES_SOURCE_SCHEMA).option("mode", "FAILFAST").json(path)


def landing_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text lines of a landed extract, with the sale id each one carries."""
    lines = spark.read.text(path)
    rec = J.parse_json(F.col("value"))
    return lines.select(J.json_bigint(J.field(rec, "id_venda")).alias("id_venda"), F.col("value").alias("line"))


# -- registered queries ------------------------------------------------------------------------

def sales_full_extract(spark: SparkSession, tables: str, run_date: dt.date = DEFAULT_RUN) -> DataFrame:
    """First-run extract: land every source row under the run date and read the landing back."""
    t = Tables(spark, tables)
    lake = Lake(scratch_dir(spark, "lake"))
    return read_landing(spark, land_extract(t.venda_db, lake, run_date))


def sales_incremental_extract(spark: SparkSession, tables: str, run_date: dt.date = DEFAULT_RUN,
                              lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Daily extract since the last landing minus the lookback, landed and read back."""
    t = Tables(spark, tables)
    extract, _ = extract_sales(t.venda_db, t.lake_files, run_date, lookback)
    lake = Lake(scratch_dir(spark, "lake"))
    return read_landing(spark, land_extract(extract, lake, run_date))


def sales_raw_landing(spark: SparkSession, tables: str, run_date: dt.date = DEFAULT_RUN) -> DataFrame:
    """The JSON line written for each extracted sale of the run."""
    t = Tables(spark, tables)
    extract, _ = extract_sales(t.venda_db, t.lake_files, run_date)
    lake = Lake(scratch_dir(spark, "lake"))
    return landing_lines(spark, land_extract(extract, lake, run_date))


def sales_one_line_landing(spark: SparkSession, tables: str, run_date: dt.date = DEFAULT_RUN) -> DataFrame:
    """Land the whole source as one JSON array on one line, and read that line with many tasks.

    Returns each sale with its place in the array.
    """
    path = Lake(scratch_dir(spark, "lake")).raw(run_date, "venda")
    write_array_line(Tables(spark, tables).venda_db, path)
    return read_array_line(spark, path, SALES_SOURCE_SCHEMA)


# -- the same rules as DuckDB statements, for the test-suite --------------------------------

_MARK_SQL = """(SELECT max(CAST(split_part(path, '/', 2) AS DATE)) FROM lake_files
   WHERE starts_with(path, 'raw/') AND ends_with(path, 'venda.json')
     AND regexp_full_match(split_part(path, '/', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     AND TRY_CAST(split_part(path, '/', 2) AS DATE) < DATE '2025-07-01')"""

SALES_INCREMENTAL_EXTRACT_SQL = f"""
SELECT * FROM venda_db
WHERE {_MARK_SQL} IS NULL OR data_venda >= CAST({_MARK_SQL} - INTERVAL 3 DAY AS DATE)
"""

SALES_FULL_EXTRACT_SQL = "SELECT * FROM venda_db"
