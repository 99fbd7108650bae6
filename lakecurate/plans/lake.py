"""The object-store listing: landings, marks, gaps, storage and batch numbers.

A landing is an object ``raw/<YYYY-MM-DD>/.../<entity>.json`` (or ``.parquet``)
whose second path segment is a valid calendar date.  Folder markers, notes,
backup copies, upper-case suffixes and non-date folders are strays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.functions.dates import is_iso_date_text, iso_date, lookback_bound
from lakecurate.functions.paths import file_stem, segment, segments
from lakecurate.lake import Lake
from lakecurate.plans import sales
from lakecurate.session import Tables

LOOKBACK_DAYS = 3
ENTITIES = ("venda", "funcionario", "categoria")


def landed_folders(spark: SparkSession, lake: Lake) -> DataFrame:
    """Listing (path, size_bytes, modified) of the raw landings that this library's jobs wrote.

    Spark writes a landing as a folder of part files; it is listed as the one file it stands for.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "part-*").load(f"{lake.root}/raw")
    landing = F.regexp_extract("path", r".*/(raw/\d{4}-\d\d-\d\d/.*)/[^/]+$", 1)
    return found.groupBy(landing.alias("path")).agg(
        F.sum("length").alias("size_bytes"), F.max("modificationTime").alias("modified")).where("path <> ''")


def landings(files: DataFrame) -> DataFrame:
    """Every raw landing: path, landing_date, entity, size_bytes."""
    path = F.col("path")
    second = segment(path, 2)
    keep = path.startswith("raw/") & is_iso_date_text(second) & (path.endswith(".json") | path.endswith(".parquet"))
    return files.where(keep).select("path", iso_date(second).alias("landing_date"),
                                    file_stem(path).alias("entity"), "size_bytes")


def sales_landings(files: DataFrame) -> DataFrame:
    return landings(files).where(F.col("path").endswith("venda.json"))


def landing_dates(files: DataFrame) -> DataFrame:
    """Distinct sales landing dates with file counts and bytes."""
    return sales_landings(files).groupBy("landing_date").agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))


def marks(dates: DataFrame, next_run: dt.date, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Per run date: the mark (latest landing strictly before it), the bound and full_extract.

    ``dates`` holds one row per landing date, a calendar-sized table.
    """
    runs = dates.select(F.col("landing_date").alias("run_date"), F.lit(True).alias("landed")).unionByName(
        dates.sparkSession.createDataFrame([(next_run, False)], "run_date date, landed boolean"))
    runs = runs.groupBy("run_date").agg(F.max("landed").alias("landed"))
    before = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    out = runs.withColumn("mark", F.max(F.when(F.col("landed"), F.col("run_date"))).over(before))
    return out.select("run_date", "mark", lookback_bound(F.col("mark"), lookback).alias("bound"),
                      F.col("mark").isNull().alias("full_extract"))


def storage_summary(files: DataFrame) -> DataFrame:
    """Files, bytes and write times per (layer, entity)."""
    segs = segments(F.col("path"))
    n = F.size(segs)
    layer = segs.getItem(0)
    second = F.try_element_at(segs, F.lit(2))
    entity = (
        F.when((layer == "raw") & (n >= 3) & is_iso_date_text(second), file_stem(F.col("path")))
        .when((layer != "raw") & (n >= 3), second)
        .otherwise(F.lit("other"))
    )
    return (files.select(layer.alias("layer"), entity.alias("entity"), "size_bytes", "modified")
                 .groupBy("layer", "entity")
                 .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"),
                      F.min("modified").alias("first_modified"), F.max("modified").alias("last_modified")))


def bronze_presence(files: DataFrame) -> DataFrame:
    """Per feed: the Parquet data files in its bronze history, and whether silver may run."""
    spark = files.sparkSession
    feeds = spark.createDataFrame([(e,) for e in ENTITIES], "entity string")
    entity = segment(F.col("path"), 2)
    data = files.where(F.col("path").startswith("bronze/") & F.col("path").endswith(".parquet")
                       & (F.size(segments(F.col("path"))) >= 3)).select(entity.alias("entity"))
    counts = data.groupBy("entity").agg(F.count("*").alias("files"))
    return (feeds.join(counts, "entity", "left")
                 .select("entity", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"))
                 .withColumn("ready", F.col("files") > 0))


def batch_sequence(raw: DataFrame) -> DataFrame:
    """A dense batch number per landing file, ordered by run_date then path.

    Numbered without a global sort: files are numbered inside their run date,
    and each run date is offset by the files of earlier dates (a calendar-sized
    running sum).
    """
    paths = raw.select("path", "run_date").distinct()
    per_day = paths.groupBy("run_date").agg(F.count("*").alias("n"))
    offsets = per_day.select("run_date", F.coalesce(F.sum("n").over(
        Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("run_date").orderBy("path"))
    return (paths.withColumn("within", within).join(F.broadcast(offsets), "run_date")
                 .select("path", "run_date", (F.col("offset") + F.col("within")).cast("bigint").alias("batch_seq")))


# -- registered queries ------------------------------------------------------------------------

def landed_files_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw landing in the object store with its landing date and entity."""
    return landings(Tables(spark, tables).lake_files)


def sales_landing_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct dates holding a sales landing, with file counts and bytes."""
    return landing_dates(Tables(spark, tables).lake_files)


def sales_high_water_mark(spark: SparkSession, tables: str, next_run: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """For each sales run (and the next one), the mark and the lookback bound."""
    return marks(landing_dates(Tables(spark, tables).lake_files), next_run)


def landing_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Gaps of more than one day between consecutive landings of each feed."""
    dates = landings(Tables(spark, tables).lake_files).select("entity", "landing_date").distinct()
    w = Window.partitionBy("entity").orderBy("landing_date")
    paired = dates.select("entity", F.lag("landing_date").over(w).alias("from_date"),
                          F.col("landing_date").alias("to_date"))
    gap = F.datediff("to_date", "from_date")
    return paired.where(gap > 1).select("entity", "from_date", "to_date", gap.cast("int").alias("gap_days"))


def lake_storage_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Files and bytes per layer and entity, with first and last write times."""
    return storage_summary(Tables(spark, tables).lake_files)


def bronze_presence_check(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each feed's bronze history holds data files before silver is rebuilt."""
    return bronze_presence(Tables(spark, tables).lake_files)


def empty_landing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Sales landings that brought no record yet moved the incremental mark."""
    t = Tables(spark, tables)
    with_records = sales.json_records(t.venda_raw).select("path").distinct()
    return (sales_landings(t.lake_files).join(with_records, "path", "left_anti")
                .select("path", "landing_date", "size_bytes",
                        lookback_bound(F.col("landing_date"), LOOKBACK_DAYS).alias("next_bound")))


def landing_batch_sequence(spark: SparkSession, tables: str) -> DataFrame:
    """A dense, ordered batch number for every sales landing file."""
    return batch_sequence(Tables(spark, tables).venda_raw)


# -- the same rules as DuckDB statements, for the test-suite --------------------------------

LANDED_FILES_LISTING_SQL = r"""
SELECT path, CAST(split_part(path, '/', 2) AS DATE) AS landing_date,
       split_part(split_part(path, '/', -1), '.', 1) AS entity, size_bytes
FROM lake_files
WHERE starts_with(path, 'raw/')
  AND regexp_full_match(split_part(path, '/', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(split_part(path, '/', 2) AS DATE) IS NOT NULL
  AND (ends_with(path, '.json') OR ends_with(path, '.parquet'))
"""

SALES_LANDING_DATES_SQL = f"""
SELECT landing_date, count(*)::BIGINT AS files, sum(size_bytes)::BIGINT AS bytes
FROM ({LANDED_FILES_LISTING_SQL}) WHERE ends_with(path, 'venda.json') GROUP BY landing_date
"""

SALES_HIGH_WATER_MARK_SQL = f"""
WITH d AS (SELECT DISTINCT landing_date FROM ({SALES_LANDING_DATES_SQL})),
r AS (SELECT landing_date AS run_date FROM d UNION SELECT DATE '2025-07-01')
SELECT run_date, m AS mark, CAST(m - INTERVAL 3 DAY AS DATE) AS bound, m IS NULL AS full_extract
FROM (SELECT run_date, (SELECT max(landing_date) FROM d WHERE landing_date < r.run_date) AS m FROM r)
"""

LANDING_GAP_REPORT_SQL = f"""
SELECT entity, from_date, to_date, CAST(to_date - from_date AS INTEGER) AS gap_days FROM (
  SELECT entity, lag(landing_date) OVER (PARTITION BY entity ORDER BY landing_date) AS from_date,
         landing_date AS to_date
  FROM (SELECT DISTINCT entity, landing_date FROM ({LANDED_FILES_LISTING_SQL})))
WHERE to_date - from_date > 1
"""

LAKE_STORAGE_SUMMARY_SQL = r"""
WITH s AS (
  SELECT *, string_split(path, '/') AS segs FROM lake_files)
SELECT split_part(path, '/', 1) AS layer,
       CASE WHEN split_part(path, '/', 1) = 'raw' AND len(segs) >= 3
                 AND regexp_full_match(segs[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(segs[2] AS DATE) IS NOT NULL
            THEN split_part(segs[len(segs)], '.', 1)
            WHEN split_part(path, '/', 1) <> 'raw' AND len(segs) >= 3 THEN segs[2]
            ELSE 'other' END AS entity,
       count(*)::BIGINT AS files, sum(size_bytes)::BIGINT AS bytes,
       min(modified) AS first_modified, max(modified) AS last_modified
FROM s GROUP BY ALL
"""

BRONZE_PRESENCE_CHECK_SQL = """
SELECT e.entity, count(f.path)::BIGINT AS files, count(f.path) > 0 AS ready
FROM (VALUES ('venda'), ('funcionario'), ('categoria')) e(entity)
LEFT JOIN lake_files f ON starts_with(f.path, 'bronze/' || e.entity || '/') AND ends_with(f.path, '.parquet')
GROUP BY e.entity
"""

LANDING_BATCH_SEQUENCE_SQL = """
SELECT path, run_date, row_number() OVER (ORDER BY run_date, path)::BIGINT AS batch_seq
FROM (SELECT DISTINCT path, run_date FROM venda_raw)
"""

EMPTY_LANDING_REPORT_SQL = f"""
SELECT l.path, l.landing_date, l.size_bytes, CAST(l.landing_date - INTERVAL 3 DAY AS DATE) AS next_bound
FROM ({LANDED_FILES_LISTING_SQL}) l
WHERE ends_with(l.path, 'venda.json')
  AND l.path NOT IN (SELECT DISTINCT path FROM ({sales.RAW_JSON_RECORDS_SQL}))
"""
