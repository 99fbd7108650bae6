"""Sales runs over a lake: bronze batches, silver rebuild and merge, replays and histories.

Every run writes one named batch of bronze, quarantine and marks.  Other
batches are never rewritten, so two sources may land on one date, and a rerun
replaces its own batch as a whole.  The mark of a run date is written only after
its bronze batch, so a failed run does not advance it.

Silver keeps the winner's lineage (run_date, path, line_no, pos) next to the
published columns.  Because the silver order is total and associative,
a new landing can be merged into an existing silver table by recomputing only
the ids it touches, and the whole history of silver states can be derived in
one pass as a running winner per sale (versions, change feed, replay report).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.lake import Lake
from lakecurate.operators.dedup import top_per_key
from lakecurate.operators.sinks import (MissingInput, append_batch, overwrite_snapshot, path_exists, read_history,
                                        replace_batch, require_data_files)
from lakecurate.operators.versions import null_safe_differs, running_winner, version_ranges
from lakecurate.plans import extract as ex
from lakecurate.plans.sales import (BRONZE_COLUMNS, SALES_BRONZE_QUARANTINE_SQL, SALES_BRONZE_SQL,
                                    SALES_SILVER_LATEST_SQL, SILVER_COLUMNS, VALUES, bronze_of, checked_records,
                                    latest_sales, problems_of, quarantine, silver_order, typed_sales)
from lakecurate.session import Tables, scratch_dir

BRONZE_SCHEMA = ("path string, line_no bigint, pos int, id_venda bigint, id_funcionario bigint, "
                 "id_categoria bigint, data_venda date, venda double, run_date date")
SILVER_LINEAGE = [*SILVER_COLUMNS, "run_date", "path", "line_no", "pos"]
RANK_FIELDS = ["data_venda", "run_date", "path", "line_no", "pos"]


# -- bronze ------------------------------------------------------------------------------------

def write_bronze(raw: DataFrame, lake: Lake, batch: str) -> dict[str, int]:
    """Type raw lines into a batch of bronze, quarantine their problems, then advance the marks.

    Returns the rows each write stored (bronze records, quarantine rows, marks),
    counted by the writes themselves.  Each line is parsed once: the checked
    records are kept on the executors' disks (recomputed from the raw lines if
    an executor is lost) while bronze and quarantine are written from them.
    Once bronze is written, the quarantine and the marks (both small) are
    written as two concurrent jobs.
    """
    checked = checked_records(raw).persist(StorageLevel.DISK_ONLY)
    try:
        written = {"bronze": replace_batch(bronze_of(checked), lake.bronze("venda"), batch, ["run_date"], observe=True)}
        marks = raw.groupBy("run_date").agg(F.count("*").alias("raw_lines"))
        with ThreadPoolExecutor(max_workers=2) as pool:
            problems = pool.submit(replace_batch, problems_of(checked), lake.quarantine("venda"), batch, observe=True)
            marked = pool.submit(replace_batch, marks, lake.marks("venda"), batch, observe=True)
            written["quarantine"], written["marks"] = problems.result(), marked.result()
    finally:
        checked.unpersist()
    return written


def ingest_sales_day(raw: DataFrame, lake: Lake, run_date: dt.date) -> dict[str, int]:
    """One run date's bronze batch; reads only that date's landing and fails if it is missing."""
    day = raw.where(F.col("run_date") == F.lit(run_date))
    if day.isEmpty():
        raise MissingInput(f"no sales landing for {run_date}")
    return write_bronze(day, lake, run_date.isoformat())


def backfill_sales_bronze(raw: DataFrame, lake: Lake, batch: str = "backfill") -> dict[str, int]:
    """All run dates of ``raw`` at once, as one batch with a bronze partition per run date."""
    return write_bronze(raw, lake, batch)


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_history(spark, lake.bronze("venda"), BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


# -- silver ------------------------------------------------------------------------------------

def latest_with_lineage(typed: DataFrame) -> DataFrame:
    """Silver rows with the winner's lineage kept for later merges."""
    return top_per_key(typed, ["id_venda"], silver_order()).select(*SILVER_LINEAGE)


def rebuild_sales_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild silver from all of bronze and overwrite it; fails first if bronze has no data files."""
    require_data_files(spark, lake.bronze("venda"))
    overwrite_snapshot(latest_with_lineage(read_bronze(spark, lake)), lake.silver("venda"))
    return spark.read.parquet(lake.silver("venda"))


def merge_landing(silver: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert a landing's typed records into silver (with lineage).

    Only ids present in the landing are recomputed: their old row competes with
    the new records under the silver order.  Every other row passes through
    unchanged.  Merging the same landing twice gives the same table.
    """
    ids = new.select("id_venda").distinct()
    cond = silver["id_venda"].eqNullSafe(ids["id_venda"])
    touched = silver.join(ids, cond, "left_semi")
    untouched = silver.join(ids, cond, "left_anti")
    contenders = touched.unionByName(new.select(*SILVER_LINEAGE))
    return untouched.unionByName(top_per_key(contenders, ["id_venda"], silver_order()).select(*SILVER_LINEAGE))


def daily_sales_run(spark: SparkSession, source: DataFrame, files: DataFrame | None, lake: Lake,
                    run_date: dt.date, shard: str = ex.SHARD) -> DataFrame:
    """One run: extract, land under raw/<run date>/, append to bronze, rebuild silver.

    The extract starts at the last date that this lake's bronze holds, less the
    lookback; ``files``, a listing of landings, takes the marks' place for a lake
    that others fill.  ``shard`` names the source: each has a landing and a
    bronze batch of its own.  Each step replaces its own output, so rerunning
    after a stop at any step gives the same tables.  The mark is written after
    the bronze batch.
    """
    mark = ex.completed_mark(spark, lake, run_date) if files is None else ex.sales_mark(files, run_date)
    extract, _ = ex.extract_since(source, mark)
    landing = ex.land_extract(extract, lake, run_date, shard)
    batch = f"{run_date.isoformat()}-{shard}"
    landed = ex.read_landing(spark, landing)
    records = landed.select(
        F.lit(landing.split(lake.root + "/", 1)[-1]).alias("path"), F.lit(run_date).alias("run_date"),
        F.col("id_venda").alias("line_no"), F.lit(1).alias("pos"), "id_venda", *VALUES)
    replace_batch(records, lake.bronze("venda"), batch, ["run_date"])
    replace_batch(landed.groupBy().agg(F.count("*").alias("raw_lines")).select(
        F.lit(run_date).alias("run_date"), "raw_lines"), lake.marks("venda"), batch)
    return rebuild_sales_silver(spark, lake)


# -- incremental silver: rebuild only what bronze changed -------------------------------------------

ID_BLOCK = 1_000_000  # sale ids per silver partition; ids ascend with entry time
SILVER_BLOCKS_SCHEMA = ("id_venda bigint, id_funcionario bigint, id_categoria bigint, data_venda date, "
                        "venda double, run_date date, path string, line_no bigint, pos int, id_block bigint")


def _with_block(typed: DataFrame) -> DataFrame:
    return typed.select(*SILVER_LINEAGE).withColumn(
        "id_block", F.floor(F.col("id_venda") / F.lit(ID_BLOCK)).cast("bigint"))


def _blocks(rows: DataFrame) -> set[int | None]:
    return {row["id_block"] for row in rows.select("id_block").distinct().collect()}


def _in_blocks(blocks: set[int | None]) -> Column:
    known = F.coalesce(F.col("id_block").isin([block for block in blocks if block is not None]), F.lit(False))
    return known | F.col("id_block").isNull() if None in blocks else known


def upsert_sales(spark: SparkSession, new: DataFrame, silver: str) -> None:
    """Merge typed records into a silver table partitioned by id block, rewriting touched blocks only.

    The merged blocks are checkpointed (to the shared checkpoint folder) before
    they overwrite their partitions, so the write never reads what it replaces.
    Merging is idempotent, so re-applying a half-applied batch is safe.  Only
    the list of touched block numbers reaches the driver: at most the id range
    divided by ``ID_BLOCK``.
    """
    new = _with_block(new)
    touched = _blocks(new)
    if path_exists(spark, silver):
        current = spark.read.schema(SILVER_BLOCKS_SCHEMA).parquet(silver).where(_in_blocks(touched))
    else:
        current = spark.createDataFrame([], SILVER_BLOCKS_SCHEMA)
    # A union runs in the session of its first table.  A stream has its own, and only there are its typed records kept.
    merged = top_per_key(new.unionByName(current), ["id_venda"], silver_order()).checkpoint()
    append_batch(merged, silver, ["id_block"])


MERGED_SCHEMA = "run_date date, rows bigint, checksum decimal(38,0)"


def merged_batches(spark: SparkSession, lake: Lake) -> DataFrame:
    """``run_date, rows, checksum`` of the bronze batches as they were last merged into the block silver."""
    if not path_exists(spark, lake.marks("venda_silver")):
        return spark.createDataFrame([], MERGED_SCHEMA)
    return spark.read.schema(MERGED_SCHEMA).parquet(lake.marks("venda_silver"))


def batch_states(bronze: DataFrame) -> DataFrame:
    """``run_date, rows, checksum`` of every run date; the order of rows doesn't matter."""
    # A hash passes over nulls, so where they stand is hashed too.
    row = F.xxhash64(*SILVER_LINEAGE, *[F.col(name).isNull() for name in SILVER_LINEAGE])
    return bronze.groupBy("run_date").agg(
        F.count("*").alias("rows"), F.sum(row.cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"))


def refresh_sales_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bring the block-partitioned silver up to date with bronze batches that are new or have changed.

    A run date is pending if the count or checksum of its rows differs from the
    one last merged, so a late batch, a second one for the same date, and a
    corrected or emptied one are all taken.  The id blocks that pending dates
    touch, now or in silver, are rebuilt from bronze; the others stay.  The marks
    are written after the blocks, so an interrupted refresh does the same again.
    """
    require_data_files(spark, lake.bronze("venda"))
    bronze, silver = read_bronze(spark, lake), lake.silver("venda_blocks")
    now, last = batch_states(bronze).alias("now"), merged_batches(spark, lake).alias("last")
    rows, checksum = (F.coalesce(f"now.{name}", F.lit(0)) for name in ("rows", "checksum"))
    pending = now.join(last, "run_date", "full_outer").where(
        ~rows.eqNullSafe(F.col("last.rows")) | ~checksum.eqNullSafe(F.col("last.checksum"))).select(
        "run_date", rows.alias("rows"), checksum.cast("decimal(38,0)").alias("checksum")).collect()  # calendar-sized
    if pending:
        of_pending = F.col("run_date").isin([row["run_date"] for row in pending])
        records = _with_block(bronze)
        touched = _blocks(records.where(of_pending))
        left = set()
        if path_exists(spark, silver):
            left = _blocks(spark.read.schema(SILVER_BLOCKS_SCHEMA).parquet(silver).where(of_pending)) - touched
        rebuilt = top_per_key(records.where(_in_blocks(touched | left)), ["id_venda"], silver_order())
        emptied = left - _blocks(records.where(_in_blocks(left))) if left else set()
        if emptied:
            # A partition is only replaced by rows, so an empty block holds one without a run date.
            rebuilt = rebuilt.unionByName(
                spark.createDataFrame([(block,) for block in emptied], "id_block bigint"), allowMissingColumns=True)
        append_batch(rebuilt, silver, ["id_block"])
        append_batch(spark.createDataFrame(pending, MERGED_SCHEMA), lake.marks("venda_silver"))
    return spark.read.schema(SILVER_BLOCKS_SCHEMA).parquet(silver).where("run_date is not null").select(*SILVER_LINEAGE)


# -- running silver: the state of silver after every run date -----------------------------------

def running_silver(typed: DataFrame) -> DataFrame:
    """Per (id_venda, run_date holding it): silver's row after and before that run date.

    Records are first reduced to the best one per (id, run date), then a running
    maximum in the silver order walks the run dates of each sale.
    """
    day_best = top_per_key(typed, ["id_venda", "run_date"], silver_order())
    return running_winner(day_best, "id_venda", "run_date", RANK_FIELDS, ["id_funcionario", "id_categoria", "venda"])


def _values(struct: str) -> list:
    return [F.col(f"{struct}.{c}").alias(c) for c in VALUES]


def version_history(typed: DataFrame) -> DataFrame:
    """Type-2 history of every sale's silver row across run dates."""
    running = running_silver(typed.where(F.col("id_venda").isNotNull()))
    ranges = version_ranges(running, "id_venda", "run_date", VALUES)
    return ranges.select("id_venda", "valid_from", "valid_to", "is_current", *_values("win"))


def change_feed(typed: DataFrame) -> DataFrame:
    """Per run date, each landed sale classified as insert, update or unchanged in silver."""
    running = running_silver(typed.where(F.col("id_venda").isNotNull()))
    change = (F.when(F.col("prev").isNull(), "insert")
              .when(null_safe_differs(VALUES, "win", "prev"), "update").otherwise("unchanged"))
    return running.select("run_date", "id_venda", change.alias("change"), *_values("win"))


def replay_report(raw: DataFrame) -> DataFrame:
    """Per landed run date: silver rows after it, new ids and ids whose silver row changed."""
    running = running_silver(typed_sales(raw))
    per_day = running.groupBy("run_date").agg(
        F.count_if(F.col("prev").isNull()).alias("new_ids"),
        F.count_if(F.col("prev").isNotNull() & null_safe_differs(VALUES, "win", "prev")).alias("changed_ids"))
    # One row per run date: a calendar-sized running sum.
    days = raw.select("run_date").distinct().join(per_day, "run_date", "left").fillna(0, ["new_ids", "changed_ids"])
    upto = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("run_date", F.sum("new_ids").over(upto).cast("bigint").alias("silver_rows"),
                       F.col("new_ids").cast("bigint"), F.col("changed_ids").cast("bigint"))


def replay_landings(spark: SparkSession, raw: DataFrame, lake: Lake) -> DataFrame:
    """Replay every landed run date in order, merging each into silver and persisting it.

    Silver after run date D is written to ``silver/venda_replay/as_of=D``; a
    restarted replay resumes after the last persisted run date.  Returns the
    same report as :func:`replay_report`.  Each date is its own Spark job, so
    this is the operational form; :func:`replay_report` derives the same
    figures in one pass.
    """
    root = lake.silver("venda_replay")
    dates = [r["run_date"] for r in raw.select("run_date").distinct().orderBy("run_date").collect()]
    done: set[dt.date] = set()
    if path_exists(spark, root):
        done = {r["as_of"] for r in spark.read.parquet(root).select("as_of").distinct().collect()}
    silver = None
    previous = None
    for day in dates:
        if day in done:
            previous = day
            continue
        if previous is not None:
            silver = spark.read.parquet(f"{root}/as_of={previous.isoformat()}")
        new = typed_sales(raw.where(F.col("run_date") == F.lit(day))).select(*SILVER_LINEAGE)
        merged = new.transform(latest_with_lineage) if silver is None else merge_landing(silver, new)
        merged.write.mode("overwrite").parquet(f"{root}/as_of={day.isoformat()}")
        previous = day
    return replay_report(raw)


# -- audits ------------------------------------------------------------------------------------

def corrections(typed: DataFrame) -> DataFrame:
    """Sales whose (date, amount) changed across records, with first and surviving values.

    One grouping by sale, partially aggregated.  The survivor is the greatest
    record in the silver order (``max`` over a struct compares left to right,
    nulls lowest).  A backdated correction was lost when a dated record landed
    after the survivor's landing: the survivor holds the greatest date, so any
    later dated record carries an earlier one.
    """
    recs = typed.where(F.col("id_venda").isNotNull())
    order = F.struct("run_date", "path", "line_no", "pos")
    agg = recs.groupBy("id_venda").agg(
        F.count_distinct(F.struct("data_venda", "venda")).alias("versions"),
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"),
        F.min_by(F.struct("data_venda", "venda"), order).alias("first"),
        F.max(F.struct(*RANK_FIELDS, "venda")).alias("win"),
        F.max(F.when(F.col("data_venda").isNotNull(), F.col("run_date"))).alias("dated_last"))
    return agg.where(F.col("versions") > 1).select(
        "id_venda", F.col("versions").cast("int"), "first_run_date", "last_run_date",
        F.col("first.data_venda").alias("first_data_venda"), F.col("first.venda").alias("first_venda"),
        F.col("win.data_venda").alias("silver_data_venda"), F.col("win.venda").alias("silver_venda"),
        F.coalesce(F.col("dated_last") > F.col("win.run_date"), F.lit(False)).alias("backdated"))


def reconcile(source: DataFrame, silver: DataFrame) -> DataFrame:
    """Source rows against silver: missing_in_lake, deleted_in_source, stale or match."""
    s = source.where(F.col("id_venda").isNotNull()).select(
        "id_venda", F.col("data_venda").alias("source_data_venda"), F.col("venda").alias("source_venda"),
        F.lit(True).alias("_in_source"))
    lake = silver.where(F.col("id_venda").isNotNull()).select(
        "id_venda", F.col("data_venda").alias("lake_data_venda"), F.col("venda").alias("lake_venda"),
        F.lit(True).alias("_in_lake"))
    both = s.join(lake, "id_venda", "full_outer")
    status = (
        F.when(F.col("_in_lake").isNull(), "missing_in_lake")
        .when(F.col("_in_source").isNull(), "deleted_in_source")
        .when(~F.col("source_data_venda").eqNullSafe(F.col("lake_data_venda"))
              | ~F.col("source_venda").eqNullSafe(F.col("lake_venda")), "stale")
        .otherwise("match"))
    return both.select("id_venda", status.alias("status"), "source_data_venda", "source_venda",
                       "lake_data_venda", "lake_venda")


# -- registered queries ------------------------------------------------------------------------

def sales_bronze_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Type every raw landing into bronze batches (with quarantine) and read bronze back."""
    lake = Lake(scratch_dir(spark, "lake"))
    backfill_sales_bronze(Tables(spark, tables).venda_raw, lake)
    return read_bronze(spark, lake)


def sales_silver_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Build bronze from every landing, rebuild silver from it, and read silver back."""
    lake = Lake(scratch_dir(spark, "lake"))
    backfill_sales_bronze(Tables(spark, tables).venda_raw, lake)
    return rebuild_sales_silver(spark, lake).select(*SILVER_COLUMNS)


def sales_silver_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Keep silver current incrementally: refresh after the first half of the landings, then after the rest.

    The second refresh rebuilds only the id blocks that batches landed since the
    first one touch; the result equals a full rebuild from all of bronze.
    """
    raw = Tables(spark, tables).venda_raw
    # One row per landed run date: a calendar-sized list.
    dates = [r["run_date"] for r in raw.select("run_date").distinct().orderBy("run_date").collect()]
    lake = Lake(scratch_dir(spark, "lake"))
    if len(dates) >= 2:
        cut = dates[len(dates) // 2]
        backfill_sales_bronze(raw.where(F.col("run_date") < F.lit(cut)), lake, "first-half")
        refresh_sales_silver(spark, lake)
        raw = raw.where(F.col("run_date") >= F.lit(cut))
    backfill_sales_bronze(raw, lake)
    return refresh_sales_silver(spark, lake).select(*SILVER_COLUMNS)


def sales_bronze_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Write raw sales problems to the quarantine table beside bronze and read them back."""
    lake = Lake(scratch_dir(spark, "lake"))
    replace_batch(quarantine(Tables(spark, tables).venda_raw), lake.quarantine("venda"), "backfill")
    return spark.read.schema("path string, line_no bigint, pos int, reason string, run_date date").parquet(
        lake.quarantine("venda")).select("path", "run_date", "line_no", "pos", "reason")


def sales_incremental_merge(spark: SparkSession, tables: str, landing: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Merge one landing into the silver table built from the landings before it."""
    typed = typed_sales(Tables(spark, tables).venda_raw)
    lake = Lake(scratch_dir(spark, "lake"))
    before = f"{lake.silver('venda')}/as_of=before"
    overwrite_snapshot(latest_with_lineage(typed.where(F.col("run_date") < F.lit(landing))), before)
    merged = merge_landing(spark.read.parquet(before), typed.where(F.col("run_date") == F.lit(landing)))
    after = f"{lake.silver('venda')}/as_of={landing.isoformat()}"
    overwrite_snapshot(merged, after)
    return spark.read.parquet(after).select(*SILVER_COLUMNS)


def sales_daily_run(spark: SparkSession, tables: str, run_date: dt.date = ex.DEFAULT_RUN) -> DataFrame:
    """One daily run on a lake whose bronze holds every landed batch; returns the new silver."""
    t = Tables(spark, tables)
    lake = Lake(scratch_dir(spark, "lake"))
    backfill_sales_bronze(t.venda_raw, lake)
    return daily_sales_run(spark, t.venda_db, t.lake_files, lake, run_date).select(*SILVER_COLUMNS)


def sales_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Type-2 history of every sale's silver row, one version per change."""
    return version_history(typed_sales(Tables(spark, tables).venda_raw))


def sales_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Per run date, each landed sale as insert, update or unchanged in silver."""
    return change_feed(typed_sales(Tables(spark, tables).venda_raw))


def sales_backfill_replay(spark: SparkSession, tables: str) -> DataFrame:
    """How silver changes after each landed run date, replayed in order."""
    return replay_report(Tables(spark, tables).venda_raw)


def sales_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Sales whose date or amount changed across landings, with lost backdated corrections."""
    return corrections(typed_sales(Tables(spark, tables).venda_raw))


def source_lake_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Source sales against silver: never landed, deleted at the source, stale or matching."""
    t = Tables(spark, tables)
    return reconcile(t.venda_db, latest_sales(typed_sales(t.venda_raw)))


# -- the same rules as DuckDB statements, for the test-suite --------------------------------
# Brute force: the silver row of a sale after run date L is the best of its
# records with run_date <= L.

_BRONZE = f"({SALES_BRONZE_SQL})"

# Written to the quarantine table by sales_bronze_quarantine.
QUARANTINE_SQL = SALES_BRONZE_QUARANTINE_SQL

_RUNNING_SQL = f"""
WITH b AS (SELECT * FROM {_BRONZE}),
days AS (SELECT DISTINCT id_venda, run_date FROM b),
cand AS (
  SELECT d.id_venda, d.run_date AS at_date, r.*,
         row_number() OVER (PARTITION BY d.id_venda, d.run_date ORDER BY r.data_venda DESC NULLS LAST,
                            r.run_date DESC, r.path DESC, r.line_no DESC, r.pos DESC) AS rn
  FROM days d JOIN b r ON r.id_venda IS NOT DISTINCT FROM d.id_venda AND r.run_date <= d.run_date),
after AS (SELECT id_venda, at_date, id_funcionario, id_categoria, data_venda, venda FROM cand WHERE rn = 1)
SELECT a.*, lag(id_funcionario) OVER w AS p_f, lag(id_categoria) OVER w AS p_c, lag(data_venda) OVER w AS p_d,
       lag(venda) OVER w AS p_v, lag(at_date) OVER w AS p_at
FROM after a WINDOW w AS (PARTITION BY id_venda ORDER BY at_date)
"""

_CHANGED = ("(p_f IS DISTINCT FROM id_funcionario OR p_c IS DISTINCT FROM id_categoria "
            "OR p_d IS DISTINCT FROM data_venda OR p_v IS DISTINCT FROM venda)")

SALES_CHANGE_FEED_SQL = f"""
SELECT at_date AS run_date, id_venda,
       CASE WHEN p_at IS NULL THEN 'insert' WHEN {_CHANGED} THEN 'update' ELSE 'unchanged' END AS change,
       id_funcionario, id_categoria, data_venda, venda
FROM ({_RUNNING_SQL}) WHERE id_venda IS NOT NULL
"""

SALES_VERSION_HISTORY_SQL = f"""
SELECT id_venda, at_date AS valid_from, lead(at_date) OVER (PARTITION BY id_venda ORDER BY at_date) AS valid_to,
       lead(at_date) OVER (PARTITION BY id_venda ORDER BY at_date) IS NULL AS is_current,
       id_funcionario, id_categoria, data_venda, venda
FROM ({_RUNNING_SQL}) WHERE id_venda IS NOT NULL AND (p_at IS NULL OR {_CHANGED})
"""

SALES_BACKFILL_REPLAY_SQL = f"""
WITH r AS ({_RUNNING_SQL}),
per AS (SELECT at_date AS run_date, count(*) FILTER (WHERE p_at IS NULL) AS new_ids,
               count(*) FILTER (WHERE p_at IS NOT NULL AND {_CHANGED}) AS changed_ids FROM r GROUP BY 1),
d AS (SELECT DISTINCT run_date FROM venda_raw)
SELECT d.run_date,
       (SELECT count(DISTINCT coalesce(CAST(id_venda AS VARCHAR), '<null>')) FROM {_BRONZE} b
        WHERE b.run_date <= d.run_date)::BIGINT AS silver_rows,
       coalesce(per.new_ids, 0)::BIGINT AS new_ids, coalesce(per.changed_ids, 0)::BIGINT AS changed_ids
FROM d LEFT JOIN per USING (run_date)
"""

SALES_CORRECTIONS_SQL = f"""
WITH b AS (SELECT * FROM {_BRONZE} WHERE id_venda IS NOT NULL),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_venda ORDER BY data_venda DESC NULLS LAST,
        run_date DESC, path DESC, line_no DESC, pos DESC) AS rn FROM b) WHERE rn = 1),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_venda ORDER BY run_date, path, line_no, pos)
          AS rn FROM b) WHERE rn = 1),
agg AS (SELECT id_venda, count(DISTINCT (data_venda, venda)) AS versions, min(run_date) AS first_run_date,
               max(run_date) AS last_run_date FROM b GROUP BY id_venda)
SELECT a.id_venda, a.versions::INTEGER AS versions, a.first_run_date, a.last_run_date,
       f.data_venda AS first_data_venda, f.venda AS first_venda,
       w.data_venda AS silver_data_venda, w.venda AS silver_venda,
       EXISTS (SELECT 1 FROM b x WHERE x.id_venda = a.id_venda AND x.run_date > w.run_date
               AND x.data_venda IS NOT NULL AND x.data_venda < w.data_venda) AS backdated
FROM agg a JOIN first f USING (id_venda) JOIN win w USING (id_venda)
WHERE a.versions > 1
"""

SOURCE_LAKE_RECONCILIATION_SQL = f"""
WITH s AS (SELECT * FROM venda_db WHERE id_venda IS NOT NULL),
l AS (SELECT * FROM ({SALES_SILVER_LATEST_SQL}) WHERE id_venda IS NOT NULL)
SELECT coalesce(s.id_venda, l.id_venda) AS id_venda,
       CASE WHEN l.id_venda IS NULL THEN 'missing_in_lake' WHEN s.id_venda IS NULL THEN 'deleted_in_source'
            WHEN s.data_venda IS DISTINCT FROM l.data_venda OR s.venda IS DISTINCT FROM l.venda THEN 'stale'
            ELSE 'match' END AS status,
       s.data_venda AS source_data_venda, s.venda AS source_venda, l.data_venda AS lake_data_venda,
       l.venda AS lake_venda
FROM s FULL OUTER JOIN l ON s.id_venda = l.id_venda
"""

SALES_INCREMENTAL_MERGE_SQL = SALES_SILVER_LATEST_SQL

SALES_DAILY_RUN_SQL = f"""
WITH b AS (
  SELECT path, run_date, line_no, pos, id_venda, id_funcionario, id_categoria, data_venda, venda FROM {_BRONZE}
  UNION ALL
  SELECT 'raw/2025-07-01/s000/venda.json', DATE '2025-07-01', id_venda, 1, id_venda, id_funcionario,
         id_categoria, data_venda, venda FROM ({ex.SALES_INCREMENTAL_EXTRACT_SQL}))
SELECT id_venda, id_funcionario, id_categoria, data_venda, venda FROM (
  SELECT *, row_number() OVER (PARTITION BY id_venda ORDER BY data_venda DESC NULLS LAST, run_date DESC,
         path DESC, line_no DESC, pos DESC) AS rn FROM b) WHERE rn = 1
"""
