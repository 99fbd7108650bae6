"""Continuous versions of the ingest and snapshot jobs, on Structured Streaming.

Every job reads a folder of arriving Parquet files with the file source
(``maxFilesPerTrigger`` bounds a micro-batch) and writes in ``foreachBatch``.
Writes are idempotent per micro-batch: outputs are partitioned by the batch id
or keyed so that re-applying a batch gives the same table.  With the source
offsets in the checkpoint folder, a restart neither skips nor repeats a file,
and a batch replayed after a crash overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecurate.operators.records import spread
from lakecurate.operators.sinks import append_batch, path_exists
from lakecurate.plans.lake import landings
from lakecurate.plans.sales import SILVER_COLUMNS, bronze_of, checked_records, problems_of
from lakecurate.plans.sales_runs import SILVER_BLOCKS_SCHEMA, upsert_sales
from lakecurate.plans.staff import current_names, scan

LAKE_FILES_SCHEMA = "path string, size_bytes bigint, modified timestamp"
RAW_LINES_SCHEMA = "path string, run_date date, line_no bigint, line string"
RESPONSES_SCHEMA = ("request_id bigint, run_date date, id bigint, status int, body binary, error string, "
                    "fetched_at timestamp")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True) -> StreamingQuery | None:
    """Process what has arrived and return None, or keep running and return the query's handle."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if not available_now:
        return query
    query.awaitTermination()
    return None


def _read(spark: SparkSession, source: str, schema: str, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)


# -- landing watch -----------------------------------------------------------------------------

def watch_landings(spark: SparkSession, source: str, out: str, triggers: str, checkpoint: str,
                   max_files: int = 1, on_landing: Callable[[DataFrame, int], None] | None = None,
                   available_now: bool = True) -> DataFrame | StreamingQuery:
    """Classify arriving object listings; each new landing is recorded once and triggers its feed.

    Paths seen before are dropped by streaming deduplication (its state lives
    in the checkpoint), so a path listed twice triggers once.  ``triggers``
    receives one row per landing and micro-batch, once ``on_landing`` has returned,
    which may start the feed's ingest.  A batch that runs again after that starts none.
    """
    fresh = landings(_read(spark, source, LAKE_FILES_SCHEMA, max_files)).dropDuplicates(["path"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_batch", F.lit(batch_id))
        append_batch(rows, out, ["_batch"])
        if on_landing is not None and not path_exists(spark, f"{triggers}/_batch={batch_id}"):
            on_landing(batch, batch_id)
        append_batch(rows.select("entity", "path", "landing_date", "_batch"), triggers, ["_batch"])

    running = _run(fresh, handle, checkpoint, available_now)
    if running is not None:
        return running
    return spark.read.schema("path string, landing_date date, entity string, size_bytes bigint, _batch bigint") \
        .parquet(out).drop("_batch")


# -- bronze append -----------------------------------------------------------------------------

def stream_sales_bronze(spark: SparkSession, source: str, bronze: str, quarantined: str, checkpoint: str,
                        max_files: int = 1, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Type arriving raw sales lines into bronze exactly once; unparseable lines go to quarantine."""
    lines = _read(spark, source, RAW_LINES_SCHEMA, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_records(spread(batch, always=True)).persist()   # each line parsed once for both outputs
        try:
            append_batch(bronze_of(checked).withColumn("_batch", F.lit(batch_id)), bronze, ["_batch"])
            append_batch(problems_of(checked).withColumn("_batch", F.lit(batch_id)), quarantined, ["_batch"])
        finally:
            checked.unpersist()

    running = _run(lines, handle, checkpoint, available_now)
    if running is not None:
        return running
    return spark.read.schema(
        "path string, run_date date, line_no bigint, pos int, id_venda bigint, id_funcionario bigint, "
        "id_categoria bigint, data_venda date, venda double, _batch bigint").parquet(bronze).drop("_batch")


# -- current sales -----------------------------------------------------------------------------

def stream_sales_silver(spark: SparkSession, source: str, silver: str, quarantined: str, checkpoint: str,
                        max_files: int = 1, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Keep silver sales current as landing files arrive, in any order."""
    lines = _read(spark, source, RAW_LINES_SCHEMA, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_records(spread(batch, always=True)).persist()   # each line parsed once for both outputs
        try:
            append_batch(problems_of(checked).withColumn("_batch", F.lit(batch_id)), quarantined, ["_batch"])
            upsert_sales(spark, bronze_of(checked), silver)
        finally:
            checked.unpersist()

    running = _run(lines, handle, checkpoint, available_now)
    if running is not None:
        return running
    return spark.read.schema(SILVER_BLOCKS_SCHEMA).parquet(silver).select(*SILVER_COLUMNS)


# -- staff snapshot ----------------------------------------------------------------------------

def stream_staff_snapshot(spark: SparkSession, source: str, lake_root: str, checkpoint: str,
                          max_files: int = 1, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Maintain the staff snapshot from endpoint responses as they are fetched.

    Responses accumulate per run date; after each micro-batch the outcome of
    every run date it touched is recomputed from all of that date's responses,
    and the names of runs whose outcome is 'ok' are applied.  A run is applied
    only once its stop and every id below it have arrived.
    """
    responses, outcomes = f"{lake_root}/responses", f"{lake_root}/outcomes"
    names, snapshot = f"{lake_root}/bronze", f"{lake_root}/silver"
    stream = _read(spark, source, RESPONSES_SCHEMA, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn("_batch", F.lit(batch_id)), responses, ["run_date", "_batch"])
        dates = [r["run_date"] for r in batch.select("run_date").distinct().collect()]  # run dates in the batch
        seen = spark.read.schema(RESPONSES_SCHEMA + ", _batch bigint").parquet(responses).where(
            F.col("run_date").isin(dates)).drop("_batch")
        result, collected = scan(seen)
        append_batch(result.checkpoint(), outcomes, ["run_date"])
        collected = collected.checkpoint()
        if not collected.isEmpty():
            append_batch(collected, names, ["run_date"])
        if not path_exists(spark, names):
            return  # no scan has finished yet
        ok = spark.read.parquet(outcomes).where(F.col("outcome") == "ok").select("run_date")
        bronze = spark.read.schema("id bigint, name string, run_date date").parquet(names).join(ok, "run_date")
        current_names(bronze).hint("rebalance").write.mode("overwrite").parquet(snapshot)

    running = _run(stream, handle, checkpoint, available_now)
    if running is not None:
        return running
    if not path_exists(spark, snapshot):
        return spark.createDataFrame([], "id bigint, name string")
    return spark.read.parquet(snapshot).select("id", "name")
