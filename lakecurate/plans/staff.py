"""Staff feed: endpoint responses -> scan outcome -> landed names -> snapshot.

Each run date is one scan of the staff endpoint by id 1, 2, 3, ...  The
responses table holds one row per request (repeated rows are copies of one
request; if an id was answered more than once in a run, the latest answer
counts).  A scan stops at the smallest id answered with a status other than
200, or with status 200 and a body containing the stop text.  The run fails,
landing nothing, if it never stops, if an id below the stop is missing or has
no status (a transport error), or if a 200 body up to the stop is not valid
UTF-8.  Otherwise the names of the ids below the stop are landed, exactly as
decoded.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakecurate.functions.jsonvalues import trim_space
from lakecurate.functions.text import STOP_TEXT, contains_bytes, is_valid_utf8, utf8_text
from lakecurate.lake import Lake
from lakecurate.operators.dedup import top_per_key
from lakecurate.operators.sinks import (MissingInput, append_batch, land_by_date, overwrite_snapshot, path_exists,
                                        read_history, require_data_files)
from lakecurate.session import Tables, scratch_dir
from lakecurate.sources.http_scan import (MAX_ID, WAVE, Endpoint, is_stop, recorded_endpoint, scan_in_waves,
                                          scan_results)

NAMES_SCHEMA = "id bigint, name string"


def decode_responses(http: DataFrame) -> DataFrame:
    """One row per request: decoded text, UTF-8 validity and the stop-text flag."""
    once = http.dropDuplicates(["request_id"])
    text = utf8_text(F.col("body"))
    return once.select(
        "request_id", "run_date", "id", "status",
        is_valid_utf8(F.col("body")).alias("valid_utf8"),
        text.alias("text"),
        F.when(text.isNotNull(), text.contains(STOP_TEXT)).alias("has_stop_text"))


def latest_responses(http: DataFrame) -> DataFrame:
    """The response that counts for each (run_date, id): the latest fetched."""
    return top_per_key(http, ["run_date", "id"], [F.col("fetched_at").desc(), F.col("request_id").desc()])


def scan_outcomes(latest: DataFrame, strict: bool = False) -> DataFrame:
    """Per run date: stop_id, stop_reason, outcome ('ok' or 'failed') and records.

    Two small aggregations over the responses: first the stop id of each run,
    then the checks below it.  Both are keyed by run_date with partial
    aggregation, and the one-row-per-run stop table joins back by broadcast
    (AQE measures it at run time).
    """
    scanned = latest.where(F.col("id") >= 1)
    stops = scanned.groupBy("run_date").agg(F.min(F.when(is_stop(), F.col("id"))).alias("stop_id"))
    ids, stop = F.col("id"), F.col("stop_id")
    checks = scanned.join(stops, "run_date").groupBy("run_date", "stop_id").agg(
        F.count_if(ids < stop).alias("below"),
        F.count_if((ids < stop) & F.col("status").isNull()).alias("no_status"),
        F.count_if((ids <= stop) & (F.col("status") == 200) & ~is_valid_utf8(F.col("body"))).alias("bad_utf8"),
        F.max(F.when(ids == stop, F.col("status"))).alias("stop_status"))
    throttled = (F.col("stop_status") == 429) | F.col("stop_status").between(500, 599)
    failed = (stop.isNull() | (F.col("below") != stop - 1) | (F.col("no_status") > 0) | (F.col("bad_utf8") > 0)
              | (F.lit(strict) & throttled))
    return checks.select(
        "run_date", "stop_id",
        F.when(F.col("stop_status") == 200, F.lit("stop_text"))
         .when(stop.isNotNull(), F.concat(F.lit("status_"), F.col("stop_status").cast("string"))).alias("stop_reason"),
        F.when(failed, "failed").otherwise("ok").alias("outcome"),
        F.when(failed, F.lit(0)).otherwise(stop - 1).cast("bigint").alias("records"))


def collected_names(latest: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The landed rows of every successful scan: run_date, id, name."""
    ok = outcomes.where(F.col("outcome") == "ok").select("run_date", "stop_id")
    return (latest.join(ok, "run_date")
                  .where((F.col("id") >= 1) & (F.col("id") < F.col("stop_id")))
                  .select("run_date", "id", utf8_text(F.col("body")).alias("name")))


def scan(http: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(outcomes, collected names) of every scan in the responses table."""
    latest = latest_responses(http)
    outcomes = scan_outcomes(latest, strict)
    return outcomes, collected_names(latest, outcomes)


def current_names(bronze: DataFrame) -> DataFrame:
    """Silver: each id's name from the latest run date whose batch holds it."""
    return top_per_key(bronze, ["id"], [F.col("run_date").desc()]).select("id", "name")


def name_versions(names: DataFrame) -> DataFrame:
    """Type-2 history of names: a version starts where the name changes, byte for byte."""
    w = Window.partitionBy("id").orderBy("run_date")
    marked = names.withColumn(
        "_new", F.lag("run_date").over(w).isNull() | ~F.col("name").eqNullSafe(F.lag("name").over(w)))
    numbered = marked.withColumn("_v", F.sum(F.col("_new").cast("int")).over(w))
    versions = numbered.groupBy("id", "_v").agg(
        F.first("name").alias("name"), F.min("run_date").alias("valid_from"), F.count("*").alias("seen_runs"))
    return versions.select(
        "id", "name", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")).alias("valid_to"),
        "seen_runs")


@F.pandas_udf(StringType())
def _nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def nfc(col: F.Column) -> F.Column:
    """Unicode NFC form (Spark has no built-in normaliser; an Arrow-batched UDF)."""
    return _nfc(col)


# -- jobs over a lake ------------------------------------------------------------------------

def land_scans(names: DataFrame, lake: Lake) -> None:
    """Land each successful scan's names as JSON Lines under raw/<run date>/funcionario.json.

    Failed scans have no rows and so land nothing.  One job writes every run date
    given; rerunning a date replaces its landing.
    """
    land_by_date(names.select("run_date", "id", "name"), lambda day: lake.raw(day, "funcionario"), f"{lake.root}/raw")


def read_landed_scans(spark: SparkSession, lake: Lake, run_date=None) -> DataFrame:
    """The landed names, all run dates or only ``run_date`` (failing when it has no landing)."""
    landings = lake.raw(run_date or "*", "funcionario")
    if not path_exists(spark, landings):
        if run_date is not None:
            raise MissingInput(f"no staff landing for {run_date}")
        return spark.createDataFrame([], f"run_date date, {NAMES_SCHEMA}")  # every scan failed, so none has landed
    rec = F.from_json(F.col("value"), NAMES_SCHEMA, {"mode": "FAILFAST"})
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/raw/(\d{4}-\d\d-\d\d)/funcionario\.json/", 1)
    return spark.read.text(landings).select(day.cast("date").alias("run_date"), rec.alias("r")).select(
        "run_date", "r.id", "r.name")


def ingest_staff_bronze(spark: SparkSession, lake: Lake, run_date=None) -> None:
    """Append landed scans to the staff bronze history, one batch per run date."""
    append_batch(read_landed_scans(spark, lake, run_date), lake.bronze("funcionario"))


def read_staff_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_history(spark, lake.bronze("funcionario"), "id bigint, name string, run_date date").select(
        "run_date", "id", "name")


def rebuild_staff_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rewrite the staff snapshot, compacted to as few files as its size needs; fails first if bronze has no data files."""
    require_data_files(spark, lake.bronze("funcionario"))
    overwrite_snapshot(current_names(read_staff_bronze(spark, lake)), lake.silver("funcionario"))
    return spark.read.parquet(lake.silver("funcionario"))


def scan_and_land(spark: SparkSession, run_dates: Sequence[dt.date], endpoint: Endpoint, lake: Lake, wave: int = WAVE,
                  max_id: int = MAX_ID) -> DataFrame:
    """Scan the staff endpoint for each run date and land the names of the scans that succeed.

    Returns every request with its wave and status, whether it was the stop, and
    the name that it landed.  The waves are stored in the lake, so a run that was
    interrupted repeats no request.
    """
    requests = scan_results(scan_in_waves(spark, run_dates, endpoint, f"{lake.root}/scans/funcionario", wave, max_id))
    report = requests.select("run_date", "id", "wave", "status", "is_stop", "landed",
                             F.when(F.col("landed"), utf8_text(F.col("body"))).alias("name"))
    land_scans(report.where("landed"), lake)
    return report


def staff_lake(spark: SparkSession, tables: str) -> Lake:
    """A fresh lake holding the landed scans and the staff bronze history of the responses table."""
    lake = Lake(scratch_dir(spark, "lake"))
    land_scans(employee_api_scan(spark, tables), lake)
    ingest_staff_bronze(spark, lake)
    return lake


# -- registered queries ----------------------------------------------------------------------

def http_body_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode every staff endpoint response; flag invalid UTF-8 and the stop text."""
    return decode_responses(Tables(spark, tables).funcionario_http)


def http_scan_stop(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Where each staff scan stopped, why, and whether the run succeeded."""
    return scan(Tables(spark, tables).funcionario_http, strict)[0]


def employee_api_scan(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """The names each successful staff scan collects (ids below the stop)."""
    return scan(Tables(spark, tables).funcionario_http, strict)[1]


def employee_api_scan_landed(spark: SparkSession, tables: str) -> DataFrame:
    """Land every successful scan's names in a fresh lake and read the landings back."""
    lake = Lake(scratch_dir(spark, "lake"))
    land_scans(employee_api_scan(spark, tables), lake)
    return read_landed_scans(spark, lake)


def staff_scan_live(spark: SparkSession, tables: str, wave: int = WAVE, max_id: int = MAX_ID) -> DataFrame:
    """Scan recorded responses in waves as if they were the live endpoint, and land the names."""
    http = Tables(spark, tables).funcionario_http
    dates = [row.run_date for row in http.select("run_date").distinct().collect()]
    answers = latest_responses(http).checkpoint()  # read once by every wave
    return scan_and_land(spark, dates, recorded_endpoint(answers), Lake(scratch_dir(spark, "lake")), wave, max_id)


def employee_bronze_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Append each successful scan's landing to the staff bronze history and read it back."""
    return read_staff_bronze(spark, staff_lake(spark, tables))


def employee_silver_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the one-file staff snapshot from bronze and read it back."""
    return rebuild_staff_silver(spark, staff_lake(spark, tables)).select("id", "name")


def employee_hidden_after_stop(spark: SparkSession, tables: str) -> DataFrame:
    """Staff that answered normally above the stop id and so were never collected."""
    latest = latest_responses(Tables(spark, tables).funcionario_http)
    stops = scan_outcomes(latest).where(F.col("stop_id").isNotNull()).select("run_date", "stop_id")
    text = utf8_text(F.col("body"))
    return (latest.join(stops, "run_date")
                  .where((F.col("id") > F.col("stop_id")) & (F.col("status") == 200) & text.isNotNull()
                         & ~text.contains(STOP_TEXT))
                  .select("run_date", "stop_id", "id", text.alias("name")))


def employee_silver_snapshot_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One current name per staff id, from the collected names."""
    return current_names(employee_api_scan(spark, tables))


def employee_name_history(spark: SparkSession, tables: str) -> DataFrame:
    """Type-2 history of staff names over the successful scans."""
    return name_versions(employee_api_scan(spark, tables))


def employee_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """First and last successful scan holding each id, and the ok scans that missed it."""
    outcomes, names = scan(Tables(spark, tables).funcionario_http)
    # One row per successful run date: a calendar-sized table, numbered in order.
    ok_runs = outcomes.where(F.col("outcome") == "ok").select(
        "run_date", F.row_number().over(Window.orderBy("run_date")).alias("idx"))
    seen = names.groupBy("id").agg(F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"),
                                   F.count("*").alias("runs"))
    first = ok_runs.select(F.col("run_date").alias("first_seen"), F.col("idx").alias("i0"))
    last = ok_runs.select(F.col("run_date").alias("last_seen"), F.col("idx").alias("i1"))
    return (seen.join(F.broadcast(first), "first_seen").join(F.broadcast(last), "last_seen")
                .select("id", "first_seen", "last_seen", "runs",
                        (F.col("i1") - F.col("i0") + 1 - F.col("runs")).cast("bigint").alias("missing_runs")))


def unicode_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Staff whose collected names differ only in surrounding white space or Unicode form."""
    names = employee_api_scan(spark, tables)
    normalized = names.withColumn("normalized", trim_space(nfc(F.col("name"))))
    return (normalized.groupBy("id", "normalized")
                      .agg(F.count_distinct(F.col("name").cast("binary")).alias("spellings"),
                           F.count_distinct("run_date").alias("runs"))
                      .where(F.col("spellings") > 1))


def http_scan_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per scan: requests, first and last fetch, span in seconds and requests per second."""
    http = Tables(spark, tables).funcionario_http.dropDuplicates(["request_id"])
    runs = http.groupBy("run_date").agg(
        F.count("request_id").alias("requests"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
    span = (F.unix_micros("last_fetched") - F.unix_micros("first_fetched")) / F.lit(1_000_000.0)
    return runs.select("run_date", "requests", "first_fetched", "last_fetched", span.alias("span_seconds"),
                       F.when(span != 0, F.col("requests") / span).alias("per_second"))


# -- the same rules as DuckDB statements, for the test-suite --------------------------------

_LATEST_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, id ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM funcionario_http) WHERE rn = 1 AND id >= 1
"""

HTTP_SCAN_STOP_SQL = f"""
WITH latest AS ({_LATEST_SQL}),
resp AS (
  SELECT *, contains(body::VARCHAR, 'The argument is not correct') AS has_stop_bytes,
         CASE WHEN body IS NULL THEN NULL ELSE try(decode(body)) IS NOT NULL END AS ok_utf8
  FROM latest),
stops AS (
  SELECT run_date, min(CASE WHEN status IS NOT NULL AND (status <> 200 OR has_stop_bytes) THEN id END) AS stop_id
  FROM resp GROUP BY run_date),
checks AS (
  SELECT s.run_date, s.stop_id,
         count(*) FILTER (WHERE r.id < s.stop_id) AS below,
         count(*) FILTER (WHERE r.id < s.stop_id AND r.status IS NULL) AS no_status,
         count(*) FILTER (WHERE r.id <= s.stop_id AND r.status = 200 AND NOT r.ok_utf8) AS bad_utf8,
         max(CASE WHEN r.id = s.stop_id THEN r.status END) AS stop_status
  FROM stops s JOIN resp r USING (run_date) GROUP BY s.run_date, s.stop_id)
SELECT run_date, stop_id,
       CASE WHEN stop_status = 200 THEN 'stop_text' WHEN stop_id IS NOT NULL THEN 'status_' || stop_status END
         AS stop_reason,
       CASE WHEN stop_id IS NULL OR below <> stop_id - 1 OR no_status > 0 OR bad_utf8 > 0 THEN 'failed' ELSE 'ok' END
         AS outcome,
       CASE WHEN stop_id IS NULL OR below <> stop_id - 1 OR no_status > 0 OR bad_utf8 > 0 THEN 0
            ELSE stop_id - 1 END::BIGINT AS records
FROM checks
"""

EMPLOYEE_API_SCAN_SQL = f"""
WITH latest AS ({_LATEST_SQL}), outcome AS ({HTTP_SCAN_STOP_SQL})
SELECT l.run_date, l.id, try(decode(l.body)) AS name
FROM latest l JOIN outcome o USING (run_date)
WHERE o.outcome = 'ok' AND l.id < o.stop_id
"""

STAFF_SCAN_LIVE_SQL = f"""
WITH latest AS ({_LATEST_SQL}),
asked AS (
  SELECT d.run_date, i.id, r.status, r.body,
         r.status IS NOT NULL AND (r.status <> 200 OR contains(r.body::VARCHAR, 'The argument is not correct')) AS stop,
         r.status IS NULL OR (r.status = 200 AND (r.body IS NULL OR try(decode(r.body)) IS NULL)) AS failure
  FROM (SELECT DISTINCT run_date FROM funcionario_http) d
  CROSS JOIN (SELECT unnest(range(1, (SELECT max(id) FROM funcionario_http) + 130)) AS id) i
  LEFT JOIN latest r ON r.run_date = d.run_date AND r.id = i.id),
ends AS (SELECT run_date, min(id) AS end_id, arg_min(stop AND NOT failure, id) AS good
         FROM asked WHERE stop OR failure GROUP BY run_date)
SELECT a.run_date, a.id, ((a.id + 63) // 64)::INTEGER AS wave, a.status, e.good AND a.id = e.end_id AS is_stop,
       e.good AND a.id < e.end_id AS landed, CASE WHEN e.good AND a.id < e.end_id THEN try(decode(a.body)) END AS name
FROM asked a JOIN ends e USING (run_date) WHERE (a.id + 63) // 64 <= (e.end_id + 63) // 64
"""

EMPLOYEE_SILVER_SNAPSHOT_SQL = f"""
SELECT id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date DESC) AS rn FROM ({EMPLOYEE_API_SCAN_SQL})
) WHERE rn = 1
"""

HTTP_SCAN_RATE_SQL = """
SELECT run_date, count(*)::BIGINT AS requests, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS span_seconds,
       CASE WHEN max(fetched_at) <> min(fetched_at)
            THEN count(*) / ((epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6) END AS per_second
FROM (SELECT DISTINCT ON (request_id) * FROM funcionario_http) GROUP BY run_date
"""

HTTP_BODY_DECODE_SQL = """
SELECT request_id, run_date, id, status,
       CASE WHEN body IS NULL THEN NULL ELSE try(decode(body)) IS NOT NULL END AS valid_utf8,
       try(decode(body)) AS text,
       CASE WHEN try(decode(body)) IS NOT NULL THEN contains(try(decode(body)), 'The argument is not correct') END
         AS has_stop_text
FROM (SELECT DISTINCT ON (request_id) * FROM funcionario_http)
"""

EMPLOYEE_HIDDEN_AFTER_STOP_SQL = f"""
WITH latest AS ({_LATEST_SQL}), o AS ({HTTP_SCAN_STOP_SQL})
SELECT l.run_date, o.stop_id, l.id, try(decode(l.body)) AS name
FROM latest l JOIN o USING (run_date)
WHERE o.stop_id IS NOT NULL AND l.id > o.stop_id AND l.status = 200 AND try(decode(l.body)) IS NOT NULL
  AND NOT contains(try(decode(l.body)), 'The argument is not correct')
"""

EMPLOYEE_NAME_HISTORY_SQL = f"""
WITH n AS ({EMPLOYEE_API_SCAN_SQL}),
m AS (SELECT *, CASE WHEN lag(run_date) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w THEN 1 ELSE 0 END
             AS s FROM n WINDOW w AS (PARTITION BY id ORDER BY run_date)),
v AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY run_date) AS ver FROM m),
g AS (SELECT id, ver, any_value(name) AS name, min(run_date) AS valid_from, count(*)::BIGINT AS seen_runs
      FROM v GROUP BY id, ver)
SELECT id, name, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, seen_runs FROM g
"""

EMPLOYEE_FIRST_SEEN_SQL = f"""
WITH n AS ({EMPLOYEE_API_SCAN_SQL}),
ok AS (SELECT run_date FROM ({HTTP_SCAN_STOP_SQL}) WHERE outcome = 'ok'),
s AS (SELECT id, min(run_date) AS first_seen, max(run_date) AS last_seen, count(*)::BIGINT AS runs
      FROM n GROUP BY id)
SELECT id, first_seen, last_seen, runs,
       (SELECT count(*) FROM ok WHERE ok.run_date > s.first_seen AND ok.run_date < s.last_seen
          AND ok.run_date NOT IN (SELECT run_date FROM n WHERE n.id = s.id))::BIGINT AS missing_runs
FROM s
"""

UNICODE_NAME_VARIANTS_SQL = f"""
WITH z AS (SELECT id, run_date, name, regexp_replace(nfc_normalize(name), '^\\s+|\\s+$', '', 'g') AS normalized
           FROM ({EMPLOYEE_API_SCAN_SQL}))
SELECT id, normalized, count(DISTINCT name)::BIGINT AS spellings, count(DISTINCT run_date)::BIGINT AS runs
FROM z GROUP BY id, normalized HAVING count(DISTINCT name) > 1
"""
