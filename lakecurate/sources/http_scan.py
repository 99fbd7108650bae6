"""Scanning an endpoint by id 1, 2, 3... with Spark tasks.

The endpoint has no known end: a scan ends with the first wave of requests that
holds a stop or a failure.  A stop is an answer with a status other than 200 or
with the stop text; a failure is a request without an answer or a body that isn't
valid UTF-8.  Several scans, one for each run date, go through their waves
together.

Every wave is stored before the next one is planned.  Later steps read what is
stored and never repeat a request, and a scan that was interrupted goes on after
its last complete wave.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.functions.text import STOP_TEXT, contains_bytes, is_valid_utf8
from lakecurate.operators.sinks import path_exists

WAVE = 64  # requests of each scan that are made side by side
MAX_ID = 1_000_000
ANSWERS = "run_date date, id bigint, status int, body binary"

# Takes the requests (run_date, id) of a wave and returns an answer (status, body) for each, null where none came.
Endpoint = Callable[[DataFrame], DataFrame]


def is_stop() -> Column:
    """Whether an answer ends a scan as it should."""
    status = F.col("status")
    return status.isNotNull() & ((status != 200) | contains_bytes(F.col("body"), STOP_TEXT))


def is_failure() -> Column:
    """Whether a request has no usable answer."""
    return F.col("status").isNull() | ((F.col("status") == 200) & ~F.coalesce(is_valid_utf8(F.col("body")), F.lit(False)))


def http_endpoint(fetch: Callable[[int], tuple[int, bytes]], tasks: int = 8, delay: float = 0.2) -> Endpoint:
    """An endpoint that calls ``fetch(id)`` in Spark tasks; an exception counts as no answer.

    ``delay`` is the pause that the endpoint expects between requests.  Each of the
    ``tasks`` pauses that many times as long, so the overall rate stays the same.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = []
            for number in batch["id"].tolist():
                try:
                    answers.append(fetch(int(number)))
                except Exception:  # whatever goes wrong with a request is recorded, not raised
                    answers.append((None, None))
                time.sleep(tasks * delay)
            yield batch[["run_date", "id"]].assign(status=pd.array([own[0] for own in answers], "Int32"),
                                                   body=[own[1] for own in answers])

    return lambda requests: requests.repartition(tasks).mapInPandas(ask, ANSWERS)


def recorded_endpoint(responses: DataFrame) -> Endpoint:
    """An endpoint that answers from ``responses (run_date, id, status, body)``, one for each request."""
    known = responses.select("run_date", "id", "status", "body")
    return lambda requests: requests.join(known, ["run_date", "id"], "left")


def scan_in_waves(spark: SparkSession, run_dates: Sequence[dt.date], endpoint: Endpoint, ledger: str, wave: int = WAVE,
                  max_id: int = MAX_ID) -> DataFrame:
    """``run_date, id, status, body, wave`` of every request; ``ledger`` is the folder that stores the waves.

    Each id is requested at most once for a run date, and none above ``max_id``.
    Only the run dates that are still open come back to the driver after a wave.
    """
    schema = f"{ANSWERS}, wave int"
    if not run_dates:
        return spark.createDataFrame([], schema)
    number, still_open = 0, sorted(set(run_dates))
    while still_open and number * wave < max_id:
        low, high = number * wave + 1, min((number + 1) * wave, max_id)
        number += 1
        stored = f"{ledger}/wave={number}"
        if not path_exists(spark, f"{stored}/_SUCCESS"):
            requests = spark.createDataFrame([(day,) for day in still_open], "run_date date").select(
                "run_date", F.explode(F.sequence(F.lit(low).cast("long"), F.lit(high).cast("long"))).alias("id"))
            endpoint(requests).select("run_date", "id", "status", "body").write.mode("overwrite").parquet(stored)
        ended = F.bool_or(is_stop() | is_failure())
        still_open = [row.run_date for row in spark.read.schema(ANSWERS).parquet(stored).groupBy("run_date").agg(
            ended.alias("ended")).where("NOT ended").select("run_date").collect()]
    return spark.read.schema(schema).parquet(ledger)


def scan_results(requests: DataFrame) -> DataFrame:
    """Add ``is_stop`` and ``landed`` to the requests of :func:`scan_in_waves`.

    A scan succeeds if the smallest id with a stop or a failure is a stop and no
    failure.  Then the ids below it are landed.  A scan that fails lands nothing.
    """
    end = F.when(is_stop() | is_failure(), F.struct("id", (is_stop() & ~is_failure()).alias("good")))
    ends = requests.groupBy("run_date").agg(F.min(end).alias("end"))  # a row per scan
    good = F.coalesce(F.col("end.good"), F.lit(False))
    return requests.join(F.broadcast(ends), "run_date").select(
        *requests.columns, (good & (F.col("id") == F.col("end.id"))).alias("is_stop"),
        (good & (F.col("id") < F.col("end.id"))).alias("landed"))
