"""Joins with the value that was valid at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.operators.joins import lookup_join
from lakecurate.session import scratch_dir


def value_at(rows: DataFrame, versions: DataFrame, key: str, time: str, version_time: str, value: str,
             name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the latest version of ``key`` at or before ``time``.

    Rows older than every version take the earliest one.  A null key or time,
    and a key without versions, give null; the value itself may be null too.
    ``versions`` holds one row per key and time.

    Both sides are sorted together by key and time over all tasks, and each task
    carries the last version along its rows.  What a key's rows need from earlier
    tasks is one version per task and key, so a key with very many rows is spread
    like all others.
    """
    own = rows.select(F.struct(*[F.col(f"`{column}`") for column in rows.columns]).alias("row"))
    key_of, time_of = F.col(f"row.`{key}`"), F.col(f"row.`{time}`")
    version = F.struct(F.col(value).alias("value"))
    known = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull()).select(
        F.col(key).alias("key"), F.col(version_time).alias("time"), F.lit(0).alias("side"), F.lit(0).cast("long").alias("spread"),
        version.alias("version"))
    asked = own.where(key_of.isNotNull() & time_of.isNotNull()).select(
        key_of.alias("key"), time_of.alias("time"), F.lit(1).alias("side"), F.xxhash64("row").alias("spread"), "row")
    order = ["key", "time", "side", "spread"]
    path = scratch_dir(rows.sparkSession, "by-time")
    # Stored, so that everything below sees the same borders between tasks.
    known.unionByName(asked, allowMissingColumns=True).repartitionByRange(*order).withColumn(
        "part", F.spark_partition_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path)

    within = Window.partitionBy("part", "key").orderBy("time", "side").rowsBetween(Window.unboundedPreceding, 0)
    carried = placed.withColumn("latest", F.last("version", ignorenulls=True).over(within)).where("side = 1") \
        .select("part", "key", "row", "latest")
    version_order = F.when(F.col("side") == 0, F.col("time"))
    ends = placed.groupBy("part", "key").agg(
        F.max_by("version", version_order).alias("last"), F.min_by("version", version_order).alias("first"))
    parts = Window.partitionBy("key").orderBy("part")
    borders = ends.select(
        "part", "key", F.last("last", ignorenulls=True).over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first("first", ignorenulls=True).over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("earliest"))
    found = lookup_join(carried, borders, ["part", "key"]).select(
        "row", F.coalesce("latest", "before", "earliest")["value"].alias("value"))
    nulls = own.where(key_of.isNull() | time_of.isNull()).select("row", F.lit(None).cast(found.schema["value"].dataType).alias("value"))
    return found.unionByName(nulls).select("row.*", F.col("value").alias(name))
