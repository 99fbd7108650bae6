"""Choosing one row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


HOT_KEY_ROWS = 2_000_000  # a key with more rows than this is ranked across many tasks


def rank_versions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_col: str = "version_rank", hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order`` (null keys form one group).

    Ordinary keys are numbered by one window.  A key holding more than
    ``hot_rows`` rows would put all of them in a single task, so such keys are
    numbered apart: their rows are range-partitioned on (key, order) across
    many tasks, numbered inside each partition, and shifted by the row counts
    of the earlier partitions of the same key.  Hot keys are found with a
    partially aggregated count; at most rows / hot_rows of them exist, so their
    list is small.  When there is none, the input is numbered by the one
    window and read only once more.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    if hot_rows is None:
        return df.withColumn(rank_col, F.row_number().over(w))
    hot = df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > hot_rows).select(*keys)
    if hot.isEmpty():
        return df.withColumn(rank_col, F.row_number().over(w))
    hot = F.broadcast(hot)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(hot[k])
        cond = c if cond is None else cond & c
    cold = df.join(hot, cond, "left_anti").withColumn(rank_col, F.row_number().over(w))
    many = df.join(hot, cond, "left_semi")
    parts = max(1, many.sparkSession.sparkContext.defaultParallelism)
    spread = many.repartitionByRange(parts, *[F.col(k).asc_nulls_first() for k in keys], *order).withColumn(
        "_pid", F.spark_partition_id()).checkpoint()  # counts and ranks must see the same partition borders
    local = spread.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order)))
    sizes = local.groupBy(*keys, "_pid").agg(F.count("*").alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    on = [local["_pid"] == offsets["_pid"]] + [local[k].eqNullSafe(offsets[k]) for k in keys]
    ranked = local.join(F.broadcast(offsets), on).select(
        local["*"], (offsets["_off"] + local["_local"]).alias(rank_col)).drop("_pid", "_local")
    return cold.unionByName(ranked)


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order``.

    Written as ``row_number() = 1`` so Spark plans a WindowGroupLimit on both
    sides of the single exchange: every map task keeps only its best row per key
    before shuffling, so a key holding a third of the rows still sends at most one
    row per map task to its reducer.  ``order`` must be total for the result to be
    deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Alias of :func:`top_per_key` for "keep the first row" deduplication."""
    return top_per_key(df, keys, order)
