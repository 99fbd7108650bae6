"""Running winners and type-2 version ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_differs(cols: Sequence[str], left: str, right: str) -> Column:
    """True when any of ``cols`` differs between struct columns ``left`` and ``right``."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return out


def running_winner(df: DataFrame, key: str, step: str, rank_fields: Sequence[str],
                   value_fields: Sequence[str]) -> DataFrame:
    """Per key and step, the winner over all rows of steps up to and including it.

    ``rank_fields`` give the winner's order, compared left to right with nulls
    lowest (the natural order of ``max`` over a struct); ``value_fields`` ride
    along.  The input should hold one candidate row per (key, step); the output
    adds ``win`` (the running winner) and ``prev`` (the winner before the step).
    """
    w = Window.partitionBy(key).orderBy(step).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    packed = F.struct(*[F.col(c) for c in rank_fields], *[F.col(c) for c in value_fields])
    ordered = Window.partitionBy(key).orderBy(step)
    return (df.withColumn("win", F.max(packed).over(w))
              .withColumn("prev", F.lag("win").over(ordered)))


def version_ranges(running: DataFrame, key: str, step: str, compare: Sequence[str]) -> DataFrame:
    """Type-2 rows from a running winner: a version starts where ``compare`` changes.

    Output: key, valid_from, valid_to (next version's start, null when current),
    is_current and the winner struct ``win``.
    """
    starts = running.where(F.col("prev").isNull() | null_safe_differs(compare, "win", "prev"))
    w = Window.partitionBy(key).orderBy(step)
    return (starts.withColumn("valid_to", F.lead(step).over(w))
                  .withColumnRenamed(step, "valid_from")
                  .withColumn("is_current", F.col("valid_to").isNull()))
