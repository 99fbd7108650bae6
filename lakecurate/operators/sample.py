"""Reproducible stratified sampling with exact per-stratum sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SCALE = float(2 ** 52)


def uniform(seed: int, cols: Sequence[str]) -> F.Column:
    """A value in [0, 1) hashed from ``seed`` and ``cols``: same input, same value, any partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(2 ** 52)).cast("double") / F.lit(_SCALE)


def stratified_sample(df: DataFrame, stratum: str, key: Sequence[str], fraction: float, seed: int,
                      bins: int = 1 << 20) -> DataFrame:
    """Keep ``max(1, round(fraction * n))`` rows of every non-empty stratum.

    Rows are ordered by a seeded hash of ``key``; each stratum keeps its
    lowest-hashed rows.  The k-th smallest hash is found without sorting a
    whole stratum in one task: rows are counted per (stratum, hash bin), a
    running count over at most ``bins`` rows per stratum finds the bin holding
    the k-th row, every row of lower bins is kept, and only the rows of that
    one boundary bin (about n / bins of them) are ranked.  With about a
    million bins both per-stratum steps stay near a million rows even for a
    stratum of 10^12 rows; the result does not depend on ``bins``.  Null
    strata form one stratum.
    """
    hashed = df.withColumn("_u", uniform(seed, key)).withColumn("_bin", F.floor(F.col("_u") * bins))
    # The input is read twice: once for the per-bin counts (which also give the
    # stratum sizes) and once to pick the rows.
    per_bin = hashed.groupBy(stratum, "_bin").agg(F.count("*").alias("_c"))
    upto = Window.partitionBy(stratum).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (per_bin.withColumn("_through", F.sum("_c").over(upto))
                  .withColumn("_before", F.col("_through") - F.col("_c"))
                  .withColumn("_n", F.sum("_c").over(Window.partitionBy(stratum)))
                  .withColumn("_k", F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction)).cast("long"))))
    edge = cum.where((F.col("_before") < F.col("_k")) & (F.col("_through") >= F.col("_k"))).select(
        F.col(stratum).alias("_s"), F.col("_bin").alias("_edge"), (F.col("_k") - F.col("_before")).alias("_take"))
    # Candidates are the rows up to the boundary bin (about the sample's size);
    # they are numbered within their own bin, so no window holds more than a bin.
    candidates = hashed.join(edge, hashed[stratum].eqNullSafe(edge["_s"])).where(F.col("_bin") <= F.col("_edge"))
    ranked = candidates.withColumn("_r", F.row_number().over(
        Window.partitionBy("_s", "_bin").orderBy("_u", *[F.col(c) for c in key])))
    chosen = ranked.where((F.col("_bin") < F.col("_edge")) | (F.col("_r") <= F.col("_take")))
    return chosen.select(*df.columns)
