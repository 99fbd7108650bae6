"""Fact-to-dimension lookups that stay fast when a key is hot."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000   # dimension rows that may be broadcast (names of about 100 bytes)
HOT_KEY_ROWS = 2_000_000   # fact rows above which one key is split across tasks
SALTS = 32                 # tasks a hot key is spread over


def lookup_join(fact: DataFrame, dim: DataFrame, key: str | Sequence[str], how: str = "left",
                broadcast_rows: int = BROADCAST_ROWS, hot_rows: int = HOT_KEY_ROWS, salts: int = SALTS) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` (one column or several, in both; dim keys unique).

    The dimension is counted first: within ``broadcast_rows`` it is broadcast
    and the fact is never shuffled.  Beyond that the join shuffles, and every
    fact key holding more than ``hot_rows`` rows is salted: its fact rows are
    spread over ``salts`` sub-keys and its dimension row is copied to each, so
    no task receives a whole hot key.  Hot keys are found by a partially
    aggregated count, and their list is broadcast if it is short enough.  Null
    keys match nothing and are spread like hot ones.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if dim.count() <= broadcast_rows:
        return fact.join(F.broadcast(dim), keys, how)
    hot = (fact.groupBy(*keys).count().where(F.col("count") > hot_rows).select(*keys)
               .withColumn("_hot", F.lit(True)))
    hot_keys = hot.count()
    if not hot_keys:
        return fact.join(dim, keys, how)
    if hot_keys <= broadcast_rows:
        hot = F.broadcast(hot)
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    no_key = reduce(or_, [F.col(c).isNull() for c in keys])
    salted_fact = fact.join(hot, keys, "left").withColumn(
        "_salt", F.when(is_hot | no_key, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts)))
                  .otherwise(F.lit(0)).cast("int")).drop("_hot")
    salted_dim = dim.join(hot, keys, "left").withColumn("_salt", F.explode(
        F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))).drop("_hot")
    return salted_fact.join(salted_dim, [*keys, "_salt"], how).drop("_salt")
