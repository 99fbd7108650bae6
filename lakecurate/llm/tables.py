"""Intermediate tables in shared storage, and broadcasts of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.session import scratch_dir

BROADCAST_ROWS = 1_000_000  # of some tens of bytes each


def saved(frame: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    It cuts the plan for readers that follow, and a lost executor takes none of
    its rows with it.  A Parquet file is written and read some hundreds of rows at
    a time, so a table whose rows take megabytes needs a bound on ``rows_per_file``.
    """
    path = scratch_dir(frame.sparkSession, name)
    frame.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Send a table of at most ``limit`` rows to every executor; leave a larger one to a shuffled join."""
    return F.broadcast(table) if rows <= limit else table
