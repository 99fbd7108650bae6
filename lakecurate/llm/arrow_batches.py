"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20
SENT_BYTES = "8m"


def map_texts(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """``frame.mapInArrow`` for rows that hold whole texts.

    An executor holds a batch several times for each running task, outside its
    heap.  So the session sends batches of ``SENT_BYTES`` from here on, not of 64 MB.
    """
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SENT_BYTES)
    return frame.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of ``column``, or one longer value.

    Texts differ in length by a factor of thousands; working through slices
    bounds a task's memory by bytes instead of by rows.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def strings(batch: pa.RecordBatch, column: str) -> list[str]:
    """Values of a string column; null counts as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()
