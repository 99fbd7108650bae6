"""Column functions over object-store paths such as ``raw/2025-03-04/s000/venda.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segments(path: Column) -> Column:
    """The '/'-separated segments of a path (a trailing '/' gives an empty last one)."""
    return F.split(path, "/", -1)


def segment(path: Column, index: int) -> Column:
    """The 1-based segment of a path (negative counts from the end), null if absent."""
    return F.try_element_at(segments(path), F.lit(index))


def file_stem(path: Column) -> Column:
    """The last path segment up to its first dot: ``venda`` for ``.../venda.json``."""
    return F.substring_index(segment(path, -1), ".", 1)
