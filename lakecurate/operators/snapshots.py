"""Tables that are replaced as a whole, and histories whose counted batches such a table names.

Nothing is overwritten in place.  A new version is written beside the old one,
and readers take the newest version that is complete, so a write that fails
leaves them what they had.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that a finished Spark write left, asked of the path's own file system."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = hadoop(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    return [own.getPath().getName() for own in files.listStatus(root)
            if own.isDirectory() and files.exists(hadoop(own.getPath(), "_SUCCESS"))]


class SnapshotTable:
    """A table in versions ``<path>/version-<number>``, of which the newest complete one counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def version(self) -> int:
        """Number of the newest complete version, 0 if there is none."""
        return max((int(name.split("-")[1]) for name in _folders(self.spark, self.path) if name.startswith("version-")),
                   default=0)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the next version, which may be made from the one before it, and read it back."""
        rows.hint("rebalance").write.mode("overwrite").parquet(f"{self.path}/version-{self.version() + 1:08d}")
        return self.read()

    def read(self, schema: str | None = None) -> DataFrame:
        """The newest complete version; without any, an empty table of ``schema``."""
        version = self.version()
        if not version and schema:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.path}/version-{version:08d}")


class BatchHistory:
    """An append-only history of which every reader sees one consistent set of batches.

    Every row carries the number of its batch, and a registry lists the batches
    that count: number, source, run date and the folder that holds them.  Numbers
    ascend in the order of landing.  A batch replaces others through a new version
    of the registry that lists it and not them, so readers see all of the change
    or none, and no file is touched.  The registry has a row per batch: one for
    each source and run date.

    Appended batches lie in ``write=<id>/run_date=<date>/``; :meth:`compact` packs
    them into fewer files in ``packed-<id>/``.
    """

    REGISTRY = "batch long, source string, run_date date, folder string"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        """``schema`` is that of the rows, with ``run_date``."""
        self.spark, self.path, self.schema = spark, path, f"batch long, {schema}"
        self.registry = SnapshotTable(spark, f"{path}/_registry")

    def batches(self) -> DataFrame:
        """The batches that count."""
        return self.registry.read(self.REGISTRY)

    def append(self, rows: DataFrame, source: str, run_dates: Sequence[dt.date], replaced: Column | None = None) -> None:
        """Write a batch for each of ``run_dates``, in place of the batches for which ``replaced`` holds.

        By default those of the same source and dates are replaced, so a rerun
        changes nothing else.  A date without rows has an empty batch.
        """
        before, folder = self.batches(), f"write={uuid.uuid4().hex}"
        last = before.agg(F.max("batch")).first()[0] or 0
        new = self.spark.createDataFrame(
            [(last + place, source, day, folder) for place, day in enumerate(sorted(set(run_dates)), 1)], self.REGISTRY)
        rows.join(F.broadcast(new.select("run_date", "batch")), "run_date").hint("rebalance", "run_date") \
            .write.partitionBy("run_date").parquet(f"{self.path}/{folder}")
        kept = before.join(F.broadcast(new), ["source", "run_date"], "left_anti") if replaced is None \
            else before.where(~F.coalesce(replaced, F.lit(False)))
        self.registry.replace(kept.select(new.columns).unionByName(new))

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        """All rows in some folders, of batches that count or not."""
        found = self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        for mark, layout in (("write=", reader.option("basePath", self.path)), ("packed-", reader)):
            own = [f"{self.path}/{folder}" for folder in folders if folder.startswith(mark)]
            if own:
                found = found.unionByName(layout.parquet(*own).select(found.columns))
        return found

    def read(self) -> DataFrame:
        """Rows of the batches that count, with ``batch`` and ``source``."""
        counted = self.batches().select("batch", "source", "folder").collect()  # a row per batch
        listed = self.spark.createDataFrame([row[:2] for row in counted], "batch long, source string")
        return self._rows(sorted({row.folder for row in counted})).join(F.broadcast(listed), "batch")

    def data_files(self) -> DataFrame:
        """``path, length, folder`` of the files that :meth:`read` uses."""
        folders = [row.folder for row in self.batches().select("folder").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], "path string, length long, folder string")
        return self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
            "pathGlobFilter", "*.parquet").load([f"{self.path}/{folder}" for folder in folders]).select(
            "path", "length", F.regexp_extract("path", "/(write=[^/]+|packed-[^/]+)/", 1).alias("folder"))

    def _state(self, rows: DataFrame) -> DataFrame:
        """Count and checksum of each batch, whatever the order of its rows."""
        columns = [F.col(name) for name in rows.columns]
        # A hash passes over nulls, so where they stand is hashed too.
        row = F.xxhash64(*columns, *[column.isNull() for column in columns])
        return rows.groupBy("batch").agg(F.count("*").alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("checksum"))

    def compact(self, small_bytes: int = 64 << 20) -> None:
        """Pack the folders whose files are smaller than ``small_bytes`` on average into fewer, larger files.

        Rows are written in the order of their batches, so a reader of some
        batches skips most files.  The new files are read back and compared with
        the old ones by batch; only then does the registry name them.
        """
        small = [row.folder for row in self.data_files().groupBy("folder").agg(F.avg("length").alias("mean"))
                 .where(F.col("mean") < small_bytes).select("folder").collect()]
        of_small = F.col("folder").isin(small)
        batches = self.batches()
        old = self._rows(small).join(F.broadcast(batches.where(of_small).select("batch")), "batch")
        folder = f"packed-{uuid.uuid4().hex}"
        old.repartitionByRange("batch").sortWithinPartitions("batch").write.parquet(f"{self.path}/{folder}")
        before, after = self._state(old), self._state(self._rows([folder]))
        if not before.exceptAll(after).unionByName(after.exceptAll(before)).isEmpty():
            raise RuntimeError(f"the packed files in {folder} don't hold the rows of the batches; these stay as they are")
        self.registry.replace(batches.withColumn("folder", F.when(of_small, folder).otherwise(F.col("folder"))))
