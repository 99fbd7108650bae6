"""Writes at the edge of a job: landings, batch appends and snapshots."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class MissingInput(RuntimeError):
    """A job's input (a landing, a drop or bronze data files) is absent."""


def rows_to_json(df: DataFrame) -> DataFrame:
    """One JSON object per row in column ``value``; nulls are written, never omitted."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def land_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines under ``path``, replacing an earlier landing there.

    An empty extract still writes the folder, so the landing exists and counts.
    """
    rows_to_json(df).write.mode("overwrite").text(path)


def land_by_date(df: DataFrame, place: Callable[[str], str], staging: str) -> None:
    """Land the rows of each ``run_date`` as JSON Lines at ``place(<run date>)``, replacing an earlier landing there.

    One job writes all dates to a new folder in ``staging``, each by one task (a
    heavy one by several), and every date then moves to its place.
    """
    spark = df.sparkSession
    staged = f"{staging}/_landing-{uuid.uuid4().hex}"
    value = F.to_json(F.struct(*[name for name in df.columns if name != "run_date"]), {"ignoreNullFields": "false"})
    df.select(value.alias("value"), "run_date").hint("rebalance", "run_date").write.partitionBy("run_date").text(staged)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = hadoop(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in [own.getPath() for own in files.listStatus(hadoop(staged)) if own.isDirectory()]:
        target = hadoop(place(folder.getName().removeprefix("run_date=")))
        if files.exists(target):
            spark.read.text(folder.toString()).write.mode("overwrite").text(target.toString())
        else:
            files.mkdirs(target.getParent())
            files.rename(folder, target)
    files.delete(hadoop(staged), True)


def append_batch(df: DataFrame, path: str, batch_cols: Sequence[str] = ("run_date",),
                 observe: bool = False) -> int | None:
    """Add a batch to an append-only history, one partition per batch.

    Only the partitions present in ``df`` are written (dynamic overwrite), so
    earlier batches are never touched and rerunning a batch replaces it instead
    of duplicating it.  The rows are rebalanced on the batch columns first: AQE
    sizes the write tasks to its advisory partition size, merging small batches
    into one file and splitting a heavy batch over several tasks.

    With ``observe`` the number of rows written is returned, counted by the
    write job itself (an observed metric), not by a second pass.
    """
    obs = Observation() if observe else None
    if obs is not None:
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (df.hint("rebalance", *batch_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*batch_cols).parquet(path))
    return _observed_rows(obs) if obs is not None else None


def replace_batch(df: DataFrame, path: str, batch: str, partition_cols: Sequence[str] = (),
                  observe: bool = False) -> int | None:
    """Write one named batch of a history, ``<path>/batch=<name>``, in place of its earlier rows.

    The batch is replaced as a whole: a rerun that has fewer rows, fewer
    partitions or none at all leaves nothing of the run before it.  Batches with
    other names stay, so several sources can land on one date.  With ``observe``
    the number of rows written is returned.
    """
    obs = Observation() if observe else None
    if obs is not None:
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_cols) if partition_cols else writer).parquet(f"{path}/batch={batch}")
    return _observed_rows(obs) if obs is not None else None


def _observed_rows(obs: Observation) -> int:
    try:
        return int(obs.get["rows"])
    except Py4JJavaError:
        # An input without partitions runs no task, so no metric row is reported.
        return 0


def overwrite_snapshot(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace a snapshot as a whole.

    By default the rows are rebalanced and AQE sizes the files to its advisory
    partition size, so a small snapshot (a dimension) becomes one file and a
    large one many.  ``files`` forces that many files instead.
    """
    out = df.repartition(files) if files else df.hint("rebalance")
    out.write.mode("overwrite").parquet(path)


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Records of JSON files that each hold one array of objects (or one object), over many lines.

    Such files cannot be split, so each is read by one task; landings written
    by this library are JSON Lines instead and split freely.  A broken file
    fails the read rather than giving null rows.
    """
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's own file system (local, HDFS, object store).

    The path may be a pattern, which needs one match.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target))


def data_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> DataFrame:
    """The data files under a folder (recursively), by name suffix; markers and notes are ignored."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "path string")
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
               .option("recursiveFileLookup", "true").load(path))
    return listing.select("path")


def require_data_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> None:
    """Fail before a snapshot is rebuilt when its history holds no data files."""
    if data_files(spark, path, suffix).isEmpty():
        raise MissingInput(f"no {suffix} data files under {path}")


def read_history(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every batch of a history folder; files that are not Parquet are ignored.

    With ``schema`` the batches are read with that (wider) schema, so batches
    written before a column was added read it as null.
    """
    reader = spark.read.option("pathGlobFilter", "*.parquet").option("mergeSchema", "true")
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)
