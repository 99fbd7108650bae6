"""Tables as one JSON array on a single line, and reading such a line with many tasks.

Some extracts write a whole day as one line.  Such a line may be longer than a
task's memory, and a record may begin anywhere in it, so the file is cut at every
``}``.  Whether that brace ends a record or stands inside a text depends on the
number of quotes before it: each part of the file counts its own, and the sums of
the parts before it tell how it begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.operators.joins import lookup_join
from lakecurate.operators.sinks import rows_to_json


def write_array_line(df: DataFrame, path: str) -> None:
    """Write all rows as one line of one file under ``path``: a JSON array with an object for each row.

    The objects are made by many tasks and stored; one task, which holds a row at
    a time, then joins them, as one file has one writer.  Without rows the line
    is ``[]``.
    """
    objects = rows_to_json(df).checkpoint()
    last = objects.count() - 1
    if last < 0:
        df.sparkSession.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("overwrite").text(path)
        return
    place = F.col("place")
    objects.coalesce(1).withColumn("place", F.monotonically_increasing_id()).select(F.concat(
        F.when(place == 0, "[").otherwise(","), "value", F.when(place == last, "]").otherwise(""))) \
        .write.mode("overwrite").option("lineSep", " ").text(path)  # white space between values means nothing in JSON


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The file cut at every ``}``, with the part of the file that holds each piece and running counts within it.

    ``odd`` tells whether an odd number of quotes stands between the part's start
    and the piece's end; ``evens`` and ``odds`` count the pieces up to it by that.
    """
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"))
    quotes = F.length(F.regexp_replace("text", r'(?s)\\.|[^"]', ""))  # but for those after a backslash
    so_far = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pieces.withColumn("quotes", quotes).withColumn("odd", F.sum("quotes").over(so_far) % 2 == 1) \
        .withColumn("evens", F.count_if(~F.col("odd")).over(so_far)).withColumn("odds", F.count_if("odd").over(so_far))


def array_line_objects(spark: SparkSession, path: str) -> DataFrame:
    """``pos, object``: the texts of the objects in a one-line array, numbered from 1.

    ``path`` holds one file.  The elements are objects without objects inside; any
    characters may stand in their texts.  Each task reads a range of bytes.
    """
    pieces = _pieces(spark, path)
    parts = pieces.groupBy("part").agg(F.sum("quotes").alias("quotes"), F.max("evens").alias("evens"), F.max("odds").alias("odds"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part of the file
    starts = parts.withColumn("in_text", F.coalesce(F.sum("quotes").over(before) % 2 == 1, F.lit(False))) \
        .withColumn("ended", F.when(F.col("in_text"), F.col("odds")).otherwise(F.col("evens"))) \
        .select("part", "in_text", F.coalesce(F.sum("ended").over(before), F.lit(0)).alias("earlier"))
    ends = F.col("odd") == F.col("in_text")  # the brace after the piece ends a record
    placed = lookup_join(pieces, starts, "part").select(
        "part", "place", "text", ends.alias("ends"), (ends == (F.col("quotes") % 2 == 0)).alias("begins"),
        (F.col("earlier") + F.when(F.col("in_text"), F.col("odds")).otherwise(F.col("evens")) + F.when(ends, 0).otherwise(1))
        .cast("int").alias("pos"))
    whole = placed.where("ends AND begins").select("pos", "text")
    # Only records with a brace in a text are in several pieces.
    joined = placed.where("NOT (ends AND begins)").groupBy("pos").agg(
        F.sort_array(F.collect_list(F.struct("part", "place", "text"))).alias("pieces")).select(
        "pos", F.array_join("pieces.text", "}").alias("text"))
    return whole.unionByName(joined).where(F.contains("text", F.lit("{"))).select(
        "pos", F.concat(F.regexp_replace("text", r"^[^{]*", ""), F.lit("}")).alias("object"))


def read_array_line(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """``pos`` and the columns of ``schema`` for each object of a one-line array; a broken object fails the read."""
    record = F.from_json("object", schema, {"mode": "FAILFAST"})
    return array_line_objects(spark, path).select("pos", record.alias("record")).select("pos", "record.*")
