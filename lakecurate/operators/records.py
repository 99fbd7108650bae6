"""Explode JSON text lines into one record per object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.functions import jsonvalues as J

LONG_LINE = 100 << 20  # bytes; below the size that one variant can hold


def spread(df: DataFrame, always: bool = False) -> DataFrame:
    """Spread a scan over every core before CPU-heavy row work.

    A table written as one large row group scans as a single task; parsing it
    there would leave the other cores idle.  When the scan has fewer partitions
    than the session's default parallelism it is round-robin repartitioned;
    large inputs, which scan as many splits, pass through without a shuffle.

    ``always`` deals the rows of any scan evenly.  It is for few files at a time:
    each may count as several splits of which one has all the rows.
    """
    target, parts = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if always:
        return df.repartition(max(target, 2 * parts))
    return df.repartition(target) if parts < target else df


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_elements``: the variants of an array line, or an object line's own as the only one.

    It is null for text that is not valid JSON and for other top-level values.
    An object that repeats a key keeps the key's last value.  A variant holds a
    limited number of bytes, so a longer array is cut into its elements' texts
    first and each is parsed on its own.
    """
    lines = spread(lines)
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(line_col)
    is_long = F.octet_length(text) > LONG_LINE
    texts = F.from_json(F.when(is_long, text), "array<string>")
    return lines.select("*", F.when(~is_long, J.parse_json(text)).alias("_doc"), J.top_level_kind(text).alias("_kind")) \
        .withColumn("_elements", F.when((F.col("_kind") == "[") & is_long, F.transform(texts, J.parse_json))
                    .when(F.col("_kind") == "[", J.json_elements(F.col("_doc")))
                    .when((F.col("_kind") == "{") & F.col("_doc").isNotNull(), F.array("_doc"))) \
        .drop("_doc", "_kind")


def explode_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per JSON record of each line, with ``pos`` and the record as ``_rec``.

    A line holding an object is one record (pos 1); an array gives one record per
    element in order (pos 1, 2, ...; a null element is a record whose fields are
    all null); '[]' gives none.  Invalid JSON and other top-level values give no
    rows.  Records never leave the partition of their line: this is a narrow
    generate, no shuffle.
    """
    parsed = parse_lines(lines, line_col)
    cols = [c for c in lines.columns if c != line_col]
    # For the inner form Spark adds a filter on the array's size, which parses every line once more.
    exploded = parsed.select(*cols, F.posexplode_outer("_elements").alias("_pos0", "_rec"))
    return exploded.where(F.col("_pos0").isNotNull()).select(
        *cols, (F.col("_pos0") + 1).cast("int").alias("pos"), "_rec")


def line_summary(lines: DataFrame, by: str = "run_date", line_col: str = "line") -> DataFrame:
    """Per ``by`` value: lines, records (as :func:`explode_records` counts them) and bad lines.

    One parse of every line and one partially aggregated grouping; no record
    is materialised.
    """
    parsed = parse_lines(lines.select(by, line_col), line_col)
    bad = F.col("_elements").isNull()
    records = F.when(bad, 0).otherwise(F.size("_elements"))
    return parsed.groupBy(by).agg(F.count(F.lit(1)).alias("lines"), F.sum(records).cast("bigint").alias("records"),
                                  F.count_if(bad).alias("bad_lines"))


def bad_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that are not valid JSON or whose top level is not an object or array."""
    parsed = parse_lines(lines, line_col)
    return parsed.where(F.col("_elements").isNull()).drop("_elements")
