"""The operational sales database as a source: full and incremental extracts.

Against a real database use :func:`read_jdbc`; the incremental filter is a
``date >= literal`` predicate that Spark pushes into the database query.  Any
DataFrame with the source columns (for example a Parquet copy of the table)
works the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALES_SOURCE_SCHEMA = ("id_venda bigint, id_funcionario bigint, id_categoria bigint, data_venda date, "
                       "venda double, obs string")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a database table in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def since(df: DataFrame, date_col: str, bound: dt.date | None) -> DataFrame:
    """Rows dated on or after ``bound`` (null dates excluded); all rows when there is no bound."""
    if bound is None:
        return df
    return df.where(F.col(date_col) >= F.lit(bound))


def refresh_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                       partitions: int | None = None) -> None:
    """Replace a database table's rows with ``df``, keeping the table's definition.

    ``truncate`` keeps the table (its keys, sort and distribution settings) and
    only replaces the rows.  Each write task inserts its partition in its own
    transaction, so a failure part way leaves a partial table: check contracts
    first, and prefer the catalog publish (versioned tables behind views) where
    readers must never see a half-loaded table.  ``partitions`` bounds the
    number of concurrent connections (the JDBC source's ``numPartitions``).
    """
    writer = (df.write.format("jdbc").mode("overwrite").option("truncate", "true")
                .option("url", url).option("dbtable", table))
    if partitions:
        writer = writer.option("numPartitions", str(partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
