"""Cheap estimates over large sales histories: distinct counts, quantiles, heavy hitters, samples.

All of them aggregate map-side before shuffling: HyperLogLog++ sketches for
distinct counts, Greenwald-Khanna summaries for quantiles, and partial counts
per employee for the heavy hitters, so a skewed key never concentrates raw
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.operators.sample import stratified_sample
from lakecurate.plans.sales import json_records, latest_sales, typed_sales
from lakecurate.session import Tables

DISTINCT_RSD = 0.01          # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10000    # rank error at most n / accuracy
QUANTILES = (0.5, 0.9, 0.99)


def distinct_ids_per_landing(raw: DataFrame) -> DataFrame:
    days = raw.select("run_date").distinct()
    est = json_records(raw).groupBy("run_date").agg(
        F.approx_count_distinct("id_venda", DISTINCT_RSD).cast("double").alias("distinct_ids"))
    return days.join(est, "run_date", "left").select("run_date", F.coalesce("distinct_ids", F.lit(0.0)).alias(
        "distinct_ids"))


def amount_quantiles(silver: DataFrame) -> DataFrame:
    q = F.percentile_approx("venda", list(QUANTILES), QUANTILE_ACCURACY)
    return (silver.where(F.col("venda").isNotNull()).groupBy("id_categoria")
                  .agg(F.count("*").alias("n"), q.alias("q"))
                  .select("id_categoria", "n", *[F.col("q")[i].alias(f"p{int(p * 100)}")
                                                 for i, p in enumerate(QUANTILES)]))


def top_employees(silver: DataFrame, top: int = 10) -> DataFrame:
    """The employees with the most sales; counts combine map-side, so they are exact and cheap."""
    counts = (silver.where(F.col("id_funcionario").isNotNull()).groupBy("id_funcionario")
                    .agg(F.count("*").cast("double").alias("sales_est")))
    return counts.orderBy(F.col("sales_est").desc(), F.col("id_funcionario")).limit(top)


# -- registered queries ------------------------------------------------------------------------

def approx_distinct_sales_per_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct sales carried by each run date's landings."""
    return distinct_ids_per_landing(Tables(spark, tables).venda_raw)


def approx_amount_quantiles_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per category of current sales."""
    return amount_quantiles(latest_sales(typed_sales(Tables(spark, tables).venda_raw)))


def approx_top_employees(spark: SparkSession, tables: str) -> DataFrame:
    """The employees with the most current sales."""
    return top_employees(latest_sales(typed_sales(Tables(spark, tables).venda_raw)))


def sales_audit_sample(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 20250701) -> DataFrame:
    """A reproducible sample of current sales, stratified by category."""
    silver = latest_sales(typed_sales(Tables(spark, tables).venda_raw))
    return stratified_sample(silver, "id_categoria", ["id_venda"], fraction, seed)


# -- the same rules as DuckDB statements, for the test-suite --------------------------------

def _silver_sql() -> str:
    from lakecurate.plans.sales import SALES_SILVER_LATEST_SQL
    return SALES_SILVER_LATEST_SQL


APPROX_AMOUNT_QUANTILES_BY_CATEGORY_SQL = f"""
WITH s AS (SELECT id_categoria, venda,
                  row_number() OVER (PARTITION BY id_categoria ORDER BY venda) AS r,
                  count(*) OVER (PARTITION BY id_categoria) AS n
           FROM ({_silver_sql()}) WHERE venda IS NOT NULL)
SELECT id_categoria, any_value(n)::BIGINT AS n,
       any_value(venda) FILTER (WHERE r = greatest(1, ceil(0.5 * n))) AS p50,
       any_value(venda) FILTER (WHERE r = greatest(1, ceil(0.9 * n))) AS p90,
       any_value(venda) FILTER (WHERE r = greatest(1, ceil(0.99 * n))) AS p99
FROM s GROUP BY id_categoria
"""
