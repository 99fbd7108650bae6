"""Models over current sales: a weekday-seasonal forecast and a robust amount-anomaly detector.

Both are aggregations and joins on Spark: the forecast averages each
category's recent same-weekday totals; the anomaly model learns robust
centre and spread of log amounts (median and median absolute deviation, from
quantile sketches) per (category, employee), falling back to the category and then to
all sales when a group is too small, and scores each landing's new sales.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.operators.joins import lookup_join
from lakecurate.plans.sales import latest_sales, typed_sales
from lakecurate.session import Tables

HISTORY_WEEKS = 4
HORIZON_DAYS = 7
MIN_GROUP = 30          # sales a (category, employee) group needs to have its own model
THRESHOLD = 3.5         # robust z-score above which a sale is flagged
MAD_TO_SIGMA = 1.4826   # MAD of a normal distribution times this is its standard deviation


def daily_totals(silver: DataFrame) -> DataFrame:
    """Per (category, sale date): total amount (nulls as 0) and sales count."""
    return (silver.where(F.col("data_venda").isNotNull())
                  .groupBy("id_categoria", "data_venda")
                  .agg(F.sum(F.coalesce("venda", F.lit(0.0))).alias("total"), F.count("*").alias("sales")))


def weekday_forecast(daily: DataFrame, last_day: dt.date, weeks: int = HISTORY_WEEKS,
                     horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast each of the ``horizon`` days after ``last_day`` per category.

    The forecast of a day is the mean total of the same weekday over the last
    ``weeks`` weeks up to ``last_day``, days without sales counting as zero.
    """
    start = last_day - dt.timedelta(days=7 * weeks - 1)
    cats = daily.select("id_categoria").distinct()
    window_days = cats.select("id_categoria", F.explode(F.sequence(F.lit(start), F.lit(last_day))).alias("data_venda"))
    recent = daily.where(F.col("data_venda").between(F.lit(start), F.lit(last_day)))
    filled = window_days.alias("w").join(
        recent.alias("r"), F.col("w.id_categoria").eqNullSafe(F.col("r.id_categoria"))
        & (F.col("w.data_venda") == F.col("r.data_venda")), "left").select(
        F.col("w.id_categoria").alias("id_categoria"), F.col("w.data_venda").alias("data_venda"),
        F.coalesce(F.col("r.total"), F.lit(0.0)).alias("total"))
    # A null category forms its own series; joins on it are null-safe.
    profile = filled.groupBy("id_categoria", F.dayofweek("data_venda").alias("_dow")).agg(
        F.avg("total").alias("forecast_total"), F.stddev_samp("total").alias("_sd"))
    future = cats.select("id_categoria", F.explode(F.sequence(
        F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=horizon)))).alias("forecast_date"))
    future = future.withColumn("_dow", F.dayofweek("forecast_date"))
    joined = future.alias("f").join(profile.alias("p"), F.col("f.id_categoria").eqNullSafe(F.col("p.id_categoria"))
                                     & (F.col("f._dow") == F.col("p._dow")))
    return joined.select(F.col("f.id_categoria").alias("id_categoria"), "forecast_date", F.round("forecast_total", 2).alias("forecast_total"),
                         F.round(F.greatest(F.lit(0.0), F.col("forecast_total") - 2 * F.coalesce("_sd", F.lit(0.0))), 2)
                         .alias("low"),
                         F.round(F.col("forecast_total") + 2 * F.coalesce("_sd", F.lit(0.0)), 2).alias("high"))


def log_amount(col: F.Column) -> F.Column:
    """Amounts are right-skewed; the model works on log(1 + |amount|)."""
    return F.log1p(F.abs(col))


def robust_profile(df: DataFrame, keys: list[str]) -> DataFrame:
    """Median, MAD and size of ``_x`` per group of ``keys``.

    Both statistics are quantile sketches that combine map-side, so a hot
    group costs one sketch per map task.  The per-group medians join back to
    the rows through :func:`lookup_join`: broadcast after counting the
    groups, or salted on hot groups when there are too many to broadcast.
    Rows whose key has a null part form no group of their own here.
    """
    med = df.groupBy(*keys).agg(F.percentile_approx("_x", 0.5, 10000).alias("median"), F.count("*").alias("n"))
    med = med.where(~reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]))
    mad = lookup_join(df, med.select(*keys, "median"), keys, "inner").groupBy(*keys).agg(
        F.percentile_approx(F.abs(F.col("_x") - F.col("median")), 0.5, 10000).alias("mad"))
    return med.join(mad, keys)


def score_new_sales(typed: DataFrame, silver: DataFrame) -> DataFrame:
    """Robust z-score of every sale that first appears in a landing, against the learned profiles."""
    train = silver.where(F.col("venda").isNotNull()).withColumn("_x", log_amount(F.col("venda")))
    pair = robust_profile(train, ["id_categoria", "id_funcionario"]).select(
        "id_categoria", "id_funcionario", F.col("median").alias("m2"), F.col("mad").alias("d2"), F.col("n").alias("n2"))
    cat = robust_profile(train, ["id_categoria"]).select(
        "id_categoria", F.col("median").alias("m1"), F.col("mad").alias("d1"), F.col("n").alias("n1"))
    # The all-sales fallback is two numbers; they come back to the driver as literals.
    m0 = train.agg(F.percentile_approx("_x", 0.5, 10000)).first()[0]
    d0 = train.agg(F.percentile_approx(F.abs(F.col("_x") - F.lit(m0)), 0.5, 10000)).first()[0] if m0 is not None \
        else None
    first = typed.where(F.col("id_venda").isNotNull()).groupBy("id_venda").agg(F.min("run_date").alias("_first"))
    new = (typed.join(first, "id_venda").where((F.col("run_date") == F.col("_first")) & F.col("venda").isNotNull())
                .drop("_first"))
    scored = (lookup_join(lookup_join(new, pair, ["id_categoria", "id_funcionario"]), cat, "id_categoria")
                 .withColumn("m0", F.lit(m0).cast("double")).withColumn("d0", F.lit(d0).cast("double")))
    own = (F.col("n2") >= MIN_GROUP) & (F.col("d2") > 0)
    by_cat = (F.col("n1") >= MIN_GROUP) & (F.col("d1") > 0)
    centre = F.when(own, F.col("m2")).when(by_cat, F.col("m1")).otherwise(F.col("m0"))
    spread = F.when(own, F.col("d2")).when(by_cat, F.col("d1")).otherwise(F.col("d0"))
    level = F.when(own, "category_employee").when(by_cat, "category").otherwise("all")
    z = (log_amount(F.col("venda")) - centre) / (F.lit(MAD_TO_SIGMA) * spread)
    return scored.select(
        "run_date", "path", "line_no", "pos", "id_venda", "id_categoria", "id_funcionario", "venda",
        F.round(F.expm1(centre), 2).alias("expected"), level.alias("model"), F.round(z, 3).alias("score"),
        (F.abs(z) > THRESHOLD).alias("is_anomaly"))


# -- registered queries ------------------------------------------------------------------------

def category_daily_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next week's daily sales total per category, from the last four weeks of current sales.

    The daily totals (categories times days, small) are checkpointed once:
    the last day, the category list and the recent window all read them
    instead of recomputing silver from the raw sales.
    """
    silver = latest_sales(typed_sales(Tables(spark, tables).venda_raw))
    daily = daily_totals(silver).checkpoint()
    last = daily.agg(F.max("data_venda").alias("d")).first()["d"]
    return weekday_forecast(daily, last)


def sale_amount_anomaly_model(spark: SparkSession, tables: str) -> DataFrame:
    """New sales of each landing scored against per-category-and-employee amount profiles.

    The typed records and silver are checkpointed (to the shared checkpoint
    folder) once each: the profiles, the global fallback and the new-sale
    selection read them many times, and would otherwise parse every raw line
    again for each read.
    """
    typed = typed_sales(Tables(spark, tables).venda_raw).checkpoint()
    return score_new_sales(typed, latest_sales(typed).checkpoint())
