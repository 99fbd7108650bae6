"""Estimates and models against brute force on rows built here."""

import datetime as dt
import math
import random

import pandas as pd

from lakecurate.operators.sample import stratified_sample
from lakecurate.plans.estimates import amount_quantiles, top_employees
from lakecurate.plans.models import daily_totals, score_new_sales, weekday_forecast

SILVER = "id_venda bigint, id_funcionario bigint, id_categoria bigint, data_venda date, venda double"


def skewed_silver(spark, n=5000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        emp = 7 if rnd.random() < 0.35 else rnd.randint(1, 60)       # one employee holds about a third
        cat = rnd.choice([None, 1, 1, 1, 2, 3])
        day = dt.date(2025, 6, 1) + dt.timedelta(days=rnd.randint(0, 29))
        rows.append((i, emp, cat, day, round(rnd.lognormvariate(4, 0.5), 2)))
    return spark.createDataFrame(rows, SILVER)


def test_stratified_sample_sizes_and_reproducibility(spark):
    silver = skewed_silver(spark)
    sizes = {r[0]: r[1] for r in silver.groupBy("id_categoria").count().collect()}
    a = stratified_sample(silver, "id_categoria", ["id_venda"], 0.03, seed=5)
    b = stratified_sample(silver.repartition(13), "id_categoria", ["id_venda"], 0.03, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    got = {r[0]: r[1] for r in a.groupBy("id_categoria").count().collect()}
    assert got == {k: max(1, round(0.03 * n)) for k, n in sizes.items()}
    assert a.select("id_venda").distinct().count() == a.count()
    tiny = stratified_sample(silver.limit(3), "id_categoria", ["id_venda"], 0.01, seed=5)
    assert tiny.count() == silver.limit(3).select("id_categoria").distinct().count()


def test_heavy_hitters_and_quantiles(spark):
    silver = skewed_silver(spark)
    pdf = silver.toPandas()
    exact = pdf.groupby("id_funcionario").size()
    top = {r.id_funcionario: r.sales_est for r in top_employees(silver).collect()}
    assert len(top) <= 10
    for emp, n in exact.items():
        if n >= 0.05 * len(pdf):
            assert abs(top[emp] - n) <= 0.02 * n
    for r in amount_quantiles(silver).collect():
        group = pdf[pdf.id_categoria.isna()] if r.id_categoria is None else pdf[pdf.id_categoria == r.id_categoria]
        values = sorted(group.venda)
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = max(1, math.ceil(q * len(values)))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(x - rank) for x in ranks) <= math.floor(0.01 * len(values))


def test_forecast_matches_brute_force(spark):
    silver = skewed_silver(spark)
    last = dt.date(2025, 6, 30)
    got = {(r.id_categoria, r.forecast_date): r.forecast_total
           for r in weekday_forecast(daily_totals(silver), last).collect()}
    pdf = silver.toPandas()
    pdf["id_categoria"] = pdf["id_categoria"].astype("object").where(pdf["id_categoria"].notna(), None)
    for cat in pdf["id_categoria"].drop_duplicates():
        rows = pdf[pdf.id_categoria.isna()] if cat is None else pdf[pdf.id_categoria == cat]
        days = pd.date_range(last - dt.timedelta(days=27), last).date
        totals = rows.groupby("data_venda").venda.sum().reindex(days, fill_value=0.0)
        for k in range(1, 8):
            day = last + dt.timedelta(days=k)
            same = [totals[d] for d in days if d.weekday() == day.weekday()]
            assert abs(got[(cat, day)] - round(sum(same) / len(same), 2)) < 0.011


def test_anomalies_flag_planted_outliers(spark):
    silver = skewed_silver(spark)
    typed = silver.selectExpr("concat('raw/', data_venda, '/s000/venda.json') as path", "data_venda as run_date",
                              "id_venda as line_no", "1 as pos", "*")
    # Planted outliers, made up for the test: amounts 200 times the usual size.
    planted = spark.createDataFrame([(90000 + i, 7, 1, dt.date(2025, 6, 15), 11000.0 + i) for i in range(5)], SILVER)
    planted_typed = planted.selectExpr("'raw/2025-06-15/s001/venda.json' as path", "data_venda as run_date",
                                       "id_venda as line_no", "1 as pos", "*")
    scored = score_new_sales(typed.unionByName(planted_typed), silver.unionByName(planted))
    flagged = {r.id_venda for r in scored.where("is_anomaly").collect()}
    assert set(range(90000, 90005)) <= flagged
    assert len(flagged) <= 0.01 * silver.count() + 5


def test_salted_lookup_equals_plain_join(spark):
    from lakecurate.operators.joins import lookup_join
    silver = skewed_silver(spark, n=3000)
    staff = spark.createDataFrame([(i, f"P{i}") for i in range(1, 50)], "id_funcionario bigint, nome string")
    plain = sorted(map(tuple, silver.join(staff, "id_funcionario", "left").collect()), key=repr)
    salted = lookup_join(silver, staff, "id_funcionario", broadcast_rows=0, hot_rows=100, salts=4)
    assert sorted(map(tuple, salted.collect()), key=repr) == plain
    broadcast = lookup_join(silver, staff, "id_funcionario")
    assert sorted(map(tuple, broadcast.collect()), key=repr) == plain


def test_salted_lookup_on_two_keys_equals_plain_join(spark):
    from lakecurate.operators.joins import lookup_join
    # Key (1, 1) is hot; (2, None) and (None, 1) never match; (3, 3) has no dimension row.
    fact = spark.createDataFrame(
        [(1, 1, float(i)) for i in range(40)] + [(2, None, 1.0), (None, 1, 2.0), (3, 3, 3.0), (2, 2, 4.0)],
        "a bigint, b bigint, x double")
    dim = spark.createDataFrame([(1, 1, "p"), (2, 2, "q"), (4, 4, "r")], "a bigint, b bigint, name string")
    for how in ("left", "inner"):
        plain = sorted(map(tuple, fact.join(dim, ["a", "b"], how).collect()), key=str)
        salted = lookup_join(fact, dim, ["a", "b"], how, broadcast_rows=0, hot_rows=10, salts=4)
        broadcast = lookup_join(fact, dim, ["a", "b"], how)
        assert sorted(map(tuple, salted.collect()), key=str) == plain
        assert sorted(map(tuple, broadcast.collect()), key=str) == plain


def test_stratified_sample_is_the_lowest_hashes_for_any_bin_count(spark):
    from lakecurate.operators.sample import uniform
    silver = skewed_silver(spark)
    pdf = silver.withColumn("_u", uniform(5, ["id_venda"])).toPandas()
    want = set()
    for _, group in pdf.groupby("id_categoria", dropna=False):
        k = max(1, round(0.03 * len(group)))
        want |= set(group.sort_values(["_u", "id_venda"]).head(k)["id_venda"])
    for bins in (1, 4, 4096, 1 << 20):
        got = stratified_sample(silver, "id_categoria", ["id_venda"], 0.03, seed=5, bins=bins)
        assert {r.id_venda for r in got.collect()} == want
