"""The current-version rule, its laws, and the histories derived from it."""

import datetime as dt
import random

from lakecurate.plans.sales import BRONZE_COLUMNS, latest_sales
from lakecurate.plans.sales_runs import (SILVER_LINEAGE, change_feed, latest_with_lineage, merge_landing,
                                         version_history)

SCHEMA = ("path string, run_date date, line_no bigint, pos int, id_venda bigint, id_funcionario bigint, "
          "id_categoria bigint, data_venda date, venda double")
B1, B2 = dt.date(2025, 5, 5), dt.date(2025, 5, 6)


def d(day):
    return None if day is None else dt.date(2025, 5, day)


def rec(batch, line, id_venda, day, amount):
    return (f"raw/{batch}/s000/venda.json", batch, line, 1, id_venda, 7, 1, d(day), float(amount))


def two_batches(spark):
    rows = [
        rec(B1, 1, 1, 1, 10), rec(B2, 1, 1, 1, 10),      # exact repeat
        rec(B1, 2, 2, 1, 20), rec(B2, 2, 2, 3, 21),      # later date wins
        rec(B1, 3, 3, 4, 30), rec(B2, 3, 3, 4, 31),      # tie: newer batch wins
        rec(B1, 4, 4, 4, 40), rec(B2, 4, 4, 2, 41),      # backdated correction loses
        rec(B1, 5, 5, 1, 50), rec(B2, 5, 5, None, 51),   # null dates sort last
        rec(B1, 6, 6, None, 60),                          # lone undated row stays
        rec(B1, 7, None, 1, 70), rec(B2, 7, None, 2, 71),  # null keys form one group
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_row_rules(spark):
    got = {r.id_venda: r.venda for r in latest_sales(two_batches(spark)).collect()}
    assert got == {1: 10.0, 2: 21.0, 3: 31.0, 4: 40.0, 5: 50.0, 6: 60.0, None: 71.0}


def random_records(spark, seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        run = dt.date(2025, 5, rnd.randint(1, 6))
        rows.append((f"raw/{run}/s00{rnd.randint(0, 1)}/venda.json", run, rnd.randint(1, 5), rnd.randint(1, 2),
                     rnd.choice([None] + list(range(1, 40))), rnd.randint(1, 3), rnd.choice([None, 1, 2]),
                     rnd.choice([None, d(1), d(2), d(3)]), rnd.choice([None, 1.0, 2.0, -3.0])))
    # (path, line_no, pos) identifies a record: keep one row per identity.
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[2], r[3]) not in seen:
            seen.add((r[0], r[2], r[3]))
            unique.append(r)
    return spark.createDataFrame(unique, SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_laws_partitioning_idempotence_and_merge(spark):
    for seed in range(3):
        recs = random_records(spark, seed)
        base = rows(latest_sales(recs))
        assert rows(latest_sales(recs.repartition(7, "line_no"))) == base
        assert rows(latest_sales(recs.coalesce(1))) == base
        lineage = latest_with_lineage(recs)
        assert rows(latest_with_lineage(lineage.select(*BRONZE_COLUMNS))) == rows(lineage)
        ids = {r.id_venda for r in recs.collect()}
        assert len(base) == len(ids)
        old = recs.where("run_date < date'2025-05-04'")
        new = recs.where("run_date >= date'2025-05-04'").select(*SILVER_LINEAGE)
        merged = merge_landing(latest_with_lineage(old), new)
        assert rows(merged) == rows(lineage)
        assert rows(merge_landing(merged, new)) == rows(merged)


def test_history_current_versions_equal_silver(spark):
    recs = random_records(spark, 11)
    current = version_history(recs).where("is_current").select(
        "id_venda", "id_funcionario", "id_categoria", "data_venda", "venda")
    assert rows(current) == rows(latest_sales(recs).where("id_venda is not null"))
    feed = change_feed(recs)
    firsts = recs.where("id_venda is not null").groupBy("id_venda").agg({"run_date": "min"}).count()
    assert feed.where("change = 'insert'").count() == firsts


def test_hot_keys_are_ranked_across_tasks_like_a_window(spark):
    from lakecurate.operators.dedup import rank_versions
    from lakecurate.plans.sales import silver_order
    recs = random_records(spark, 5, n=600)
    plain = rank_versions(recs, ["id_venda"], silver_order(), "r", hot_rows=None)
    split = rank_versions(recs, ["id_venda"], silver_order(), "r", hot_rows=5)   # most ids count as hot
    assert rows(split) == rows(plain)


def test_corrections_audit(spark):
    from lakecurate.plans.sales_runs import corrections
    b3 = dt.date(2025, 5, 7)
    rows = [
        rec(B1, 1, 1, 1, 10), rec(B2, 1, 1, 1, 10),                          # repeat only: no correction
        rec(B1, 2, 2, 1, 20), rec(B2, 2, 2, 3, 21),                          # later date wins, nothing lost
        rec(B1, 3, 3, 4, 30), rec(B2, 3, 3, 4, 31),                          # same day: the correction wins
        rec(B1, 4, 4, 4, 40), rec(B2, 4, 4, 2, 41),                          # backdated correction lost
        rec(B1, 5, 5, 1, 50), rec(B2, 5, 5, None, 51),                       # undated later landing: not backdated
        rec(B1, 6, 6, None, 60), rec(B2, 6, 6, None, 61),                    # never dated
        rec(B1, 7, 7, 4, 70), rec(B2, 7, 7, 2, 71), rec(b3, 7, 7, 4, 72),    # lost, then a same-day correction
        rec(B1, 8, None, 1, 80), rec(B2, 8, None, 2, 81),                    # no sale id: left out
    ]
    got = {r["id_venda"]: tuple(r) for r in corrections(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        2: (2, 2, B1, B2, d(1), 20.0, d(3), 21.0, False),
        3: (3, 2, B1, B2, d(4), 30.0, d(4), 31.0, False),
        4: (4, 2, B1, B2, d(4), 40.0, d(4), 40.0, True),
        5: (5, 2, B1, B2, d(1), 50.0, d(1), 50.0, False),
        6: (6, 2, B1, B2, None, 60.0, None, 61.0, False),
        7: (7, 3, B1, b3, d(4), 70.0, d(4), 72.0, False),
    }


def test_incremental_refresh_equals_rebuild(spark, tmp_path):
    from pyspark.sql import functions as F

    from lakecurate.lake import Lake
    from lakecurate.operators.sinks import append_batch
    from lakecurate.plans.sales_runs import merged_batches, refresh_sales_silver, upsert_sales
    recs = random_records(spark, seed=11)
    lake = Lake(str(tmp_path / "lake"))
    days = [dt.date(2025, 5, 2), dt.date(2025, 5, 4), dt.date(2025, 5, 7)]
    lo = dt.date(2025, 1, 1)
    for hi in days:
        append_batch(recs.where((F.col("run_date") > F.lit(lo)) & (F.col("run_date") <= F.lit(hi))),
                     lake.bronze("venda"))
        got = refresh_sales_silver(spark, lake)
        assert rows(got) == rows(latest_with_lineage(recs.where(F.col("run_date") <= F.lit(hi))))
        lo = hi
    assert merged_batches(spark, lake).count() == recs.select("run_date").distinct().count()
    again = refresh_sales_silver(spark, lake)                      # nothing new: unchanged
    assert rows(again) == rows(latest_with_lineage(recs))
    # An interrupted refresh: blocks rewritten, mark not written.  The next refresh merges again.
    extra = spark.createDataFrame([rec(dt.date(2025, 5, 8), 9, 3, 3, 99)], SCHEMA)
    append_batch(extra, lake.bronze("venda"))
    upsert_sales(spark, extra, lake.silver("venda_blocks"))
    done = refresh_sales_silver(spark, lake)
    assert rows(done) == rows(latest_with_lineage(recs.unionByName(extra)))
    # A batch dated before the last merged one lands late.
    late = spark.createDataFrame([rec(dt.date(2024, 12, 1), 777, 3, 3, 99)], SCHEMA)
    append_batch(late, lake.bronze("venda"))
    assert rows(refresh_sales_silver(spark, lake)) == rows(
        latest_with_lineage(recs.unionByName(extra).unionByName(late)))


def test_refresh_takes_corrected_batches(spark, tmp_path):
    from lakecurate.lake import Lake
    from lakecurate.operators.sinks import replace_batch
    from lakecurate.plans.sales_runs import refresh_sales_silver
    lake = Lake(str(tmp_path / "lake"))
    first, second = dt.date(2025, 5, 1), dt.date(2025, 5, 2)

    def land(batch, *records):
        replace_batch(spark.createDataFrame(list(records), SCHEMA), lake.bronze("venda"), batch, ["run_date"])
        return refresh_sales_silver(spark, lake)

    kept = rec(first, 1, 1, 3, 10)
    land("a", kept)
    land("b", rec(second, 1, 1, 3, 20), rec(second, 2, 5_000_000, 3, 30))
    corrected = [rec(second, 1, 1, 3, 21), rec(second, 2, 7_000_000, 3, 30)]  # as many rows; one id is another
    assert rows(land("b", *corrected)) == rows(latest_with_lineage(spark.createDataFrame([kept, *corrected], SCHEMA)))
    assert rows(land("b")) == rows(latest_with_lineage(spark.createDataFrame([kept], SCHEMA)))


def test_ranks_of_a_key_with_a_million_rows(spark):
    from pyspark.sql import functions as F

    from lakecurate.operators.dedup import rank_versions
    many = spark.range(1_000_000).select(F.lit(1).alias("key"), F.xxhash64("id").alias("at"), F.lit("x").alias("a"),
                                         F.col("id").alias("b"))
    ranks = rank_versions(many, ["key"], [F.col("at"), F.col("b")], "r", hot_rows=1000)
    assert tuple(ranks.agg(F.count("*"), F.count_distinct("r"), F.min("r"), F.max("r")).first()) == (
        1_000_000, 1_000_000, 1, 1_000_000)


def test_silver_rows_are_input_rows(spark):
    from lakecurate.plans.sales import SILVER_COLUMNS
    for seed in range(3):
        recs = random_records(spark, seed)
        inputs = set(rows(recs.select(*SILVER_LINEAGE)))
        chosen = rows(latest_with_lineage(recs))
        assert set(chosen) <= inputs
        assert set(rows(latest_sales(recs))) <= {r[:len(SILVER_COLUMNS)] for r in inputs}
