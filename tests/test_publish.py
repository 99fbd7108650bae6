"""Contracts and the all-or-none publish, on snapshots built here."""

import uuid

import pytest

from lakecurate.plans.publish import (FUNCIONARIO, PublishBlocked, contract_check, fact_buckets, load_by_position,
                                      publish_star, repoint_views)


def snapshots(spark, staff_name="Ana", category_id=1):
    return {
        "categoria": spark.createDataFrame([(category_id, "Livros"), (2, "x" * 100)], "id bigint, nome_categoria string"),
        "funcionario": spark.createDataFrame([(1, staff_name), (2, " Bia\n")], "id bigint, nome string"),
        "venda": spark.createDataFrame([(10, 1, 1, None, 5.0), (11, 2, 2, None, None)],
                                       "id_venda bigint, id_funcionario bigint, id_categoria bigint, "
                                       "data_venda date, venda double"),
    }


def counts(df):
    return {(r.table_name, r.column_name, r.rule): r.violations for r in df.collect()}


def test_thirteen_rules_and_limits(spark):
    clean = counts(contract_check(snapshots(spark)))
    assert len(clean) == 13 and set(clean.values()) == {0}
    bad = counts(contract_check(snapshots(spark, staff_name="y" * 101, category_id=None)))
    assert bad[("funcionario", "nome", "too_long")] == 1
    assert bad[("categoria", "id", "null_key")] == 1


def test_blocked_publish_keeps_previous_tables(spark, tmp_path):
    db = f"t_{uuid.uuid4().hex[:8]}"
    where = str(tmp_path / "wh")
    report = publish_star(spark, snapshots(spark), db, where)
    assert {r.status for r in report.collect()} == {"published"}
    assert spark.table(f"{db}.funcionario").count() == 2
    with pytest.raises(PublishBlocked) as blocked:
        publish_star(spark, snapshots(spark, staff_name="z" * 101), db, where)
    assert {r.status for r in blocked.value.report.collect()} == {"blocked"}
    names = sorted(r.nome for r in spark.table(f"{db}.funcionario").collect())
    assert names == [" Bia\n", "Ana"]
    assert spark.table(f"{db}.venda").schema["id_venda"].dataType.simpleString() == "int"


def test_load_by_position(spark, tmp_path):
    db = f"t_{uuid.uuid4().hex[:8]}"
    staff = spark.createDataFrame([(1, "Ana"), (2, "é" * 100)], "id bigint, name string")
    loaded = load_by_position(spark, staff, FUNCIONARIO, db, str(tmp_path / "wh"))
    assert sorted(map(tuple, loaded.collect())) == [(1, "Ana"), (2, "é" * 100)]
    too_long = spark.createDataFrame([(1, "a" * 101)], "id bigint, name string")
    assert load_by_position(spark, too_long, FUNCIONARIO, db, str(tmp_path / "wh")).count() == 0
    three = spark.createDataFrame([(1, "a", "b")], "id bigint, name string, extra string")
    assert load_by_position(spark, three, FUNCIONARIO, db, str(tmp_path / "wh")).count() == 0


def test_published_fact_keeps_its_buckets(spark, tmp_path):
    db = f"t_{uuid.uuid4().hex[:8]}"
    publish_star(spark, snapshots(spark), db, str(tmp_path / "wh"))
    totals = spark.table(f"{db}.venda").groupBy("id_funcionario").count()
    assert "Exchange" not in totals._jdf.queryExecution().executedPlan().toString()


def test_a_failed_swap_puts_every_view_back(spark, tmp_path):
    db = f"t_{uuid.uuid4().hex[:8]}"
    publish_star(spark, snapshots(spark), db, str(tmp_path / "wh"))
    with pytest.raises(Exception, match="absent"):
        repoint_views(spark, {f"{db}.categoria": f"{db}.funcionario", f"{db}.venda": f"{db}.absent"})
    assert spark.table(f"{db}.categoria").columns == ["id", "nome_categoria"]
    assert spark.table(f"{db}.venda").count() == 2


def test_bucket_count_follows_the_rows():
    assert [fact_buckets(rows) for rows in (0, 10**8, 10**12)] == [4, 32, 16_384]
