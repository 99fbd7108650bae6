"""Loading the star tables with every good row, and setting the others aside."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.operators.contract import Contract, duplicate_keys
from lakecurate.operators.joins import lookup_join
from lakecurate.plans.publish import CONTRACTS, _S, publish_star, snapshots
from lakecurate.session import scratch_dir


def with_broken_rules(df: DataFrame, contract: Contract) -> DataFrame:
    """Add ``_broken``: bit i is set if the row breaks rule i of ``contract.rule_order()``.

    All rules are judged in one pass.  Only keys that stand more than once need a
    second table.
    """
    duplicated = duplicate_keys(df, contract.key).select(contract.key, F.lit(True).alias("_duplicated"))
    broken = {(column, rule): predicate for column, rule, predicate in contract.rules()}
    broken[contract.key, "duplicate_key"] = F.col("_duplicated")
    bits = [F.when(broken[rule], F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(contract.rule_order())]
    return lookup_join(df, duplicated, contract.key).withColumn(
        "_broken", reduce(Column.bitwiseOR, bits)).drop("_duplicated").select(*df.columns, "_broken")


def load_good_rows(spark: SparkSession, snaps: dict[str, DataFrame], database: str, location: str,
                   quarantine: str) -> DataFrame:
    """Replace the published tables with the rows that keep their contracts; returns all rows with ``_broken``.

    The three snapshots are stored with their broken rules first.  The rows set
    aside go to ``<quarantine>/<table>`` with all their columns and the rules they
    break, before the tables are replaced, all or none.
    """
    def stage(name: str) -> DataFrame:
        path = scratch_dir(spark, f"judged-{name}")
        judged = with_broken_rules(snaps[name], CONTRACTS[name])
        judged.write.parquet(path)
        staged = spark.read.schema(judged.schema).parquet(path)
        rules = F.array(*[F.when(F.col("_broken").bitwiseAND(1 << bit) != 0, F.lit(f"{column}: {rule}"))
                          for bit, (column, rule) in enumerate(CONTRACTS[name].rule_order())])
        staged.where("_broken <> 0").select(*snaps[name].columns, F.array_compact(rules).alias("broken_rules")) \
            .hint("rebalance").write.parquet(f"{quarantine}/{name}")
        return staged

    with ThreadPoolExecutor(max_workers=len(snaps)) as pool:
        staged = dict(zip(snaps, pool.map(stage, snaps)))
    publish_star(spark, {name: rows.where("_broken = 0").drop("_broken") for name, rows in staged.items()}, database, location,
                 stored=True)
    return reduce(DataFrame.unionByName, [rows.select(
        F.lit(name).alias("table_name"), F.col(CONTRACTS[name].key).alias("id"), "_broken") for name, rows in staged.items()])


def star_schema_quarantined_load(spark: SparkSession, tables: str) -> DataFrame:
    """Reload the star tables with all good rows; returns what became of every snapshot row."""
    judged = load_good_rows(spark, snapshots(spark, tables), f"wh_{uuid.uuid4().hex[:12]}", scratch_dir(spark, "warehouse"),
                            scratch_dir(spark, "set-aside"))
    return judged.select("table_name", "id", F.when(F.col("_broken") == 0, "loaded").otherwise("quarantined").alias("status"),
                         F.bit_count("_broken").alias("broken_rules"))


def _judged_sql(table: str, key: str, *rules: str) -> str:
    broken = " + ".join(f"coalesce(({rule})::INTEGER, 0)" for rule in (
        f"{key} IS NULL", f"{key} IS NOT NULL AND count(*) OVER (PARTITION BY {key}) > 1", *rules))
    return f"SELECT '{table}' AS table_name, {key} AS id, ({broken})::INTEGER AS broken_rules FROM {_S[table]}"


_OUTSIDE_INT = "NOT BETWEEN -2147483648 AND 2147483647"

STAR_SCHEMA_QUARANTINED_LOAD_SQL = f"""
SELECT table_name, id, CASE WHEN broken_rules = 0 THEN 'loaded' ELSE 'quarantined' END AS status, broken_rules FROM (
{_judged_sql('categoria', 'id', 'length(nome_categoria) > 100')} UNION ALL
{_judged_sql('funcionario', 'id', 'length(nome) > 100')} UNION ALL
{_judged_sql('venda', 'id_venda', 'id_funcionario IS NULL', 'id_categoria IS NULL', f'id_venda {_OUTSIDE_INT}',
             f'id_funcionario {_OUTSIDE_INT}', f'id_categoria {_OUTSIDE_INT}')})
"""
