"""Publishing the star schema: contracts, positional loads, layout and all-or-none refresh.

The published schema has one fact and two dimensions:

    categoria   (id BIGINT NOT NULL, nome_categoria VARCHAR(100))   sorted by id
    funcionario (id BIGINT NOT NULL, nome VARCHAR(100))             sorted by id
    venda       (id_venda INT NOT NULL, id_funcionario INT NOT NULL, id_categoria INT NOT NULL,
                 data_venda DATE, venda DOUBLE)   bucketed by id_funcionario, sorted by id_categoria, id_funcionario

Keys are unique.  The staff snapshot's ``name`` is loaded into ``nome`` by
position.  A refresh stages and checks all three snapshots before it writes a
table; the published names are views repointed to the new versions, so a
blocked or failed refresh leaves the previous tables readable.  Versions that a
refresh supersedes stay registered for readers still at work on them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.functions.text import NAME_LIMIT, byte_length, char_length
from lakecurate.operators.contract import Contract, fits_by_position, violation_counts, violation_rows
from lakecurate.plans.category import bronze_rows, current_categories
from lakecurate.plans.sales import latest_sales, typed_sales
from lakecurate.plans.staff import current_names, scan
from lakecurate.session import Tables, scratch_dir

CATEGORIA = Contract("categoria", "id", max_chars={"nome_categoria": NAME_LIMIT},
                     columns=(("id", "bigint"), ("nome_categoria", "varchar(100)")))
FUNCIONARIO = Contract("funcionario", "id", max_chars={"nome": NAME_LIMIT},
                       columns=(("id", "bigint"), ("nome", "varchar(100)")))
VENDA = Contract("venda", "id_venda", not_null=("id_funcionario", "id_categoria"),
                 int_range=("id_venda", "id_funcionario", "id_categoria"),
                 columns=(("id_venda", "int"), ("id_funcionario", "int"), ("id_categoria", "int"),
                          ("data_venda", "date"), ("venda", "double")))
CONTRACTS = {c.table: c for c in (CATEGORIA, FUNCIONARIO, VENDA)}
NOT_NULL_DDL = {"categoria": {"id"}, "funcionario": {"id"}, "venda": {"id_venda", "id_funcionario", "id_categoria"}}

BUCKET_ROWS = 4_000_000  # aimed at; an employee's rows are never split over buckets
MAX_BUCKETS = 16_384


class PublishBlocked(RuntimeError):
    """A snapshot breaks its contract; nothing was replaced."""

    def __init__(self, report: DataFrame):
        super().__init__("star schema publish blocked by contract violations")
        self.report = report


def snapshots(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """The three snapshots as their published tables see them (staff ``name`` as ``nome`` by position)."""
    t = Tables(spark, tables)
    _, names = scan(t.funcionario_http)
    return {
        "categoria": current_categories(bronze_rows(t.categoria_drop)).select("id", "nome_categoria"),
        "funcionario": current_names(names).toDF("id", "nome"),
        "venda": latest_sales(typed_sales(t.venda_raw)),
    }


def contract_check(snaps: dict[str, DataFrame]) -> DataFrame:
    """13 rule counts over the three snapshots."""
    out = None
    for name, df in snaps.items():
        counts = violation_counts(df, CONTRACTS[name])
        out = counts if out is None else out.unionByName(counts)
    return out


def violations(snaps: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in snaps.items():
        rows = violation_rows(df, CONTRACTS[name])
        out = rows if out is None else out.unionByName(rows)
    return out


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Columns renamed and cast to the published table's, by position."""
    return df.select(*[F.col(src).cast(t.split("(")[0].replace("varchar", "string")).alias(dst)
                       for src, (dst, t) in zip(df.columns, contract.columns)])


def ddl(contract: Contract) -> str:
    cols = ", ".join(f"{n} {t.upper()}{' NOT NULL' if n in NOT_NULL_DDL[contract.table] else ''}"
                     for n, t in contract.columns)
    return f"({cols})"


def fact_buckets(rows: int) -> int:
    """Number of buckets for so many rows: a power of two, so that tables of different sizes still join by bucket."""
    return min(MAX_BUCKETS, 1 << max(2, (rows // BUCKET_ROWS).bit_length()))


def write_fact(df: DataFrame, table: str, path: str, buckets: int) -> None:
    """Write the fact bucketed by employee and sorted by (category, employee) inside each bucket.

    Write tasks take ranges of (bucket, category, employee, sale), with the bucket
    computed as the table's bucketing does (Murmur3 of the employee id, modulo
    the bucket count).  A bucket's files therefore follow one another in its
    order, a bucket with a hot employee is written by several tasks, and their
    number follows the data.
    """
    bucket = F.pmod(F.hash(F.col("id_funcionario")), F.lit(buckets))
    spread = df.repartitionByRange(bucket, "id_categoria", "id_funcionario", "id_venda")
    (spread.write.mode("overwrite").format("parquet").option("path", path)
           .bucketBy(buckets, "id_funcionario").sortBy("id_categoria", "id_funcionario").saveAsTable(table))


def write_dimension(df: DataFrame, table: str, path: str) -> None:
    """Write a dimension sorted by id.

    Range partitioning on id keeps the files in id order, and AQE sizes them:
    a dimension of a few thousand names is one file, a large one is split.
    """
    (df.repartitionByRange(F.col("id")).sortWithinPartitions("id").write.mode("overwrite").format("parquet")
       .option("path", path).saveAsTable(table))


def create_schema(spark: SparkSession, database: str, location: str) -> None:
    """Create the schema and the three published tables when they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, contract in CONTRACTS.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"CREATE TABLE {database}.{name}_v0 {ddl(contract)} USING parquet "
                      f"LOCATION '{location}/{name}_v0'")
            spark.sql(f"CREATE VIEW {database}.{name} AS SELECT * FROM {database}.{name}_v0")


def _view_text(spark: SparkSession, view: str) -> str | None:
    """The query behind a view, or None if there is no such view."""
    if not spark.catalog.tableExists(view):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {view}").where("col_name = 'View Text'").first()["data_type"]


def repoint_views(spark: SparkSession, targets: dict[str, str]) -> None:
    """Point each view at its new table; if one of them fails, all go back to what they showed before.

    A view selects plain columns, so readers keep the table's buckets.
    """
    before = {view: _view_text(spark, view) for view in targets}
    try:
        for view, table in targets.items():
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")
    except Exception:
        for view, text in before.items():
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS {text}" if text else f"DROP VIEW IF EXISTS {view}")
        raise


def publish_star(spark: SparkSession, snaps: dict[str, DataFrame], database: str, location: str,
                 fail_when_blocked: bool = True, stored: bool = False) -> DataFrame:
    """Replace all three published tables with the snapshots, or none of them.

    Stages the snapshots in the shared scratch folder, unless they are ``stored``
    in files already, and checks every contract on what is staged.  Only then are
    new versions of the tables written, with their types and layout, and the three
    views repointed.  Returns (table_name, rows, status).  When blocked, the previous
    tables stay published and, with ``fail_when_blocked``, the job raises after
    building the report.
    """
    create_schema(spark, database, location)
    version = uuid.uuid4().hex[:12]

    def stage(name: str) -> DataFrame:
        if stored:
            return snaps[name]
        path = scratch_dir(spark, f"staged-{name}")
        snaps[name].write.parquet(path)
        return spark.read.schema(snaps[name].schema).parquet(path)

    def write(name: str) -> None:
        df = conform(staged[name], CONTRACTS[name])
        table, path = f"{database}.{name}_v{version}", f"{location}/{name}_v{version}"
        if name == "venda":
            write_fact(df, table, path, fact_buckets(df.count()))
        else:
            write_dimension(df, table, path)

    # The three tables are independent: they are staged, and later written, as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(snaps)) as pool:
        staged = dict(zip(snaps, pool.map(stage, snaps)))
    counts = contract_check(staged)
    blocked = counts.where(F.col("violations") > 0).count() > 0
    shapes_ok = all(fits_by_position(staged[n], CONTRACTS[n]) for n in staged)
    status = "published" if (not blocked and shapes_ok) else "blocked"
    rows = None
    for name, df in staged.items():
        r = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows",
                                                     F.lit(status).alias("status"))
        rows = r if rows is None else rows.unionByName(r)
    report = spark.createDataFrame(rows.collect(), "table_name string, rows bigint, status string")
    if status == "blocked":
        if fail_when_blocked:
            raise PublishBlocked(report)
        return report
    with ThreadPoolExecutor(max_workers=len(snaps)) as pool:
        list(pool.map(write, snaps))
    repoint_views(spark, {f"{database}.{name}": f"{database}.{name}_v{version}" for name in snaps})
    return report


def load_by_position(spark: SparkSession, df: DataFrame, contract: Contract, database: str, location: str) -> DataFrame:
    """Load a snapshot into a published table by column position, all rows or none.

    Checks the column count and types, then every rule of the contract; any
    failure loads nothing and gives no rows.  Otherwise the rows are loaded into a
    new version of the table, to which the published view turns once it is whole.
    """
    create_schema(spark, database, location)
    table = f"{database}.{contract.table}"
    target = spark.table(table)
    if not fits_by_position(df, contract):
        return target.limit(0)
    # Rules see the values as they came: a cast would fail on an id beyond the column's range.
    named = df.toDF(*[name for name, _ in contract.columns])
    if violation_counts(named, contract).where(F.col("violations") > 0).count() > 0:
        return target.limit(0)
    version = f"{contract.table}_v{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {database}.{version} {ddl(contract)} USING parquet LOCATION '{location}/{version}'")
    conform(df, contract).write.insertInto(f"{database}.{version}")
    repoint_views(spark, {table: f"{database}.{version}"})
    return spark.table(table)


# -- registered queries ------------------------------------------------------------------------

def warehouse_contract_check(spark: SparkSession, tables: str) -> DataFrame:
    """Rule violations of the three snapshots against the published constraints."""
    return contract_check(snapshots(spark, tables))


def publish_violation_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The snapshot rows that block publishing, one per broken rule."""
    return violations(snapshots(spark, tables))


def name_length_report(spark: SparkSession, tables: str) -> DataFrame:
    """Staff and category names over the 100 limit, in characters or UTF-8 bytes."""
    snaps = snapshots(spark, tables)
    names = snaps["funcionario"].select(F.lit("funcionario").alias("table_name"), "id", F.col("nome").alias("n"))
    names = names.unionByName(snaps["categoria"].select(F.lit("categoria").alias("table_name"), "id",
                                                         F.col("nome_categoria").alias("n")))
    sized = names.select("table_name", "id", char_length(F.col("n")).cast("int").alias("chars"),
                         byte_length(F.col("n")).cast("int").alias("bytes"))
    return (sized.withColumn("over_chars", F.col("chars") > NAME_LIMIT)
                 .withColumn("over_bytes", F.col("bytes") > NAME_LIMIT)
                 .where(F.col("over_chars") | F.col("over_bytes")))


def employee_load_by_position(spark: SparkSession, tables: str) -> DataFrame:
    """Load the staff snapshot (id, name) into the staff table (id, nome) by position."""
    t = Tables(spark, tables)
    _, names = scan(t.funcionario_http)
    location = scratch_dir(spark, "warehouse")
    database = f"wh_{uuid.uuid4().hex[:12]}"
    return load_by_position(spark, current_names(names), FUNCIONARIO, database, location)


def sales_fact_clustered_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write silver sales as the bucketed, sorted fact table and read it back."""
    silver = latest_sales(typed_sales(Tables(spark, tables).venda_raw))
    location = scratch_dir(spark, "warehouse")
    database = f"wh_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    staged = f"{location}/staged-venda"  # counted and sampled for its ranges without another parse
    silver.write.parquet(staged)
    silver = spark.read.schema(silver.schema).parquet(staged)
    write_fact(silver, f"{database}.venda", f"{location}/venda", fact_buckets(silver.count()))
    return spark.table(f"{database}.venda")


def star_schema_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the three snapshots all or none; returns the report (blocked runs report, then fail)."""
    location = scratch_dir(spark, "warehouse")
    database = f"wh_{uuid.uuid4().hex[:12]}"
    try:
        return publish_star(spark, snapshots(spark, tables), database, location)
    except PublishBlocked as blocked:
        return blocked.report


# -- the same rules as DuckDB statements, for the test-suite --------------------------------

def _snapshots_sql() -> dict[str, str]:
    from lakecurate.plans.category import CATEGORY_SILVER_SNAPSHOT_SQL
    from lakecurate.plans.sales import SALES_SILVER_LATEST_SQL
    from lakecurate.plans.staff import EMPLOYEE_SILVER_SNAPSHOT_SQL
    return {"categoria": f"(SELECT id, nome_categoria FROM ({CATEGORY_SILVER_SNAPSHOT_SQL}))",
            "funcionario": f"(SELECT id, name AS nome FROM ({EMPLOYEE_SILVER_SNAPSHOT_SQL}))",
            "venda": f"({SALES_SILVER_LATEST_SQL})"}


_S = _snapshots_sql()


def _count(table: str, column: str, rule: str, where: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
            f"count(*) FILTER (WHERE {where})::BIGINT AS violations FROM {_S[table]}")


def _dups(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'duplicate_key' AS rule, "
            f"coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT count(*) AS n FROM {_S[table]} "
            f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")


_RANGE = "NOT BETWEEN -2147483648 AND 2147483647"

WAREHOUSE_CONTRACT_CHECK_SQL = "\nUNION ALL\n".join([
    _count("categoria", "id", "null_key", "id IS NULL"), _dups("categoria", "id"),
    _count("categoria", "nome_categoria", "too_long", "length(nome_categoria) > 100"),
    _count("funcionario", "id", "null_key", "id IS NULL"), _dups("funcionario", "id"),
    _count("funcionario", "nome", "too_long", "length(nome) > 100"),
    _count("venda", "id_venda", "null_key", "id_venda IS NULL"), _dups("venda", "id_venda"),
    _count("venda", "id_funcionario", "not_null", "id_funcionario IS NULL"),
    _count("venda", "id_categoria", "not_null", "id_categoria IS NULL"),
    _count("venda", "id_venda", "int_range", f"id_venda {_RANGE}"),
    _count("venda", "id_funcionario", "int_range", f"id_funcionario {_RANGE}"),
    _count("venda", "id_categoria", "int_range", f"id_categoria {_RANGE}"),
])


def _rows(table: str, key: str, column: str, rule: str, where: str, value: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, {key} AS key_value, "
            f"{value} AS value FROM {_S[table]} WHERE {where}")


def _dup_rows(table: str, key: str) -> str:
    return (f"SELECT '{table}', '{key}', 'duplicate_key', {key}, CAST(count(*) AS VARCHAR) FROM {_S[table]} "
            f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")


PUBLISH_VIOLATION_ROWS_SQL = "\nUNION ALL\n".join([
    _rows("categoria", "id", "id", "null_key", "id IS NULL", "NULL::VARCHAR"), _dup_rows("categoria", "id"),
    _rows("categoria", "id", "nome_categoria", "too_long", "length(nome_categoria) > 100", "nome_categoria"),
    _rows("funcionario", "id", "id", "null_key", "id IS NULL", "NULL::VARCHAR"), _dup_rows("funcionario", "id"),
    _rows("funcionario", "id", "nome", "too_long", "length(nome) > 100", "nome"),
    _rows("venda", "id_venda", "id_venda", "null_key", "id_venda IS NULL", "NULL::VARCHAR"),
    _dup_rows("venda", "id_venda"),
    _rows("venda", "id_venda", "id_funcionario", "not_null", "id_funcionario IS NULL", "NULL::VARCHAR"),
    _rows("venda", "id_venda", "id_categoria", "not_null", "id_categoria IS NULL", "NULL::VARCHAR"),
    _rows("venda", "id_venda", "id_venda", "int_range", f"id_venda {_RANGE}", "CAST(id_venda AS VARCHAR)"),
    _rows("venda", "id_venda", "id_funcionario", "int_range", f"id_funcionario {_RANGE}",
          "CAST(id_funcionario AS VARCHAR)"),
    _rows("venda", "id_venda", "id_categoria", "int_range", f"id_categoria {_RANGE}", "CAST(id_categoria AS VARCHAR)"),
])

NAME_LENGTH_REPORT_SQL = f"""
SELECT table_name, id, chars, bytes, chars > 100 AS over_chars, bytes > 100 AS over_bytes FROM (
  SELECT 'funcionario' AS table_name, id, length(nome)::INTEGER AS chars, strlen(nome)::INTEGER AS bytes
  FROM {_S['funcionario']}
  UNION ALL
  SELECT 'categoria', id, length(nome_categoria)::INTEGER, strlen(nome_categoria)::INTEGER FROM {_S['categoria']})
WHERE chars > 100 OR bytes > 100
"""

STAR_SCHEMA_PUBLISH_SQL = f"""
WITH c AS ({WAREHOUSE_CONTRACT_CHECK_SQL}),
s AS (SELECT CASE WHEN max(violations) > 0 THEN 'blocked' ELSE 'published' END AS status FROM c)
SELECT t.table_name, t.rows, s.status FROM (
  SELECT 'categoria' AS table_name, count(*)::BIGINT AS rows FROM {_S['categoria']}
  UNION ALL SELECT 'funcionario', count(*)::BIGINT FROM {_S['funcionario']}
  UNION ALL SELECT 'venda', count(*)::BIGINT FROM {_S['venda']}) t, s
"""

EMPLOYEE_LOAD_BY_POSITION_SQL = f"""
WITH c AS ({WAREHOUSE_CONTRACT_CHECK_SQL})
SELECT id, nome FROM {_S['funcionario']}
WHERE (SELECT sum(violations) FROM c WHERE table_name = 'funcionario') = 0
"""

SALES_FACT_CLUSTERED_WRITE_SQL = _S["venda"]
