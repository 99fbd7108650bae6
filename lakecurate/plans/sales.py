"""Sales feed: raw JSON lines -> typed bronze history -> current row per sale.

The raw layer holds the text lines of each landed extract (``venda_raw``:
path, run_date, line_no, line).  A line is a JSON object or an array of
objects.  Bronze keeps every typed record with its lineage (path, run_date,
line_no, pos); silver keeps the current version of each sale.

The silver rule: the surviving record of a sale has the greatest data_venda
(null dates lowest), then the latest run_date, then the greater path, line_no
and pos.  A correction therefore wins only when dated the same day or later.
The order is total, so the result does not depend on input order or
partitioning, and it is associative: latest(old + new) = latest(latest(old) + new),
which is what the incremental merge and the streaming job rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.functions import jsonvalues as J
from lakecurate.functions.dates import parse_sale_date
from lakecurate.operators.dedup import rank_versions, top_per_key
from lakecurate.operators.records import explode_records, parse_lines
from lakecurate.session import Tables

LINEAGE = ["path", "run_date", "line_no", "pos"]
VALUES = ["id_funcionario", "id_categoria", "data_venda", "venda"]
SILVER_COLUMNS = ["id_venda", *VALUES]
BRONZE_COLUMNS = [*LINEAGE, "id_venda", *VALUES]


def silver_order() -> list[Column]:
    """The order that picks a sale's current version (first row wins)."""
    return [F.col("data_venda").desc_nulls_last(), F.col("run_date").desc(), F.col("path").desc(),
            F.col("line_no").desc(), F.col("pos").desc()]


FIELDS = ["id_venda", "id_funcionario", "id_categoria", "data_venda", "venda"]


def _v(name: str) -> Column:
    return F.col(f"_v_{name}")


def _t(name: str) -> Column:
    return F.col(f"_t_{name}")


def _fields() -> list[Column]:
    """The record fields, from the looked-up variants and types of :func:`J.with_fields`."""
    ids = [J.json_bigint(_v(n), _t(n)).alias(n) for n in ("id_venda", "id_funcionario", "id_categoria")]
    return [*ids, J.json_string(_v("data_venda"), _t("data_venda")).alias("data_venda"),
            J.json_double(_v("venda"), _t("venda")).alias("venda")]


def json_records(raw: DataFrame) -> DataFrame:
    """One loosely typed record per JSON record of the raw lines.

    Ids take JSON integers or digit strings within 64 bits; venda takes JSON
    numbers or decimal-number strings; data_venda keeps a JSON string as text.
    Other fields are ignored, missing ones are null.
    """
    recs = J.with_fields(explode_records(raw.select("path", "run_date", "line_no", "line")), "_rec", FIELDS)
    return recs.select("path", "run_date", "line_no", "pos", *_fields())


def type_records(records: DataFrame) -> DataFrame:
    """Bronze typing: the sale-date text becomes the date it denotes (or null)."""
    return records.withColumn("data_venda", parse_sale_date(F.col("data_venda"))).select(*BRONZE_COLUMNS)


def typed_sales(raw: DataFrame) -> DataFrame:
    """Raw lines straight to typed bronze records."""
    return type_records(json_records(raw))


def latest_sales(typed: DataFrame) -> DataFrame:
    """Silver: the current version of every sale (null ids form one group)."""
    return top_per_key(typed, ["id_venda"], silver_order()).select(*SILVER_COLUMNS)


def ranked_versions(typed: DataFrame) -> DataFrame:
    """Every record numbered within its sale in the silver order (1 = survivor)."""
    ranked = rank_versions(typed, ["id_venda"], silver_order(), "version_rank")
    return ranked.select("path", "line_no", "pos", "id_venda", "run_date", "data_venda",
                         F.col("version_rank").cast("int"))


def checked_records(raw: DataFrame) -> DataFrame:
    """One parse of the raw lines: every record typed as bronze types it, with its problems.

    Columns: the bronze columns, ``bad_line`` and ``reasons``.  A line that is
    not JSON, or whose top level is not an object or array, gives one row with
    ``bad_line`` set, null pos and fields, and reason bad_json.  Every record
    carries its problems: null_key (no id_venda), bad_date (a date text that
    does not parse), bad_amount (a venda that is neither a number nor a
    decimal-number string).  Bronze and quarantine are both projections of
    this, so a job writing both parses each line once.
    """
    parsed = parse_lines(raw.select("path", "run_date", "line_no", "line"))
    bad = F.col("_elements").isNull()
    elements = (
        F.when(bad, F.array(F.lit(None).cast("variant")))
        .otherwise(F.col("_elements"))
    )
    exploded = parsed.select("path", "run_date", "line_no", bad.alias("bad_line"),
                             F.posexplode(elements).alias("_pos0", "_rec"))
    fielded = J.with_fields(exploded, "_rec", FIELDS)
    # Each value is worked out once, in a projection of its own, and the reasons only look at the results.
    texts = fielded.select(
        "path", "run_date", "line_no", "_pos0", "bad_line", *_fields(),
        (_v("venda").isNotNull() & (_t("venda") != "VOID")).alias("_has_amount"))
    typed = texts.withColumn("_has_date", F.col("data_venda").isNotNull()).withColumn(
        "data_venda", parse_sale_date(F.col("data_venda")))
    ok = ~F.col("bad_line")
    reasons = F.array_compact(F.array(
        F.when(F.col("bad_line"), F.lit("bad_json")),
        F.when(ok & F.col("id_venda").isNull(), F.lit("null_key")),
        F.when(ok & F.col("_has_date") & F.col("data_venda").isNull(), F.lit("bad_date")),
        F.when(ok & F.col("_has_amount") & F.col("venda").isNull(), F.lit("bad_amount")),
    ))
    return typed.select(
        "path", "run_date", "line_no", F.when(ok, (F.col("_pos0") + 1).cast("int")).alias("pos"),
        *FIELDS, "bad_line", reasons.alias("reasons"))


def bronze_of(checked: DataFrame) -> DataFrame:
    """The bronze records of :func:`checked_records` (bad lines are not records)."""
    return checked.where(~F.col("bad_line")).select(*BRONZE_COLUMNS)


def problems_of(checked: DataFrame) -> DataFrame:
    """The quarantine rows of :func:`checked_records`: one per (line or record, reason)."""
    return checked.select("path", "run_date", "line_no", "pos", F.explode("reasons").alias("reason"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Problems of raw sales, one row per (line or record, reason), in one pass.

    bad_json: the line is not JSON or its top level is not an object or array
    (pos null).  Per record: null_key, bad_date, bad_amount (see
    :func:`checked_records`).
    """
    return problems_of(checked_records(raw))


def distinct_sale_dates(records: DataFrame) -> DataFrame:
    """Every distinct sale-date text with the date it denotes."""
    texts = records.where(F.col("data_venda").isNotNull()).select(
        F.col("data_venda").alias("data_venda_text")).distinct()
    return texts.select("data_venda_text", parse_sale_date(F.col("data_venda_text")).alias("data_venda"))


# -- registered queries: (spark, tables folder) -> DataFrame -------------------------------

def raw_json_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parse raw sales lines into one flat, loosely typed record per sale."""
    return json_records(Tables(spark, tables).venda_raw)


def sale_date_parsing(spark: SparkSession, tables: str) -> DataFrame:
    """Map each distinct sale-date text of raw sales to its calendar date, or null."""
    return distinct_sale_dates(json_records(Tables(spark, tables).venda_raw))


def sales_version_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Number every bronze record within its sale, newest version first."""
    return ranked_versions(typed_sales(Tables(spark, tables).venda_raw))


def sales_bronze_quarantine_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw sales lines and records that fail validation, with the reason."""
    return quarantine(Tables(spark, tables).venda_raw)


# -- the same rules as DuckDB statements, for the test-suite --------------------------------
# The same rules restated in DuckDB SQL over the input tables; the test-suite
# compares each query with its statement.

RAW_JSON_ELEMENTS_SQL = r"""
WITH docs AS (
  SELECT path, run_date, line_no, line, json_type(line::JSON) AS kind
  FROM venda_raw WHERE json_valid(line)
), elems AS (
  SELECT path, run_date, line_no, 1 AS pos, line::JSON AS e FROM docs WHERE kind = 'OBJECT'
  UNION ALL
  SELECT path, run_date, line_no, CAST(generate_subscripts(arr, 1) AS INTEGER) AS pos, unnest(arr) AS e
  FROM (SELECT *, json_extract(line, '$[*]') AS arr FROM docs WHERE kind = 'ARRAY')
)
SELECT * FROM elems
"""

RAW_JSON_RECORDS_SQL = r"""
SELECT path, run_date, line_no, pos,
  CASE WHEN json_type(e, '$.id_venda') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e ->> '$.id_venda' AS BIGINT)
       WHEN json_type(e, '$.id_venda') = 'VARCHAR' AND regexp_full_match(e ->> '$.id_venda', '[0-9]+')
       THEN TRY_CAST(e ->> '$.id_venda' AS BIGINT) END AS id_venda,
  CASE WHEN json_type(e, '$.id_funcionario') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e ->> '$.id_funcionario' AS BIGINT)
       WHEN json_type(e, '$.id_funcionario') = 'VARCHAR' AND regexp_full_match(e ->> '$.id_funcionario', '[0-9]+')
       THEN TRY_CAST(e ->> '$.id_funcionario' AS BIGINT) END AS id_funcionario,
  CASE WHEN json_type(e, '$.id_categoria') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e ->> '$.id_categoria' AS BIGINT)
       WHEN json_type(e, '$.id_categoria') = 'VARCHAR' AND regexp_full_match(e ->> '$.id_categoria', '[0-9]+')
       THEN TRY_CAST(e ->> '$.id_categoria' AS BIGINT) END AS id_categoria,
  CASE WHEN json_type(e, '$.data_venda') = 'VARCHAR' THEN e ->> '$.data_venda' END AS data_venda,
  CASE WHEN json_type(e, '$.venda') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(e ->> '$.venda' AS DOUBLE)
       WHEN json_type(e, '$.venda') = 'VARCHAR'
            AND regexp_full_match(trim(e ->> '$.venda'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN TRY_CAST(trim(e ->> '$.venda') AS DOUBLE) END AS venda
FROM (""" + RAW_JSON_ELEMENTS_SQL + ")\n"

SALE_DATE_SQL = r"""CASE
  WHEN regexp_full_match(trim({t}), '(?s)([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})([ T].*)?')
  THEN TRY_CAST(regexp_extract(trim({t}), '^([0-9]{{4}})-', 1) || '-'
        || lpad(regexp_extract(trim({t}), '^[0-9]{{4}}-([0-9]{{1,2}})', 1), 2, '0') || '-'
        || lpad(regexp_extract(trim({t}), '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), 2, '0') AS DATE)
  WHEN regexp_full_match(trim({t}), '([0-9]{{4}})-([0-9]{{1,2}})')
  THEN TRY_CAST(regexp_extract(trim({t}), '^([0-9]{{4}})-', 1) || '-'
        || lpad(regexp_extract(trim({t}), '-([0-9]{{1,2}})$', 1), 2, '0') || '-01' AS DATE)
  WHEN regexp_full_match(trim({t}), '[0-9]{{4}}') THEN TRY_CAST(trim({t}) || '-01-01' AS DATE)
END"""

SALE_DATE_PARSING_SQL = f"""
SELECT data_venda_text, {SALE_DATE_SQL.format(t='data_venda_text')} AS data_venda
FROM (SELECT DISTINCT data_venda AS data_venda_text FROM ({RAW_JSON_RECORDS_SQL}) WHERE data_venda IS NOT NULL)
"""

SALES_BRONZE_SQL = f"""
SELECT path, run_date, line_no, pos, id_venda, id_funcionario, id_categoria,
       {SALE_DATE_SQL.format(t='data_venda')} AS data_venda, venda
FROM ({RAW_JSON_RECORDS_SQL})
"""

SALES_SILVER_LATEST_SQL = f"""
SELECT id_venda, id_funcionario, id_categoria, data_venda, venda FROM (
  SELECT *, row_number() OVER (PARTITION BY id_venda ORDER BY data_venda DESC NULLS LAST,
         run_date DESC, path DESC, line_no DESC, pos DESC) AS rn
  FROM ({SALES_BRONZE_SQL})
) WHERE rn = 1
"""

SALES_VERSION_RANKS_SQL = f"""
SELECT path, line_no, pos, id_venda, run_date, data_venda,
       CAST(row_number() OVER (PARTITION BY id_venda ORDER BY data_venda DESC NULLS LAST,
            run_date DESC, path DESC, line_no DESC, pos DESC) AS INTEGER) AS version_rank
FROM ({SALES_BRONZE_SQL})
"""

SALES_BRONZE_QUARANTINE_SQL = f"""
WITH e AS ({RAW_JSON_ELEMENTS_SQL}), r AS ({RAW_JSON_RECORDS_SQL})
SELECT path, run_date, line_no, NULL::INTEGER AS pos, 'bad_json' AS reason FROM venda_raw
WHERE NOT json_valid(line) OR json_type(try_cast(line AS JSON)) NOT IN ('OBJECT', 'ARRAY')
UNION ALL SELECT path, run_date, line_no, pos, 'null_key' FROM r WHERE id_venda IS NULL
UNION ALL SELECT path, run_date, line_no, pos, 'bad_date' FROM r
  WHERE data_venda IS NOT NULL AND ({SALE_DATE_SQL.format(t='data_venda')}) IS NULL
UNION ALL SELECT path, run_date, line_no, pos, 'bad_amount' FROM e
  WHERE json_type(e, '$.venda') IS NOT NULL AND json_type(e, '$.venda') <> 'NULL'
    AND json_type(e, '$.venda') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
    AND NOT (json_type(e, '$.venda') = 'VARCHAR'
             AND regexp_full_match(trim(e ->> '$.venda'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
"""
