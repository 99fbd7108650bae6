"""Sales with the names that their employee and category had on the sale date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.operators.asof import value_at
from lakecurate.plans.category import bronze_rows, names_per_drop
from lakecurate.plans.sales import SALES_SILVER_LATEST_SQL, latest_sales, typed_sales
from lakecurate.plans.staff import EMPLOYEE_API_SCAN_SQL, scan
from lakecurate.session import Tables


def names_when_sold(sales: DataFrame, staff: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``nome`` and ``nome_categoria`` as they were on ``data_venda``.

    ``staff`` and ``categories`` hold one name per id and run date.  A sale older
    than every name of its id takes the earliest one, so later renames never
    change the names of earlier sales.
    """
    named = value_at(sales, staff, "id_funcionario", "data_venda", "run_date", "name", "nome")
    return value_at(named, categories, "id_categoria", "data_venda", "run_date", "name", "nome_categoria")


def sales_names_when_sold(spark: SparkSession, tables: str) -> DataFrame:
    """Every current sale with the employee and category names that were valid when it was made."""
    t = Tables(spark, tables)
    # The lookups match on columns named alike in both tables, so the ids of the names take the sales' names.
    staff = scan(t.funcionario_http)[1].withColumnRenamed("id", "id_funcionario")
    categories = names_per_drop(bronze_rows(t.categoria_drop)).withColumnRenamed("id", "id_categoria")
    return names_when_sold(latest_sales(typed_sales(t.venda_raw)), staff, categories).select(
        "id_venda", "data_venda", "venda", "id_funcionario", "nome", "id_categoria", "nome_categoria")


def _name_sql(names: str, sale_key: str) -> str:
    """The name of a sale's id on its date, or else its earliest one; ``{'n': name}`` keeps null names apart."""
    return f"""(SELECT CASE WHEN s.data_venda IS NOT NULL THEN coalesce(
          arg_max({{'n': v.name}}, v.run_date) FILTER (WHERE v.run_date <= s.data_venda),
          arg_min({{'n': v.name}}, v.run_date)).n END FROM {names} v WHERE v.id = s.{sale_key})"""


SALES_NAMES_WHEN_SOLD_SQL = f"""
WITH staff AS ({EMPLOYEE_API_SCAN_SQL}),
categories AS (SELECT id, run_date, nome_categoria AS name FROM categoria_drop WHERE id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY row_seq) = 1)
SELECT s.id_venda, s.data_venda, s.venda, s.id_funcionario, {_name_sql('staff', 'id_funcionario')} AS nome,
       s.id_categoria, {_name_sql('categories', 'id_categoria')} AS nome_categoria
FROM ({SALES_SILVER_LATEST_SQL}) s
"""
