"""Table contracts: the constraints a published table declares, checked by Spark.

Parquet catalog tables do not enforce NOT NULL or primary keys, so a
contract is checked before any load.  Counting is one pass per table: a
grouping by key that counts rows and rule violations per key (partial
aggregation keeps a hot key cheap), summed into one row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -2147483648, 2147483647


@dataclass(frozen=True)
class Contract:
    """Constraints of one published table, over the columns of its snapshot."""

    table: str
    key: str
    not_null: tuple[str, ...] = ()
    max_chars: dict[str, int] = field(default_factory=dict)
    int_range: tuple[str, ...] = ()
    columns: tuple[tuple[str, str], ...] = ()  # (name, Spark type) of the published table, in order

    def rules(self) -> list[tuple[str, str, Column]]:
        """(column, rule, predicate marking a violating row), duplicate_key excluded."""
        out = [(self.key, "null_key", F.col(self.key).isNull())]
        out += [(c, "not_null", F.col(c).isNull()) for c in self.not_null]
        out += [(c, "too_long", F.char_length(F.col(c)) > n) for c, n in self.max_chars.items()]
        out += [(c, "int_range", F.col(c).isNotNull() & ~F.col(c).between(INT_MIN, INT_MAX))
                for c in self.int_range]
        return out

    def rule_order(self) -> list[tuple[str, str]]:
        rules = [(c, r) for c, r, _ in self.rules()]
        return [rules[0], (self.key, "duplicate_key"), *rules[1:]]


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values held by more than one row, with their row count."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("rows"))
              .where(F.col("rows") > 1))


def violation_counts(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per rule: table_name, column_name, rule, violations (zeros included).

    One pass over the rows: they are grouped by key with a count and a count
    per rule (partially aggregated, so a hot or null key costs one row per map
    task), then the per-key rows are summed.  A key held by ``n > 1`` rows
    counts ``n`` duplicate rows.  Grouping by the key reuses the key
    partitioning a deduplicated snapshot already has.
    """
    rules = contract.rules()
    key = F.col(contract.key)
    per_key = df.groupBy(key.alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(pred).alias(f"r{i}") for i, (_, _, pred) in enumerate(rules)])
    dup = F.when(F.col("_key").isNotNull() & (F.col("_n") > 1), F.col("_n"))
    totals = per_key.agg(*[F.coalesce(F.sum(f"r{i}"), F.lit(0)).alias(f"r{i}") for i in range(len(rules))],
                         F.coalesce(F.sum(dup), F.lit(0)).alias("dup"))
    named = {(c, r): F.col(f"r{i}") for i, (c, r, _) in enumerate(rules)}
    named[(contract.key, "duplicate_key")] = F.col("dup")
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                                           named[(c, r)].cast("bigint").alias("violations"))
                                  for c, r in contract.rule_order()]))
    return totals.select(stacked.alias("v")).select(F.lit(contract.table).alias("table_name"), "v.column_name",
                                                    "v.rule", "v.violations")


def violation_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """The rows behind the counts: one per (row, broken rule), one per duplicated key.

    Columns: table_name, column_name, rule, key_value, value (the offending value
    as text; null for null rules; the row count for duplicate_key).
    """
    rules = contract.rules()
    per_row = F.array_compact(F.array(*[
        F.when(pred, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                              (F.lit(None).cast("string") if r in ("null_key", "not_null")
                               else F.col(c).cast("string")).alias("value")))
        for c, r, pred in rules]))
    rows = df.select(F.col(contract.key).alias("key_value"), F.explode(per_row).alias("v")).select(
        F.lit(contract.table).alias("table_name"), "v.column_name", "v.rule", "key_value", "v.value")
    dups = duplicate_keys(df, contract.key).select(
        F.lit(contract.table).alias("table_name"), F.lit(contract.key).alias("column_name"),
        F.lit("duplicate_key").alias("rule"), F.col(contract.key).alias("key_value"),
        F.col("rows").cast("string").alias("value"))
    return rows.unionByName(dups)


def fits_by_position(df: DataFrame, contract: Contract) -> bool:
    """Whether ``df`` can be loaded by position: same column count, each type castable safely."""
    if len(df.columns) != len(contract.columns):
        return False
    # An int column also takes bigint values: the int_range rule has checked them.
    widen = {"bigint": {"bigint", "int", "smallint", "tinyint"}, "int": {"int", "smallint", "tinyint", "bigint"},
             "string": {"string"}, "double": {"double", "float", "bigint", "int"}, "date": {"date"}}
    for (_, target), (_, actual) in zip(contract.columns, df.dtypes):
        base = target.split("(")[0].replace("varchar", "string")
        if actual not in widen.get(base, {base}):
            return False
    return True
