"""Column functions over JSON text, built on Spark's VARIANT type.

``try_parse_json`` parses on the JVM and keeps each value's JSON type, so a
field can be read as "a JSON integer", "a JSON number" or "a JSON string"
without a Python UDF.  Integer literals come back as TINYINT..BIGINT, fractional
literals as DECIMAL or DOUBLE, and integers beyond 64 bits as DECIMAL(p, 0).
Objects with a repeated key are only accepted where the session allows them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# A decimal number written as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_json(text: Column) -> Column:
    """Variant of the JSON text, or null when the text is not valid JSON."""
    return F.call_function("try_parse_json", text)


def top_level_kind(text: Column) -> Column:
    """'{' for an object, '[' for an array, '' otherwise (first non-blank char)."""
    return F.regexp_extract(text, r"^\s*([\[{])", 1)


def field(value: Column, name: str) -> Column:
    """The variant held by a top-level field, null when absent."""
    return F.call_function("variant_get", value, F.lit(f"$.{name}"))


def variant_type(value: Column) -> Column:
    """Spark's type name for a variant value: BIGINT, STRING, VOID, OBJECT<..>..."""
    return F.call_function("schema_of_variant", value)


def _get(value: Column, target: str) -> Column:
    return F.call_function("try_variant_get", value, F.lit("$"), F.lit(target))


def _is_number_type(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def json_type_name(value: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object or array."""
    t = variant_type(value)
    return (
        F.when(t == "STRING", "string")
        .when(_is_number_type(t), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
    )


def trim_space(text: Column) -> Column:
    """Remove surrounding white space, Unicode spaces and line breaks included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def json_bigint(value: Column, t: Column | None = None) -> Column:
    """A JSON integer, or a string of decimal digits, within 64 bits; else null.

    ``t`` may carry the value's precomputed :func:`variant_type`.
    """
    t = variant_type(value) if t is None else t
    text = _get(value, "string")
    return (
        F.when(t.isin(*INTEGER_TYPES), _get(value, "bigint"))
        .when((t == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("bigint"))
    )


def is_decimal_text(text: Column) -> Column:
    return trim_space(text).rlike(DECIMAL_TEXT)


def json_double(value: Column, t: Column | None = None) -> Column:
    """A JSON number, or a string holding a decimal number ('12.50'); else null."""
    t = variant_type(value) if t is None else t
    text = _get(value, "string")
    return (
        F.when(_is_number_type(t), _get(value, "double"))
        .when((t == "STRING") & is_decimal_text(text), trim_space(text).try_cast("double"))
    )


def json_is_amount(value: Column, t: Column | None = None) -> Column:
    """True when a value is a JSON number or a decimal-number string."""
    t = variant_type(value) if t is None else t
    return _is_number_type(t) | ((t == "STRING") & is_decimal_text(_get(value, "string")))


def json_string(value: Column, t: Column | None = None) -> Column:
    """The text of a JSON string; null for any other JSON type."""
    t = variant_type(value) if t is None else t
    return F.when(t == "STRING", _get(value, "string"))


def with_fields(df: DataFrame, value_col: str, names: list[str]) -> DataFrame:
    """Add ``_v_<name>`` (the field's variant) and ``_t_<name>`` (its type) for each field.

    Two projections, so every field is looked up and typed once per record;
    the extraction functions then take the precomputed type.
    """
    keep = [c for c in df.columns if c != value_col]
    looked = df.select(*keep, value_col, *[field(F.col(value_col), n).alias(f"_v_{n}") for n in names])
    return looked.select(*keep, value_col, *[F.col(f"_v_{n}") for n in names],
                         *[variant_type(F.col(f"_v_{n}")).alias(f"_t_{n}") for n in names])


def json_fields(value: Column) -> Column:
    """A JSON object as ``map<string, variant>``; null for anything else."""
    return _get(value, "map<string,variant>")


def json_elements(value: Column) -> Column:
    """A JSON array as ``array<variant>``; null for anything else."""
    return _get(value, "array<variant>")
