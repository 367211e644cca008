"""CSV line parsing as Spark expressions, for export files landed as text lines.

A line is split at commas outside double quotes. A quoted field loses its
quotes and a doubled quote inside it becomes one quote. Empty fields are null.
The split is a single linear regular-expression pass per line, so it stays in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.columns import col

# One field: a comma, then text outside quotes and quoted parts, which may hold commas; a quote
# that never closes reaches to the line's end. Lines are read with a comma put in front, so every
# match is at least one character long and an empty field can never hide the field after it.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
# A decimal number as exports write it, or NaN; no type suffix such as 5d.
NUMBER_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*$"


def strip_carriage_return(line: str | Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(col(line), r"\r\z", "")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def split_fields(line: str | Column) -> Column:
    """array<string> of the line's fields; a blank line gives one null field."""
    return F.transform(_raw_fields(line), _unquote)


def _raw_fields(line: str | Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), col(line)), F.lit(FIELD_PATTERN), F.lit(1))


def parse_field(text: Column, spark_type: str) -> Column:
    """Typed value of a text field; text that does not parse gives null.

    Whole numbers only for integer types; ``NaN`` stays NaN for doubles; dates
    must be written yyyy-mm-dd.
    """
    if spark_type == "string":
        return text
    if spark_type in ("int", "bigint"):
        return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast(spark_type))
    if spark_type == "double":
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    if spark_type == "timestamp":
        return text.try_cast("timestamp")
    if spark_type == "date":
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    raise ValueError(f"unsupported column type {spark_type}")
