"""SQL expressions that cast values to their declared column types and validate column constraints.

These run on every column of every load, so they are built as SQL strings: Spark parses a whole expression in
one call, whereas the Column API makes several JVM calls per operator.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, FractionalType, IntegralType

from spokehouse.model.table import Field

MISSING = "missing"
UNREADABLE = "unreadable"
TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
NOT_ALLOWED = "not_allowed"


def cast_to_field_sql(value: str, value_type: DataType, field: Field) -> str:
    """Build SQL that casts a value to the field's type, returning null if the cast fails.

    Casts to an integer type round half away from zero, whereas a plain cast would truncate.
    Strings are truncated to the field's maximum length, which ``rule_violation_sql`` allows only for trailing spaces.
    """
    if isinstance(value_type, FractionalType) and isinstance(field.type, IntegralType):
        value = f"round({value})"
    if value_type != field.type:
        value = f"try_cast({value} AS {field.type.simpleString()})"
    return f"left({value}, {field.max_length})" if field.max_length else value


def rule_violation_sql(raw_value: str, typed_value: str, field: Field) -> str:
    """Build SQL that returns the name of the validation rule a value violates, or null if it is valid for the field."""
    rules = {OUT_OF_RANGE: f"{raw_value} IS NOT NULL AND {typed_value} IS NULL"}
    if field.required:
        rules[MISSING] = f"{raw_value} IS NULL"
    if field.max_length:
        rules[TOO_LONG] = f"length(rtrim({raw_value})) > {field.max_length}"
    if field.between:
        rules[NOT_ALLOWED] = (
            f"{typed_value} NOT BETWEEN {field.between[0]} AND {field.between[1]}"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{rule}'" for rule, condition in rules.items()
    )
    return f"CASE {when_clauses} END"
