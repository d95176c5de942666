"""SQL expressions for strict CSV parsing.

Spark's CSV reader tolerates unescaped quotes, skips empty lines and trims whitespace around numbers. Uploads with
any of these must be rejected, so lines are split and values validated with the patterns in this module.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType, IntegralType

from spokehouse.functions.rules import UNREADABLE, cast_to_field_sql, rule_violation_sql
from spokehouse.model.table import DATE, TEXT, TIMESTAMP, Field

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
FIELD_AND_COMMA = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

INTEGER = r"\A-?\d++\z"
DECIMAL = r"\A-?\d++(\.\d++)?\z"
ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
MONTH_FIRST_DATE = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
ISO_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def split_fields_sql(line: str) -> str:
    """Build SQL that splits a line into fields, preserving quotes and stopping at the first incorrectly quoted field."""
    return f"""if(contains({line}, '"'), regexp_extract_all({line} || ',', r'{FIELD_AND_COMMA}'), split({line}, ','))"""


def well_formed_sql(line: str, fields: str, num_fields: int) -> str:
    """Build SQL that checks that a line is valid UTF-8 and was fully parsed into exactly ``num_fields`` fields."""
    return f"size({fields}) = {num_fields} AND array_join({fields}, ',') = {line} AND is_valid_utf8({line})"


def unquoted_sql(field: str) -> str:
    """Build SQL that unquotes a field. An empty field becomes null if unquoted and an empty string if quoted."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN startswith({field}, '"') THEN {unescaped} WHEN {field} != '' THEN {field} END"""


def typed_value_sql(text: str, field: Field) -> str:
    """Build SQL that parses text as the field's type. The result is valid only where ``validation_error_sql`` is null."""
    if field.type == DATE:
        year_first = f"regexp_replace({text}, r'{MONTH_FIRST_DATE}', '$3-$1-$2')"
        text = (
            f"CASE WHEN {text} RLIKE r'{ISO_DATE}' THEN {text} "
            f"WHEN {text} RLIKE r'{MONTH_FIRST_DATE}' THEN {year_first} END"
        )
    elif field.type == TIMESTAMP:
        text = f"CASE WHEN {text} RLIKE r'{ISO_TIMESTAMP}' THEN {text} END"
    return cast_to_field_sql(text, TEXT, field)


def validation_error_sql(text: str, typed_value: str, field: Field) -> str:
    """Build SQL that returns the validation error for a field's text and typed value, or null if it is valid."""
    if isinstance(field.type, IntegralType):
        is_unparseable = f"{text} NOT RLIKE r'{INTEGER}'"
    elif isinstance(field.type, DecimalType):
        is_unparseable = f"{text} NOT RLIKE r'{DECIMAL}'"
    else:
        is_unparseable = f"{text} IS NOT NULL AND {typed_value} IS NULL"
    return f"if({is_unparseable}, '{UNREADABLE}', {rule_violation_sql(text, typed_value, field)})"
