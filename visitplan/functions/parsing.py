"""Parse raw strings into typed columns. Invalid values become null, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer with an optional sign and an optional fractional part, which is truncated.
_NUMBER_PATTERN = r"^[+-]?[0-9]++(?:\.[0-9]*+)?\z"

# A CSV field is either fully double-quoted or contains no quotes. The quantifiers are possessive
# to prevent backtracking and stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# In lenient mode, an unclosed quote consumes the rest of the line and a misplaced one is literal.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_LENIENT_FIELD_PATTERN = rf'{_QUOTED_FIELD_PATTERN}(?=,|\z)|"(?:[^"]++|"")*+\z|[^,]*+'


def parse_text(column: str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.expr(f"nullif(trim({column}), '')")


def parse_id(column: str) -> Column:
    """Parse a 64-bit id: ``+007`` and ``7.0`` give 7; invalid text and overflow give null."""
    return F.expr(_parse_integer_sql(column, "BIGINT"))


def parse_flag(column: str) -> Column:
    """Parse a 32-bit flag by the same rules as an id. A fast path skips the regex for 0 and 1."""
    fallback_sql = _parse_integer_sql(column, "INT")
    return F.expr(
        f"CASE {column} WHEN '0' THEN 0 WHEN '1' THEN 1 ELSE {fallback_sql} END"
    )


def _parse_integer_sql(column: str, sql_type: str) -> str:
    integer_part = f"substring_index(trim({column}), '.', 1)"
    return f"if(trim({column}) RLIKE r'{_NUMBER_PATTERN}', try_cast({integer_part} AS {sql_type}), NULL)"


def parse_csv_line(column: str) -> Column:
    """Split a CSV line into unquoted fields; null if its quotes are misplaced or unclosed."""
    return F.expr(f"""
        CASE
            WHEN NOT contains({column}, '"') THEN split({column}, ',')
            WHEN {column} RLIKE r'{_LINE_PATTERN}' THEN {_extract_fields_sql(column, _FIELD_PATTERN)}
        END""")


def parse_csv_line_lenient(column: str) -> Column:
    """Split a CSV line into unquoted fields, accepting any field count and malformed quoting."""
    fields_sql = _extract_fields_sql(column, _LENIENT_FIELD_PATTERN)
    return F.expr(
        f"""if(contains({column}, '"'), {fields_sql}, split({column}, ','))"""
    )


def _extract_fields_sql(column: str, field_pattern: str) -> str:
    return rf"""
        transform(regexp_extract_all(concat(',', {column}), r',({field_pattern})', 1), field -> if(
            field RLIKE r'^{_QUOTED_FIELD_PATTERN}\z',
            replace(substr(field, 2, length(field) - 2), '""', '"'),
            field))"""
