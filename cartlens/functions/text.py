"""CSV field parsing and strict numeric parsing. Spark's own casts also accept whitespace and literals such as NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.values import ColumnLike, as_column, finite_or_null

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_fields(line: ColumnLike) -> Column:
    """Split a CSV line into fields, keeping their quotes. Quotes that do not enclose a field are literal text."""
    line = as_column(line)
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def field_text(field: ColumnLike) -> Column:
    """Unquote a CSV field, returning null if it is empty. Whitespace is preserved."""
    field = as_column(field)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_whole_number(text: ColumnLike) -> Column:
    """Parse an optionally signed string of digits as a bigint, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_decimal_number(text: ColumnLike) -> Column:
    """Check whether the entire string is a decimal number with an optional sign and exponent."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def parse_decimal_number(text: ColumnLike) -> Column:
    """Parse decimal or scientific notation as a double, returning null if it is invalid or not finite."""
    return F.when(
        is_decimal_number(text), finite_or_null(as_column(text).try_cast("double"))
    )


def trim_whitespace(text: ColumnLike) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n"))
