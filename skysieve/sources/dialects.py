"""CSV dialects for receiver uploads and for logs exported by standard tools."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

# A field is either fully enclosed in quotes or does not start with a quote.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


@dataclass(frozen=True)
class Dialect:
    """A line splitter and SQL expressions to parse time, channel and PRN (null if invalid)."""

    fields: Callable[[Column], Column]
    time: str
    channel: str
    prn: str


def _split_plain_fields(line: Column) -> Column:
    return split(line, ",")


def _split_quoted_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    unquoted_case = when(~line.contains('"'), _split_plain_fields(line))
    return unquoted_case.when(is_well_formed, transform(fields, unquote))


def _cast_if_matches_sql(col_name: str, pattern: str, data_type: str) -> str:
    return (
        f"IF({col_name} RLIKE r'{pattern}', try_cast({col_name} AS {data_type}), NULL)"
    )


def _parse_finite_double_sql(col_name: str) -> str:
    """Build an expression that parses a finite double. Adding 0 normalizes -0 to 0."""
    double_expr = _cast_if_matches_sql(col_name, DECIMAL_PATTERN, "double")
    return f"IF(abs(try_cast({col_name} AS double)) < double('inf'), {double_expr} + 0D, NULL)"


def _parse_bounded_int_sql(col_name: str, min_value: int, max_value: int) -> str:
    double_expr = f"try_cast({col_name} AS double)"
    is_valid = f"{double_expr} % 1 = 0 AND {double_expr} >= {min_value} AND {double_expr} <= {max_value}"
    return f"IF({is_valid}, try_cast({_cast_if_matches_sql(col_name, DECIMAL_PATTERN, 'double')} AS int), NULL)"


def _parse_channel_sql(pattern: str, otherwise: str = "NULL") -> str:
    return f"IF(channel RLIKE r'{pattern}', try_cast(right(channel, 1) AS int), {otherwise})"


# Quotes are literal characters, times are whole seconds, and integers must be plain digits.
UPLOAD_DIALECT = Dialect(
    fields=_split_plain_fields,
    time=_cast_if_matches_sql("time", r"\A[0-9]{1,18}\z", "bigint"),
    channel=_parse_channel_sql(r"\A(?:ch)?[0-7]\z"),
    prn=_cast_if_matches_sql("prn", r"\A[0-9]{1,9}\z", "int"),
)

# Fields may be quoted, times may be fractional, and values like 5.0 are accepted as integers.
EXPORT_DIALECT = Dialect(
    fields=_split_quoted_fields,
    time=_parse_finite_double_sql("time"),
    channel=_parse_channel_sql(
        r"\Ach[0-7]\z", otherwise=_parse_bounded_int_sql("channel", 0, 7)
    ),
    prn=_parse_bounded_int_sql("prn", -(2**31), 2**31 - 1),
)
