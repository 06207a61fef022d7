"""Column expressions for parsing CSV fields.

``from_csv`` pads or truncates a line to fit its schema, so it cannot report why a line is
malformed. These expressions preserve the original fields and never raise an error.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
NULL_TOKENS = ["", "NA", "NaN"]

# Each field pattern captures its text without surrounding spaces. Possessive quantifiers prevent
# backtracking, so long lines match in linear time.
_QUOTED_FIELD = r'" *+((?: *+(?:[^" ]++|""))*+) *+"'
_PLAIN_FIELD = r"((?: *+[^, ]++)*+)"
_COMMA_AND_FIELD = rf", *+(?:{_QUOTED_FIELD}|{_PLAIN_FIELD}) *+(?=,|\z)"

_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing quotes and surrounding spaces."""
    # A line never contains a newline, so it is a safe delimiter once the quotes are removed.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), _COMMA_AND_FIELD, "\n$1$2")
    unescaped = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    is_plain = ~line.contains('"') & ~line.contains(" ")
    return F.when(is_plain, F.split(line, ",")).otherwise(F.split(unescaped, "\n"))


def is_null_token(field: Column) -> Column:
    return field.isin(NULL_TOKENS)


def parse_string(field: Column) -> Column:
    return F.when(~is_null_token(field), field)


def parse_integer(field: Column, data_type: str = "bigint") -> Column:
    """Parse a field as an integer, returning null if it is invalid or overflows ``data_type``."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))


def decimal_number(field: Column) -> Column:
    """Parse a field as a double, returning null if it is missing and NaN if it is malformed."""
    number = F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))
    return number.when(~is_null_token(field), math.nan)


def any_non_finite(numbers: Column | str) -> Column:
    """Return true if an array of ``decimal_number`` values contains NaN or infinity."""
    # NaN sorts above infinity.
    has_non_finite = (F.array_max(numbers) >= math.inf) | (
        F.array_min(numbers) == -math.inf
    )
    return F.coalesce(has_non_finite, F.lit(False))
