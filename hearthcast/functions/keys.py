"""County FIPS keys. Keys are always numeric; the zero-padded string is only for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTY_YEAR = ["fips", "year"]
COUNTY_MONTH = ["fips", "year", "month"]

_CODES_PER_STATE = 1000
_FIPS_WIDTH = 5


def fips_key(state: Column | str, county: Column | str) -> Column:
    """Build a FIPS key from state and county codes. Return null on null input or overflow."""
    return F.try_add(
        F.try_multiply(state, F.lit(_CODES_PER_STATE).cast("bigint")), county
    )


def format_fips(fips: Column) -> Column:
    """Zero-pad a FIPS key to five digits. Longer keys are never truncated."""
    digits = fips.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(_FIPS_WIDTH)), "0")


def state_code(fips: Column) -> Column:
    return F.call_function("div", fips, F.lit(_CODES_PER_STATE))
