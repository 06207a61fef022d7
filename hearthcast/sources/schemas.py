"""Schema definitions for the sources and the feature panel."""

import calendar
import re
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "array<double>": ArrayType(DoubleType()),
}

# Maps each monthly climate source to its measure column.
CLIMATE_SOURCES = {
    "avg_temperature": "avg_temp_f",
    "max_temperature": "max_temp_f",
    "min_temperature": "min_temp_f",
    "precipitation": "precip_inches",
}
SOURCE_BY_MEASURE = {measure: source for source, measure in CLIMATE_SOURCES.items()}
MEASURES = list(SOURCE_BY_MEASURE)
TEMPERATURES = ["avg_temp_f", "max_temp_f", "min_temp_f"]

PANEL_SOURCES = [*CLIMATE_SOURCES, "risk_counties", "home_values"]
PUBLISHED_SOURCES = [*PANEL_SOURCES, "hazard_info", "risk_dictionary"]
FEEDS = ["climate_updates", "home_value_updates"]

# The publisher's codes for the 18 natural hazards, in the order of their event count columns.
HAZARD_CODES = (
    "avln cfld cwav drgt erqk hail hwav hrcn istm lnds ltng rfld swnd trnd tsun vlcn wfir wntw"
).split()
EVENT_COLUMNS = [f"{code}_evnts" for code in HAZARD_CODES]

# Month indexes of the home values present in every delivery: 2000-01 to 2025-10.
HOME_VALUE_MONTHS = range(2000 * 12, 2025 * 12 + 10)

_MONTH_COLUMN_PATTERN = re.compile(r"v_(\d{4})_(0[1-9]|1[0-2])_\d{2}")


def month_column(index: int) -> str:
    """Return the home value column name for a month index, such as ``v_2000_02_29``."""
    year, month = index // 12, index % 12 + 1
    return f"v_{year}_{month:02d}_{calendar.monthrange(year, month)[1]}"


def parse_column_month(name: str) -> int | None:
    """Return the month index of a home value column, or None for any other column."""
    match = _MONTH_COLUMN_PATTERN.fullmatch(name)
    return int(match[1]) * 12 + int(match[2]) - 1 if match else None


def _build_schema(*column_groups: tuple[str, str | Iterable[str]]) -> StructType:
    """Build a schema from ``(type name, column names)`` groups."""
    return StructType(
        [
            StructField(name, _TYPES[type_name])
            for type_name, names in column_groups
            for name in (names.split() if isinstance(names, str) else names)
        ]
    )


def _build_monthly_schema(measure: str) -> StructType:
    return _build_schema(
        ("bigint", "fips"), ("date", "date"), ("int", "year month"), ("double", measure)
    )


_LINES_SCHEMA = _build_schema(
    ("bigint", "line_id"),
    ("string", "source_name file_name"),
    ("int", "line_no"),
    ("string", "line_text"),
)

SCHEMAS = {
    **{
        source: _build_monthly_schema(measure)
        for source, measure in CLIMATE_SOURCES.items()
    },
    "sea_level": _build_monthly_schema("sea_level_mm"),
    "risk_counties": _build_schema(
        ("bigint", "oid_"),
        ("string", "nri_id state stateabbrv"),
        ("bigint", "statefips"),
        ("string", "county countytype"),
        ("bigint", "countyfips stcofips population"),
        ("double", "buildvalue agrivalue area risk_value risk_score"),
        ("string", "risk_ratng"),
        ("double", "risk_spctl eal_score"),
        ("string", "eal_ratng"),
        ("double", "eal_spctl eal_valt eal_valb eal_valp eal_valpe eal_vala"),
        ("double", "alr_valb alr_valp alr_vala alr_npctl alr_vra_npctl sovi_score"),
        ("string", "sovi_ratng"),
        ("double", "sovi_spctl resl_score"),
        ("string", "resl_ratng"),
        ("double", "resl_spctl resl_value crf_value"),
        ("double", EVENT_COLUMNS),
        ("double", "drgt_afreq rfld_risks"),
    ),
    "home_values": _build_schema(
        ("bigint", "regionid sizerank"),
        ("string", "regionname regiontype statename state metro"),
        ("bigint", "statecodefips municipalcodefips"),
        ("double", map(month_column, HOME_VALUE_MONTHS)),
    ),
    "hazard_info": _build_schema(
        ("bigint", "oid_"),
        ("string", "hazard prefix service"),
        ("int", "start_ end_ totalyears"),
        ("string", "frequencymodel eal_building eal_population eal_agriculture"),
        ("string", "periodofrecord nri_ver"),
    ),
    "risk_dictionary": _build_schema(
        ("bigint", "sort_no"),
        ("string", "field_name field_alias field_type"),
        ("int", "field_length"),
        ("string", "relevant_layer metric_type version_no version_date"),
    ),
    "climate_updates": _build_schema(
        ("bigint", "update_id"),
        ("string", "measure"),
        ("bigint", "fips"),
        ("int", "year month"),
        ("double", "reading"),
        ("timestamp", "issued_at"),
    ),
    "home_value_updates": _build_schema(
        ("bigint", "update_id regionid"),
        ("date", "month_end"),
        ("double", "home_value"),
        ("timestamp", "issued_at"),
    ),
    "csv_lines": _LINES_SCHEMA,
    "csv_releases": _LINES_SCHEMA,
    "model_checkpoints": _build_schema(
        ("bigint", "epoch"),
        ("array<double>", "fills centers spreads w1 b1 w2 b2 w3"),
        ("double", "b3"),
    ),
}

HAZARD_FEATURES = ["total_events", "drought_severity", "flood_risk_score"]
PANEL_FEATURES = [*MEASURES, *HAZARD_FEATURES]
SEA_LEVEL = "sea_level_change"
TARGET = "price_change"

_CLIMATE_FIELDS = [("bigint", "fips"), ("int", "year month"), ("double", MEASURES)]
_COUNTY_FIELDS = [
    ("int", "total_events"),
    ("double", "drought_severity flood_risk_score"),
]
_TARGET_FIELD = ("double", TARGET)

PANEL_SCHEMA = _build_schema(*_CLIMATE_FIELDS, *_COUNTY_FIELDS, _TARGET_FIELD)
SEA_LEVEL_PANEL_SCHEMA = _build_schema(
    *_CLIMATE_FIELDS, ("double", SEA_LEVEL), *_COUNTY_FIELDS, _TARGET_FIELD
)
DELIVERED_PANEL_SCHEMA = _build_schema(
    ("bigint", "line_id"), *_CLIMATE_FIELDS, *_COUNTY_FIELDS, _TARGET_FIELD
)


class SchemaError(ValueError):
    """Raised when a table does not match its declared columns or shapes."""


def require_columns(table: str, actual: Iterable[str], required: Iterable[str]) -> None:
    present = set(actual)
    missing = [name for name in required if name not in present]
    if missing:
        raise SchemaError(f"{table} lacks required columns: {', '.join(missing)}")
