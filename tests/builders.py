"""Builders for small test source tables. Rows are dicts, and omitted columns default to null."""

import calendar
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hearthcast.sources.schemas import HOME_VALUE_MONTHS, SCHEMAS, month_column

NAN = float("nan")


def make_source_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def add_source_file(folder: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a source."""
    source_dir = Path(folder, f"{name}.parquet")
    source_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(source_dir.iterdir()))
    pq.write_table(
        make_source_table(name, rows), source_dir / f"part-{part_number}.parquet"
    )


def write_sources(folder: Path, **sources: Iterable[dict]) -> str:
    """Write every source table, leaving unspecified sources empty."""
    for name in SCHEMAS:
        add_source_file(folder, name, sources.get(name, []))
    return str(folder)


def make_readings(measure: str, *rows: tuple) -> list[dict]:
    """Build climate rows from (fips, year, month, reading) tuples."""
    return [
        dict(zip(["fips", "year", "month", measure], row, strict=True)) for row in rows
    ]


def make_region(
    regionid: int, fips: int | None, values: Sequence[float | None]
) -> dict:
    """Build a home-value row with monthly values starting in January 2000."""
    state, county = divmod(fips, 1000) if fips else (3, None)
    monthly_values = dict(
        zip(map(month_column, HOME_VALUE_MONTHS), values, strict=False)
    )
    names = {"regionname": f"Region {regionid}", "regiontype": "county"}
    codes = {"regionid": regionid, "statecodefips": state, "municipalcodefips": county}
    return codes | names | monthly_values


def make_issued_at(offset_hours: float) -> datetime:
    return datetime(2025, 12, 30, tzinfo=UTC) + timedelta(hours=offset_hours)


def make_climate_update(
    update_id, measure, fips, year, month, reading, offset_hours
) -> dict:
    values = (
        update_id,
        measure,
        fips,
        year,
        month,
        reading,
        make_issued_at(offset_hours),
    )
    return dict(zip(SCHEMAS["climate_updates"].names, values, strict=True))


def make_home_value_update(
    update_id, regionid, year, month, home_value, offset_hours
) -> dict:
    month_end = date(year, month, calendar.monthrange(year, month)[1])
    values = update_id, regionid, month_end, home_value, make_issued_at(offset_hours)
    return dict(zip(SCHEMAS["home_value_updates"].names, values, strict=True))


def csv_lines(*files: tuple[str, Sequence[str]]) -> list[dict]:
    """Build ``csv_lines`` rows from one (source name, data lines) pair per file, adding headers."""
    records = [
        {
            "source_name": name,
            "file_name": f"{name}/{n}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for n, (name, lines) in enumerate(files)
        for line_no, text in enumerate([",".join(SCHEMAS[name].names), *lines], start=1)
    ]
    return [
        record | {"line_id": line_id} for line_id, record in enumerate(records, start=1)
    ]


def make_wide_line(source: str, **fields: object) -> str:
    """Build a CSV line in schema order, leaving unspecified fields empty."""
    return ",".join(str(fields.get(name, "")) for name in SCHEMAS[source].names)


def get_data_file_mtimes(table_path: str) -> dict[str, int]:
    """Return each data file's modification time, keyed by its path relative to the table."""
    files = Path(table_path).glob("year=*/*.parquet")
    return {
        str(path.relative_to(table_path)): path.stat().st_mtime_ns for path in files
    }


def make_simple_network(epoch: int = 1, bias: float = 0.0) -> dict:
    """Build a model checkpoint that predicts ``max(avg_temp_f, 0) / 10 + bias``.

    Missing inputs are imputed as 20, and all inputs are divided by 10.
    """
    sizes = {"w1": 512, "b1": 64, "w2": 2048, "b2": 32, "w3": 32}
    weights = {
        name: [float(name[0] == "w")] + [0.0] * (size - 1)
        for name, size in sizes.items()
    }
    scaling = {"fills": [20.0] * 8, "centers": [0.0] * 8, "spreads": [10.0] * 8}
    return {"epoch": epoch, "b3": bias} | scaling | weights
