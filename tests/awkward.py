"""Small source tables covering edge cases. All data, including the malformed CSV, is synthetic."""

import math
import random
from datetime import date
from functools import cache

from hearthcast.sources.schemas import CLIMATE_SOURCES, EVENT_COLUMNS, MEASURES
from tests.builders import (
    NAN,
    make_climate_update,
    csv_lines,
    make_readings,
    make_region,
    make_home_value_update,
    make_wide_line,
)

COUNTIES = [1001, 1003, 2001, 2005, 7001, 7003, 48999, 107023]
YEARS = [*range(1994, 2004), 2025]
HOT_KEY = (7001, 2001, 6)


def _make_climate_rows(
    rng: random.Random, measure: str, baseline: float, exclusive_fips: int
) -> list[dict]:
    rows = []
    for fips in [*COUNTIES, exclusive_fips, None]:
        offset = rng.uniform(-0.2, 0.2)
        amplitude = rng.uniform(0.1, 0.4)
        for year in YEARS:
            for month in range(1, 13):
                for _ in range(rng.choices([0, 1, 2], [2, 92, 6])[0]):
                    seasonal_value = baseline * (
                        1
                        + offset
                        - amplitude * math.cos(month / 2)
                        + rng.gauss(0, 0.08)
                    )
                    value = rng.choices(
                        [round(seasonal_value, 2), None, NAN, -1.0], [97, 1, 1, 1]
                    )[0]
                    dates = [date(year, month, 1), None, date(year - 1, month, 1)]
                    (row,) = make_readings(measure, (fips, year, month, value))
                    rows.append(row | {"date": rng.choices(dates, [96, 2, 2])[0]})
    # Add a year-long gap, exact duplicates, and a hot key with a third of the rows.
    rows = [row for row in rows if (row["fips"], row["year"]) != (2005, 2001)]
    rows += rng.sample(rows, 20)
    rows += make_readings(
        measure, *((*HOT_KEY, baseline + n % 3) for n in range(len(rows) // 2))
    )
    rng.shuffle(rows)
    return rows


def _make_risk_rows(rng: random.Random) -> list[dict]:
    def make_county(oid: int, fips: int | None, **overrides: object) -> dict:
        counts = {
            c: rng.choice([None, NAN, 0.0, 0.6, 4.0, 37.25]) for c in EVENT_COLUMNS[1:]
        }
        scores = {"drgt_afreq": rng.uniform(0, 9), "rfld_risks": rng.uniform(0, 100)}
        keys = {"oid_": oid, "stcofips": fips, "population": rng.randrange(1, 90_000)}
        return keys | counts | scores | overrides

    return [
        *(
            make_county(10 + n, fips)
            for n, fips in enumerate([*COUNTIES[:-2], 107023, 9009, None])
        ),
        make_county(1, 1001),
        make_county(30, 1003, rfld_risks=NAN, drgt_afreq=None, population=0),
        make_county(
            31, 2001, rfld_risks=20.0, population=None, **dict.fromkeys(EVENT_COLUMNS)
        ),
    ]


def _make_home_value_rows(rng: random.Random) -> list[dict]:
    def make_series() -> list[float | None]:
        values, price = [], rng.uniform(5e4, 3e5)
        for _ in range(310):
            price *= 1 + rng.gauss(0.003, 0.01)
            values.append(
                rng.choices([float(round(price)), None, NAN, 0.0], [94, 3, 2, 1])[0]
            )
        return values

    return [
        *(
            make_region(10 + n, fips, make_series())
            for n, fips in enumerate([*COUNTIES, 9011, None])
        ),
        make_region(1, 1001, make_series()),
        make_region(30, 1003, [None] * 20 + make_series()),
        make_region(31, 9013, []),
        make_region(32, 9015, [5.0, -3.0]),
        make_region(33, 9017, [100.0, 50.0, 100.0, 50.0]),
        make_region(34, 9019, [100.0, None, 121.0]),
    ]


def _make_update_feeds(rng: random.Random) -> dict[str, list[dict]]:
    months = [(2001, 6), (2001, 12), (2025, 10), (2025, 11), (2026, 1)]

    def sample_value(baseline: float) -> float | None:
        jittered = round(baseline * rng.uniform(0.9, 1.1), 2)
        return rng.choices([jittered, None, NAN, 0.0], [7, 1, 1, 1])[0]

    def sample_offset_hours() -> float:
        return rng.choice([0, 23.5, 24, 50, 900])

    measures = [*MEASURES, *MEASURES, "AVG_TEMP_F", "avg_temp_f "]
    counties = [1001, 7001, 2005, 9002, 9999, None]
    regions = [1, 10, 14, 19, 31, 999]
    climate_updates = [
        make_climate_update(
            n,
            rng.choice(measures),
            rng.choice(counties),
            *rng.choice(months),
            sample_value(50),
            sample_offset_hours(),
        )
        for n in range(160)
    ]
    value_months = [*months, (1999, 12)]
    home_value_updates = [
        make_home_value_update(
            n,
            rng.choice(regions),
            *rng.choice(value_months),
            sample_value(2e5),
            sample_offset_hours(),
        )
        for n in range(50)
    ]
    return {
        "climate_updates": climate_updates + rng.choices(climate_updates, k=60),
        "home_value_updates": home_value_updates
        + rng.choices(home_value_updates, k=20),
    }


def _make_csv_delivery() -> list[dict]:
    climate_lines = [
        "01001,2000-02-01,2000,02,40.5",
        "1001,,2000,2,-3",
        "1001,,2000,2,-3",
        '"1003","a, b","2000","3"," 7.25 "',
        " 107023 , x , 2000 , 2 , NA ",
        '1003,,2000,2,""',
        "1003,,2147483647,12,NaN",
        "1005,,1999,12,1e2",
        *(
            "",
            "   ",
            "fips,date,year,month,avg_temp_f",
            "1001,,2000,2",
            "1001,,2000,2,4,rev",
        ),
        *(",,2000,2,4", "1001,,2000,0,4", "1001,,2000,13,x", "1001,,2147483648,1,4"),
        *(
            "1001.0,,2000,2,4",
            "9" * 20 + ",,2000,2,4",
            "١٠٠١,,2000,2,4",
            '1001,,2000,2,"4,5"',
        ),
        *(
            f"1001,,2000,2,{token}"
            for token in ["nan", "Infinity", "1e999", "4d", "0x1p3", "-"]
        ),
        "interrupted; " * 5000,
        '"' + 'a"",' * 20_000 + '"',
    ]
    quoted_name = '"Å ""Old"", Upper"'
    risk_lines = [
        make_wide_line(
            "risk_counties",
            oid_=5,
            stcofips="01001",
            hail_evnts=0.6,
            wntw_evnts=" 0.6 ",
        ),
        make_wide_line(
            "risk_counties", oid_=5, stcofips=1001, county=quoted_name, rfld_risks=8
        ),
        make_wide_line(
            "risk_counties", oid_=4, stcofips=1001, county="NA", drgt_afreq=2
        ),
        make_wide_line("risk_counties", oid_=6, stcofips="NA"),
        make_wide_line("risk_counties", oid_=7, stcofips=107023, avln_evnts=-1.5),
        make_wide_line("risk_counties", stcofips=1003),
        make_wide_line("risk_counties", oid_=8, stcofips="C1003"),
        make_wide_line("risk_counties", oid_=9, stcofips=1003, rfld_risks="high"),
        "9,short",
    ]

    def make_home_line(
        regionid: object,
        state: object,
        county: object,
        january_value: object,
        **extra_fields,
    ) -> str:
        codes = {
            "regionid": regionid,
            "statecodefips": state,
            "municipalcodefips": county,
        }
        return make_wide_line(
            "home_values",
            **codes,
            **extra_fields,
            v_2000_01_31=january_value,
            v_2000_02_29=110,
        )

    home_lines = [
        make_home_line(2, "01", "001", 100, metro='"Öst, QA"'),
        make_home_line(2, 1, 1, 55, v_2025_10_31=0),
        make_home_line(1, 1, 1, 10),
        make_home_line(3, 1, 3, 0, regionname='""""'),
        make_home_line(4, 107, 23, "NaN"),
        make_home_line(5, "NA", 3, 100),
        make_home_line(6, 2**62, 3, 100),
        make_home_line("", 1, 5, 100),
        make_home_line(7, 1, "five", 100),
        make_home_line(8, 1, 5, "pending"),
        make_home_line(9, 1, 5, 100) + ",",
    ]
    return csv_lines(
        *((name, climate_lines) for name in CLIMATE_SOURCES),
        ("avg_temperature", climate_lines[:2]),
        ("precipitation", []),
        ("risk_counties", risk_lines),
        ("home_values", home_lines),
    )


def _make_checkpoints(rng: random.Random) -> list[dict]:
    def make_checkpoint(epoch: int) -> dict:
        sizes = {"w1": 512, "b1": 64, "w2": 2048, "b2": 32, "w3": 32}
        weights = {
            name: [rng.gauss(0, 0.2) for _ in range(n)] for name, n in sizes.items()
        }
        scaling = {
            name: [rng.uniform(5, 60) for _ in range(8)]
            for name in ("fills", "centers", "spreads")
        }
        return {"epoch": epoch, "b3": 0.25} | scaling | weights

    first_checkpoint = make_checkpoint(3)
    return [make_checkpoint(20), first_checkpoint, first_checkpoint | {"epoch": 7}]


@cache
def awkward_sources() -> dict[str, list[dict]]:
    rng = random.Random(7)
    source_baselines = zip(
        CLIMATE_SOURCES.items(), [55.0, 64.0, 46.0, 3.0], strict=True
    )
    hazards = [
        ("HAIL", 20),
        ("DRGT", 20),
        ("RFLD", 0),
        ("VLCN", None),
        ("wfir", 5),
        ("WNTW", 31),
    ]
    fields = [
        ("OID_", "Integer"),
        (" Population ", "Integer"),
        ("POPULATION", "Double"),
        ("AREA", None),
        ("COUNTY", "string"),
        ("HAIL_AFREQ", "Double"),
    ]
    return {
        **{
            name: _make_climate_rows(rng, measure, baseline, 9001 + n)
            for n, ((name, measure), baseline) in enumerate(source_baselines)
        },
        "sea_level": _make_climate_rows(rng, "sea_level_mm", 7000.0, 9005),
        "risk_counties": _make_risk_rows(rng),
        "home_values": _make_home_value_rows(rng),
        **_make_update_feeds(rng),
        "csv_lines": _make_csv_delivery(),
        "model_checkpoints": _make_checkpoints(rng),
        "hazard_info": [
            {"oid_": n, "hazard": f"Hazard {n}", "prefix": prefix, "totalyears": years}
            for n, (prefix, years) in enumerate(hazards)
        ],
        "risk_dictionary": [
            {
                "sort_no": n,
                "field_name": name,
                "field_type": field_type,
                "field_alias": "",
            }
            for n, (name, field_type) in enumerate(fields)
        ],
    }
