"""Builds the feature panel from monthly climate data, county hazards and price changes.

The average-temperature table is the *spine*. Each of its rows becomes one panel row, and no other
source adds rows or causes fan-out. The other climate sources are packed by county and year before
the shuffle. Hazards and home values are also joined at the county-year grain, which has no skew,
so the spine, which may be heavily skewed toward one county, is joined only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH, COUNTY_YEAR
from hearthcast.functions.months import month_index
from hearthcast.functions.numbers import nan_to_null
from hearthcast.operators import prices
from hearthcast.operators.climate import packed_measure, compute_sea_level_changes
from hearthcast.operators.hazards import build_hazard_features
from hearthcast.operators.monthly import pack_months, select_month_values, unpack_months
from hearthcast.operators.relational import lookup_join
from hearthcast.sources.catalog import Sources
from hearthcast.sources.schemas import (
    HAZARD_FEATURES,
    SEA_LEVEL,
    SOURCE_BY_MEASURE,
    TARGET,
)
from hearthcast.sources.tables import collect_distinct_years

_JOINED_MEASURES = ["max_temp_f", "min_temp_f", "precip_inches"]


def select_spine_columns(avg_temperature: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, the county-month key and ``avg_temp_f`` (NaN as null)."""
    reading = nan_to_null("avg_temp_f").alias("avg_temp_f")
    return avg_temperature.select(*extra_cols, *COUNTY_MONTH, reading)


@dataclass(frozen=True)
class Lookups:
    """Lookup tables that enrich the spine: packed measures, hazards and home value series."""

    monthly: Mapping[str, DataFrame]
    hazards: DataFrame | None = None
    series: DataFrame | None = None
    are_stored: bool = False

    @classmethod
    def of(cls, sources: Sources) -> "Lookups":
        """Build lookups from the panel sources present in ``sources``."""
        measures = [
            measure
            for measure in _JOINED_MEASURES
            if SOURCE_BY_MEASURE[measure] in sources
        ]
        risks = sources.get("risk_counties")
        home_values = sources.get("home_values")
        return cls(
            monthly={measure: packed_measure(sources, measure) for measure in measures},
            hazards=None if risks is None else build_hazard_features(risks),
            series=(
                None
                if home_values is None
                else prices.select_county_series(
                    prices.build_region_series(home_values)
                )
            ),
        )

    @property
    def columns(self) -> list[str]:
        """The panel columns provided by the lookups, in output order."""
        hazard_cols = [] if self.hazards is None else HAZARD_FEATURES
        target_cols = [] if self.series is None else [TARGET]
        return [*self.monthly, *hazard_cols, *target_cols]

    def complete(self, avg_temperature: DataFrame, *extra_cols: str) -> DataFrame:
        """Enrich each spine row with the lookup columns, which are null where unmatched."""
        spine = select_spine_columns(avg_temperature, *extra_cols)
        county_years = spine.select(*COUNTY_YEAR).filter("fips IS NOT NULL").distinct()
        # Join the county-level lookups first, so rows are shuffled while they are still narrow.
        features = self._join_monthly(self._join_counties(county_years))
        joined = lookup_join(
            spine, features, COUNTY_YEAR, store_lookup=not self.are_stored
        )
        panel = select_month_values(joined, self.monthly)
        return self._with_target(panel).select(*spine.columns, *self.columns)

    def complete_in_own_years(
        self, avg_temperature: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Like ``complete``, for input spanning few years: filter the lookups to those years."""
        return self.in_years(collect_distinct_years(avg_temperature)).complete(
            avg_temperature, *extra_cols
        )

    def complete_histories(self, packed_spine: DataFrame) -> DataFrame:
        """Return one panel row per county-month of a packed spine, partitioned by county."""
        features = self._join_counties(
            self._join_monthly(packed_spine).repartition("fips")
        )
        panel = unpack_months(features, ["avg_temp_f", *self.monthly])
        return self._with_target(panel).select(
            *COUNTY_MONTH, "avg_temp_f", *self.columns
        )

    def in_years(self, years: Sequence[int]) -> "Lookups":
        """Filter lookups with a ``year`` column to ``years``. The predicate is pushed down."""
        predicate = F.col("year").isin(*years)
        return self._each(
            lambda df: df.filter(predicate) if "year" in df.columns else df
        )

    def in_counties(self, counties: Sequence[int]) -> "Lookups":
        """Filter the lookups to a small set of counties."""
        predicate = F.col("fips").isin(*counties)
        return self._each(lambda df: df.filter(predicate))

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookups":
        return replace(
            self,
            monthly={column: transform(df) for column, df in self.monthly.items()},
            hazards=None if self.hazards is None else transform(self.hazards),
            series=None if self.series is None else transform(self.series),
        )

    def _join_counties(self, county_years: DataFrame) -> DataFrame:
        if self.hazards is not None:
            county_years = county_years.join(self.hazards.hint("merge"), "fips", "left")
        if self.series is not None:
            county_years = prices.slice_to_year(
                prices.join_series(county_years, self.series, "fips")
            )
        return county_years

    def _join_monthly(self, county_years: DataFrame) -> DataFrame:
        # Packing co-partitions all sides by county and year, so the merge join needs no shuffle.
        for packed in self.monthly.values():
            lookup = packed.drop("months_seen").hint("merge")
            county_years = county_years.join(lookup, COUNTY_YEAR, "left")
        return county_years

    def _with_target(self, df: DataFrame) -> DataFrame:
        if self.series is None:
            return df
        return df.withColumn(TARGET, prices.change_at(month_index()))


def build_panel(sources: Sources, *extra_cols: str) -> DataFrame:
    """Build the feature panel. Only the spine is required; absent sources add no columns."""
    return Lookups.of(sources).complete(sources["avg_temperature"], *extra_cols)


def build_county_histories(sources: Sources) -> DataFrame:
    """Build the panel with one row per county-month, averaging duplicate readings.

    The result is partitioned by county, so per-county windows need no further shuffle.
    """
    return Lookups.of(sources).complete_histories(packed_measure(sources, "avg_temp_f"))


def build_panel_with_sea_level(sources: Sources, gauges: DataFrame) -> DataFrame:
    """Build the panel with ``sea_level_change``, null where a county has no measurement."""
    lookups = Lookups.of(sources)
    changes = pack_months(compute_sea_level_changes(gauges), SEA_LEVEL, "max")
    lookups = replace(lookups, monthly={**lookups.monthly, SEA_LEVEL: changes})
    return lookups.complete(sources["avg_temperature"])
