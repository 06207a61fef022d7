"""Incrementally updates the panel from the two update feeds, without a full rebuild.

A *patch* has one row per county-month affected by the feeds. Its ``patch`` struct holds each
revisable panel column and its version, which is null if the feeds do not update that column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.operators import revisions
from hearthcast.operators.panel import Lookups
from hearthcast.operators.prices import select_county_series, build_region_series
from hearthcast.operators.relational import lookup_join
from hearthcast.operators.revisions import PRICE_INPUTS, is_revised, version_of
from hearthcast.sources.catalog import Sources
from hearthcast.sources.schemas import MEASURES, TARGET


def _get_restated_county_changes(sources: Sources) -> DataFrame:
    """Return the restated price changes of each county's representative region."""
    series = select_county_series(build_region_series(sources["home_values"]))
    inputs = revisions.get_restated_price_inputs(sources["home_value_updates"], series)
    version = F.greatest(*map(version_of, PRICE_INPUTS))
    return revisions.with_price_change(inputs.filter("fips IS NOT NULL")).select(
        *COUNTY_MONTH, TARGET, version.alias(version_of(TARGET))
    )


def build_panel_patch(sources: Sources) -> DataFrame:
    """Build a patch from ``climate_updates`` and ``home_value_updates``."""
    readings = revisions.get_latest_climate(sources["climate_updates"])
    joined = readings.join(_get_restated_county_changes(sources), COUNTY_MONTH, "full")
    return joined.select(
        *COUNTY_MONTH, F.struct(*joined.drop(*COUNTY_MONTH).columns).alias("patch")
    )


def apply_patch(panel: DataFrame, patch: DataFrame, lookups: Lookups) -> DataFrame:
    """Apply a patch to the panel. This operation is idempotent.

    A revised average temperature replaces all rows of its county-month with one. That row may be
    new, so its other columns come from the lookups. Every other revision overwrites one column.
    """
    is_replaced = is_revised("patch.avg_temp_f")
    retained = lookup_join(panel, patch, COUNTY_MONTH).filter(~is_replaced)
    new_spine = patch.filter(is_replaced).select("*", "patch.avg_temp_f")
    combined = retained.unionByName(lookups.complete_in_own_years(new_spine, "patch"))
    update_exprs = {
        column: F.expr(
            f"IF(patch.{version_of(column)} IS NULL, {column}, patch.{column})"
        )
        for column in [*MEASURES, TARGET]
    }
    return combined.withColumns(update_exprs).drop("patch")
