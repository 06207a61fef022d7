"""Feature preparation: drop unlabelled rows, split into train/val, impute and standardise."""

from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.functions.numbers import has_value, nan_to_null
from hearthcast.functions.statistics import center_and_scale
from hearthcast.operators.percentiles import exact_percentiles
from hearthcast.sources.schemas import (
    HAZARD_FEATURES,
    MEASURES,
    PANEL_FEATURES,
    SEA_LEVEL,
    TARGET,
    require_columns,
)
from hearthcast.sources.tables import (
    materialize,
    read_table,
    create_small_dataframe,
    temporarily_stored,
    write_partitioned,
    write_table,
)

# Network input features, in order.
FEATURES = [*MEASURES, SEA_LEVEL, *HAZARD_FEATURES]
SCALED_FEATURES = [f"z_{feature}" for feature in FEATURES]

SEED = 42
VALIDATION_SHARE = Fraction(1, 5)

_SPLIT_BUCKETS = 10_000
_STATISTICS_SCHEMA = (
    "feature string, position int, n_missing bigint, "
    "median double, train_mean double, train_scale double"
)
_TRAINING_SET_SCHEMA = "fips bigint, year int, month int, side string, " + ", ".join(
    f"{column} double" for column in [*SCALED_FEATURES, TARGET]
)


def with_features(panel: DataFrame) -> DataFrame:
    """Return the panel with all eight features as doubles. An absent sea-level column becomes 0."""
    require_columns("the panel", panel.columns, PANEL_FEATURES)
    return panel.withColumns(
        {f: nan_to_null(f) if f in panel.columns else F.lit(0.0) for f in FEATURES}
    )


def labelled_rows(panel: DataFrame) -> DataFrame:
    """Return the panel rows that have a target, with all eight features."""
    return with_features(panel.filter(has_value(TARGET)))


def assign_split() -> Column:
    """Assign each row to ``train`` or ``val`` by hashing its county-month key.

    Hashing needs no sort or count, prevents duplicates from leaking across splits, and keeps
    assignments stable as the panel grows.
    """
    digest = F.md5(F.concat_ws("|", *COUNTY_MONTH, F.lit(SEED)))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % _SPLIT_BUCKETS
    return F.when(bucket < int(VALIDATION_SHARE * _SPLIT_BUCKETS), "val").otherwise(
        "train"
    )


def _split_rows(panel: DataFrame) -> DataFrame:
    return labelled_rows(panel).withColumn("side", assign_split())


def fit_medians(df: DataFrame) -> list[float]:
    """Compute the exact median of each feature, defaulting to 0 for all-null features."""
    values = df.select(F.posexplode(F.array(*FEATURES)).alias("position", "value"))
    medians = exact_percentiles(values, "position", "value", [0.5], are_rounded=True)
    return [medians.get(position, [0.0])[0] for position in range(len(FEATURES))]


def impute_features(fill_values: list[float]) -> dict[str, Column]:
    """Return an expression per feature that replaces nulls with its fill value."""
    return {
        f: F.coalesce(f, F.lit(fill))
        for f, fill in zip(FEATURES, fill_values, strict=True)
    }


@dataclass(frozen=True)
class Scaling:
    """Per-feature imputation and standardisation parameters: fill value, center and scale."""

    fills: list[float]
    centers: list[float]
    spreads: list[float]

    def standardised(
        self, overrides: Mapping[str, Column] | None = None
    ) -> list[Column]:
        """Impute and scale the features. ``overrides`` replaces imputed features before scaling."""
        values = impute_features(self.fills) | dict(overrides or {})
        params = zip(FEATURES, self.centers, self.spreads, strict=True)
        return [(values[feature] - center) / scale for feature, center, scale in params]

    @classmethod
    def from_statistics(cls, statistics: DataFrame) -> "Scaling":
        rows = sorted(statistics.collect(), key=lambda row: row.position)
        return cls(
            *([row[c] for row in rows] for c in ("median", "train_mean", "train_scale"))
        )


def fit_statistics(split_df: DataFrame, medians_from_train: bool = False) -> DataFrame:
    """Return one row per feature with its median and the mean and scale of imputed training rows.

    Medians are computed over both splits unless ``medians_from_train`` excludes validation rows.
    """
    is_train = F.col("side") == "train"
    medians = fit_medians(split_df.filter(is_train) if medians_from_train else split_df)
    n_missing, train_stats = split_df.agg(
        F.array(*(F.count_if(F.isnull(feature)) for feature in FEATURES)),
        F.array(
            *(
                center_and_scale(F.when(is_train, v))
                for v in impute_features(medians).values()
            )
        ),
    ).head()
    rows = [
        (f, i + 1, n_missing[i], medians[i], *train_stats[i])
        for i, f in enumerate(FEATURES)
    ]
    return create_small_dataframe(split_df.sparkSession, rows, _STATISTICS_SCHEMA)


@dataclass(frozen=True)
class TrainingSet:
    """Standardised training and validation rows, with the statistics used to transform them."""

    rows: DataFrame
    statistics: DataFrame

    @classmethod
    def prepare(
        cls, panel: DataFrame, medians_from_train: bool = False, is_stored: bool = False
    ) -> "TrainingSet":
        """Build a training set, materializing rows for reuse unless the panel is already stored."""
        split_df = _split_rows(panel)
        return cls.of(
            split_df if is_stored else materialize(split_df), medians_from_train
        )

    @classmethod
    def of(cls, split_df: DataFrame, medians_from_train: bool = False) -> "TrainingSet":
        statistics = fit_statistics(split_df, medians_from_train)
        scaled_columns = Scaling.from_statistics(statistics).standardised()
        scaled_df = split_df.withColumns(
            dict(zip(SCALED_FEATURES, scaled_columns, strict=True))
        )
        return cls(
            scaled_df.select(*COUNTY_MONTH, "side", *SCALED_FEATURES, TARGET),
            statistics,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrainingSet":
        return cls(
            read_table(spark, f"{folder}/training_set", _TRAINING_SET_SCHEMA),
            read_table(spark, f"{folder}/feature_statistics", _STATISTICS_SCHEMA),
        )

    def store(self, folder: str) -> None:
        """Write ``training_set``, partitioned by ``side``, and ``feature_statistics``."""
        self.store_statistics(folder)
        write_partitioned(self.rows, f"{folder}/training_set", "side")

    def store_statistics(self, folder: str) -> DataFrame:
        return write_table(self.statistics.coalesce(1), f"{folder}/feature_statistics")

    @cached_property
    def scaling(self) -> Scaling:
        return Scaling.from_statistics(self.statistics)

    def side(self, split_name: str) -> DataFrame:
        return self.rows.filter(F.col("side") == split_name)


def write_training_set(panel: DataFrame, folder: str, is_stored: bool = False) -> None:
    """Prepare and write the training set, cleaning up any temporary copy of the panel."""
    storage_context = nullcontext if is_stored else temporarily_stored
    with storage_context(_split_rows(panel)) as split_df:
        TrainingSet.of(split_df).store(folder)
