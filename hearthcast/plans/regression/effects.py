"""Estimate how price change is associated with climate and hazard features."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.statistics import correlation, is_non_constant
from hearthcast.model.fixed_effects import fit_fixed_effects
from hearthcast.model.linear import fit_with_standard_errors
from hearthcast.plans.inputs import load_county_histories, load_panel
from hearthcast.sources.schemas import PANEL_FEATURES, TARGET
from hearthcast.sources.tables import materialize, create_small_dataframe

_WEATHER_FEATURES = ["avg_temp_f", "precip_inches"]

# Two features are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and price change.

    Returns one row per column pair, computed over the panel rows where both are non-null. The
    coefficient is null if either column is constant over those rows.
    """
    columns = [*PANEL_FEATURES, TARGET]
    pairs = list(combinations(range(len(columns)), 2))
    pair_structs = ", ".join(f"struct({a} AS a, {b} AS b)" for a, b in pairs)
    correlations = (
        load_panel(spark, data_dir)
        .select(F.array(*columns).alias("values"))
        .selectExpr("values", f"inline(array({pair_structs}))")
        .selectExpr("a", "b", "values[a] AS x", "values[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n_rows"),
            correlation(F.col("x"), F.col("y")).alias("correlation"),
        )
    )
    pair_names = create_small_dataframe(
        spark,
        [(a, b, columns[a], columns[b]) for a, b in pairs],
        "a int, b int, column_a string, column_b string",
    )
    return (
        pair_names.join(correlations, ["a", "b"], "left")
        .drop("a", "b")
        .fillna({"n_rows": 0})
    )


def single_feature_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a univariate linear regression of price change on each feature.

    Each fit uses the unscaled feature and the panel rows where both values are non-null. The
    estimates are null if the feature is constant over those rows.
    """
    x, y = F.col("x"), F.col(TARGET)
    slope = F.when(
        is_non_constant(x), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) ** 2)
    )
    fits = (
        load_panel(spark, data_dir)
        .filter(y.isNotNull())
        .select(y, F.posexplode(F.array(*PANEL_FEATURES)).alias("pos", "x"))
        .filter(x.isNotNull())
        .groupBy("pos")
        .agg(
            F.count("*").alias("n_rows"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            (correlation(x, y) ** 2).alias("r2"),
        )
    )
    feature_names = create_small_dataframe(
        spark, enumerate(PANEL_FEATURES), "pos int, feature string"
    )
    return feature_names.join(fits, "pos", "left").drop("pos").fillna({"n_rows": 0})


def clustered_effect_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price change on all seven features, and report the effects with standard errors.

    The classical ``std_error`` assumes a county's months are independent, which understates
    uncertainty, especially for the hazard features. ``clustered_std_error`` and ``t_value`` are
    robust to within-county dependence. Estimates are null if the complete rows do not identify them.
    """
    columns = [*PANEL_FEATURES, TARGET]
    complete_df = load_panel(spark, data_dir).select("fips", *columns).dropna()
    estimates = fit_with_standard_errors(
        materialize(complete_df), PANEL_FEATURES, TARGET, cluster="fips"
    )
    report = create_small_dataframe(
        spark,
        [(feature, *estimates.get(feature, [None] * 3)) for feature in PANEL_FEATURES],
        "feature string, effect double, std_error double, clustered_std_error double",
    )
    return report.withColumn("t_value", F.try_divide("effect", "clustered_std_error"))


def _load_complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the county-months with non-null temperature, precipitation and price change."""
    return load_county_histories(spark, data_dir, _WEATHER_FEATURES).dropna()


def county_climate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price change on temperature and precipitation separately for each county.

    A two-feature regression has a closed form, so all counties are fitted in one aggregation.
    """
    monthly_df = _load_complete_months(spark, data_dir).selectExpr(
        "fips", "avg_temp_f AS t", "precip_inches AS p", f"{TARGET} AS y"
    )
    county_stats = monthly_df.groupBy("fips").agg(
        *(F.avg(column).alias(column) for column in "tpy"),
        *(F.covar_pop(*pair).alias(pair) for pair in ["tt", "tp", "pp", "ty", "py"]),
        (is_non_constant("t") & is_non_constant("p")).alias("both_vary"),
        # The list size is bounded by the number of months. Summing squared residuals directly
        # avoids precision loss for a near-perfect fit.
        F.collect_list(F.struct("t", "p", "y")).alias("months"),
    )
    has_unique_fit = F.expr(
        f"both_vary AND size(months) > 2 AND tp * tp < (1 - {_COLLINEARITY_TOLERANCE}) * tt * pp"
    )
    return (
        county_stats.withColumn(
            "determinant", F.when(has_unique_fit, F.expr("tt * pp - tp * tp"))
        )
        .withColumn("temp_effect", F.expr("(ty * pp - py * tp) / determinant"))
        .withColumn("precip_effect", F.expr("(py * tt - ty * tp) / determinant"))
        .withColumn("intercept", F.expr("y - temp_effect * t - precip_effect * p"))
        .selectExpr(
            "fips",
            "size(months) AS n_months",
            "intercept",
            "temp_effect",
            "precip_effect",
            """sqrt(aggregate(months, 0D, (total, m) ->
                   total + pow(intercept + temp_effect * m.t + precip_effect * m.p - m.y, 2)
               ) / size(months)) AS rmse""",
        )
    )


def two_way_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of weather on price change, with county and month fixed effects.

    The model is solved directly, so the iteration count ``rounds`` is always 1.
    """
    fit = fit_fixed_effects(
        _load_complete_months(spark, data_dir), _WEATHER_FEATURES, TARGET
    )
    return create_small_dataframe(
        spark,
        [(fit.n_rows, fit.n_counties, fit.n_periods, *fit.effects, fit.rmse, 1)],
        "n_rows bigint, n_counties bigint, n_periods bigint, "
        "temp_effect double, precip_effect double, rmse double, rounds int",
    )
