WITH levels AS (
    SELECT fips, year, month, avg(sea_level_mm) AS level
    FROM sea_level WHERE fips IS NOT NULL AND isfinite(sea_level_mm) GROUP BY ALL
),
coasts AS (
    SELECT fips, count(level)::INT AS n_years,
           IF(count(level) > 1, regr_slope(level, year), NULL) AS rise_mm_per_year
    FROM (SELECT fips, year, IF(count(*) = 12, avg(level), NULL) AS level FROM levels GROUP BY ALL)
    GROUP BY fips
),
changes AS (SELECT *, fips // 1000 AS state FROM ${county_price_changes}),
inland AS (
    SELECT state, year, month, avg(price_change) AS mean_change
    FROM changes WHERE fips NOT IN (SELECT fips FROM coasts) GROUP BY ALL
),
gaps AS (
    SELECT fips, count(*) AS n_months, avg(price_change) AS coastal_change,
           avg(mean_change) AS inland_change
    FROM changes JOIN inland USING (state, year, month) GROUP BY fips
)
SELECT fips, n_years, rise_mm_per_year, coalesce(n_months, 0)::INT AS n_months,
       coastal_change, inland_change, coastal_change - inland_change AS price_gap
FROM coasts LEFT JOIN gaps USING (fips)
