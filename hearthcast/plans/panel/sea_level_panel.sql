WITH levels AS (
    SELECT fips, year, month, avg(sea_level_mm) AS level
    FROM sea_level WHERE isfinite(sea_level_mm) GROUP BY ALL
),
changes AS (
    SELECT later.fips, later.year, later.month, later.level - earlier.level AS sea_level_change
    FROM levels AS later
    JOIN levels AS earlier
      ON later.fips = earlier.fips
     AND later.year * 12 + later.month = earlier.year * 12 + earlier.month + 1
)
SELECT fips, year, month, avg_temp_f, max_temp_f, min_temp_f, precip_inches, sea_level_change,
       total_events, drought_severity, flood_risk_score, price_change
FROM ${feature_panel} LEFT JOIN changes USING (fips, year, month)
