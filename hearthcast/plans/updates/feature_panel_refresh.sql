-- The panel's rules, applied afresh to the updated sources.
WITH county_values AS (
    SELECT fips, month_end, home_value
    FROM ${home_values_upsert} JOIN ${county_fips_keys} USING (regionid)
    WHERE is_chosen
),
changes AS (
    SELECT later.fips, year(later.month_end)::INT AS year, month(later.month_end)::INT AS month,
           (later.home_value - earlier.home_value) / nullif(earlier.home_value, 0) * 100
               AS price_change
    FROM county_values AS later
    JOIN county_values AS earlier
      ON later.fips = earlier.fips AND later.month_end = last_day(earlier.month_end + 1)
)
SELECT fips, year, month, reading AS avg_temp_f, max_temp_f, min_temp_f, precip_inches,
       total_events, drought_severity, flood_risk_score, price_change
FROM ${updated_climate_readings}
LEFT JOIN ${climate_upsert} USING (fips, year, month)
LEFT JOIN ${county_hazard_features} USING (fips)
LEFT JOIN changes USING (fips, year, month)
WHERE measure = 'avg_temp_f'
