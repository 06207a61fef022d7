SELECT DISTINCT * REPLACE (IF(isfinite(reading), reading, NULL) AS reading)
FROM climate_updates
WHERE fips IS NOT NULL AND measure IN ('avg_temp_f', 'max_temp_f', 'min_temp_f', 'precip_inches')
