SELECT * REPLACE (IF(isfinite(reading), reading, NULL) AS reading)
FROM (
    SELECT 'avg_temperature', 'avg_temp_f', fips, year, month, avg_temp_f FROM avg_temperature
    UNION ALL
    SELECT 'max_temperature', 'max_temp_f', fips, year, month, max_temp_f FROM max_temperature
    UNION ALL
    SELECT 'min_temperature', 'min_temp_f', fips, year, month, min_temp_f FROM min_temperature
    UNION ALL
    SELECT 'precipitation', 'precip_inches', fips, year, month, precip_inches FROM precipitation
) AS readings (source_name, measure, fips, year, month, reading)
