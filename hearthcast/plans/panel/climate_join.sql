SELECT fips, year, month, IF(isfinite(avg_temp_f), avg_temp_f, NULL) AS avg_temp_f,
       max_temp_f, min_temp_f, precip_inches
FROM avg_temperature
LEFT JOIN (
    SELECT fips, year, month, max(max_temp_f) AS max_temp_f
    FROM max_temperature WHERE isfinite(max_temp_f) GROUP BY ALL
) USING (fips, year, month)
LEFT JOIN (
    SELECT fips, year, month, min(min_temp_f) AS min_temp_f
    FROM min_temperature WHERE isfinite(min_temp_f) GROUP BY ALL
) USING (fips, year, month)
LEFT JOIN (
    SELECT fips, year, month, max(precip_inches) AS precip_inches
    FROM precipitation WHERE isfinite(precip_inches) GROUP BY ALL
) USING (fips, year, month)
