SELECT fips, year, month, avg(avg_temp_f) AS temp_f
FROM avg_temperature
WHERE fips IS NOT NULL AND isfinite(avg_temp_f)
GROUP BY ALL
