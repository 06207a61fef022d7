SELECT fips, year, month, count(*) AS n_rows, count(*) - count(reading) AS n_missing,
       avg(reading) AS mean_temp_f, min(reading) AS lowest_temp_f, max(reading) AS highest_temp_f
FROM ${climate_readings}
WHERE measure = 'avg_temp_f' AND fips IS NOT NULL
GROUP BY ALL
