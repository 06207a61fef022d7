SELECT fips, year, month, avg(avg_temp_f) AS avg_temp_f,
       max_temp_f, min_temp_f, precip_inches, price_change
FROM ${feature_panel}
WHERE fips IS NOT NULL
GROUP BY ALL
