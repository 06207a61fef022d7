WITH months AS ${monthly_temperatures},
normals AS (
    SELECT fips, month, avg(temp_f) AS normal_f
    FROM months WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL
)
SELECT fips, year, month, temp_f, normal_f, temp_f - normal_f AS anomaly_f,
       avg(anomaly_f) OVER last_twelve AS trailing_anomaly_f,
       (count(anomaly_f) OVER last_twelve)::INT AS trailing_months
FROM months LEFT JOIN normals USING (fips, month)
WINDOW last_twelve AS (PARTITION BY fips ORDER BY year * 12 + month RANGE 11 PRECEDING)
