WITH months AS (
    SELECT fips, year, month, year * 12 + month AS period, price_change,
           avg_temp_f - avg(avg_temp_f) OVER earlier_years AS temp_anomaly,
           precip_inches - avg(precip_inches) OVER earlier_years AS precip_anomaly
    FROM ${county_month_panel}
    WINDOW earlier_years AS (
        PARTITION BY fips, month ORDER BY year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT now.fips, now.year, now.month,
       avg(past.price_change) FILTER (now.period - past.period = 1) AS price_change_1m,
       avg(past.price_change) FILTER (now.period - past.period <= 3) AS price_change_3m,
       avg(past.price_change) AS price_change_12m,
       avg(past.temp_anomaly) FILTER (now.period - past.period = 1) AS temp_anomaly_1m,
       avg(past.temp_anomaly) FILTER (now.period - past.period <= 3) AS temp_anomaly_3m,
       avg(past.temp_anomaly) AS temp_anomaly_12m,
       avg(past.precip_anomaly) FILTER (now.period - past.period = 1) AS precip_anomaly_1m,
       avg(past.precip_anomaly) FILTER (now.period - past.period <= 3) AS precip_anomaly_3m,
       avg(past.precip_anomaly) AS precip_anomaly_12m,
       now.price_change
FROM months AS now
LEFT JOIN months AS past
    ON now.fips = past.fips AND past.period BETWEEN now.period - 12 AND now.period - 1
WHERE now.price_change IS NOT NULL
GROUP BY now.fips, now.year, now.month, now.price_change
