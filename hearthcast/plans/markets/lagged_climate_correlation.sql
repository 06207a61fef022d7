WITH months AS ${county_month_panel},
anomalies AS (
    SELECT fips, year * 12 + month AS period, measure,
           reading - avg(reading) OVER (PARTITION BY fips, month, measure) AS anomaly
    FROM months UNPIVOT (reading FOR measure IN (avg_temp_f, max_temp_f, min_temp_f, precip_inches))
),
pairs AS (
    SELECT measure, (year * 12 + month - period)::INT AS lag_months, anomaly, price_change
    FROM months JOIN anomalies USING (fips)
    WHERE price_change IS NOT NULL AND lag_months BETWEEN 0 AND 12
),
report AS (
    SELECT measure, unnest(range(13))::INT AS lag_months
    FROM (SELECT unnest(['avg_temp_f', 'max_temp_f', 'min_temp_f', 'precip_inches']) AS measure)
)
SELECT measure, lag_months, count(anomaly) AS n_pairs,
       IF(min(anomaly) < max(anomaly) AND min(price_change) < max(price_change),
          corr(anomaly, price_change), NULL) AS correlation
FROM report LEFT JOIN pairs USING (measure, lag_months)
GROUP BY measure, lag_months
