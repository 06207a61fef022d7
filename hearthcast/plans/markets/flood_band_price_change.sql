SELECT CASE WHEN flood_risk_score IS NULL THEN 0
            WHEN flood_risk_score < 20 THEN 1
            WHEN flood_risk_score < 40 THEN 2
            WHEN flood_risk_score < 60 THEN 3
            WHEN flood_risk_score < 80 THEN 4
            ELSE 5 END AS flood_band,
       year, count(DISTINCT fips) AS n_counties, count(*) AS n_changes,
       avg(price_change) AS mean_change,
       quantile_cont(price_change, 0.1) AS p10_change,
       quantile_cont(price_change, 0.5) AS median_change,
       quantile_cont(price_change, 0.9) AS p90_change
FROM ${county_price_changes} LEFT JOIN ${county_hazard_features} USING (fips)
GROUP BY flood_band, year
