SELECT year,
       IF(row_number() OVER (ORDER BY year) <= count(*) OVER () // 2, 1, 2) AS run_no,
       count(*) AS n_rows, count(DISTINCT fips) AS n_counties,
       count(price_change) AS n_with_target, avg(price_change) AS mean_price_change
FROM ${feature_panel}
GROUP BY year
