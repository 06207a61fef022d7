SELECT fips, year, count(*)::INT AS n_months, avg(avg_temp_f) AS mean_temp_f,
       max(max_temp_f) AS highest_temp_f, min(min_temp_f) AS lowest_temp_f,
       sum(precip_inches) AS precip_inches, count(price_change)::INT AS price_months,
       IF(price_months = 12, 100 * (product(1 + price_change / 100) - 1), NULL) AS price_growth_pct
FROM ${county_month_panel}
GROUP BY fips, year
