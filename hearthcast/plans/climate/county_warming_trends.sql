WITH complete_years AS (
    SELECT fips, year, avg(temp_f) AS annual_f
    FROM ${monthly_temperatures} GROUP BY ALL HAVING count(*) = 12
)
SELECT fips, count(*)::INT AS n_years, min(year) AS first_year, max(year) AS last_year,
       avg(annual_f) AS mean_temp_f, 10 * regr_slope(annual_f, year) AS trend_f_per_decade
FROM complete_years
GROUP BY fips
HAVING count(*) >= 2
