WITH counties AS (
    SELECT trend_f_per_decade AS trend, appreciation,
           5 * (row_number() OVER (ORDER BY round(trend, 9), fips) - 1) // count(*) OVER () + 1
               AS quintile
    FROM ${county_warming_trends}
    JOIN (SELECT fips, avg(price_change) AS appreciation FROM ${county_price_changes} GROUP BY fips)
        USING (fips)
)
SELECT quintile::INT AS quintile, count(*) AS n_counties,
       min(trend) AS min_trend, max(trend) AS max_trend, avg(trend) AS mean_trend,
       avg(appreciation) AS mean_appreciation, median(appreciation) AS median_appreciation
FROM counties
GROUP BY quintile
