WITH weighted AS (
    SELECT fips, year, month, price_change, population
    FROM ${county_price_changes} JOIN ${newest_risk_rows} USING (fips)
    WHERE population > 0
),
areas AS (
    SELECT level, state_code, year, month, count(*) AS n_counties,
           sum(population)::BIGINT AS population,
           weighted_avg(price_change, population) AS price_change
    FROM (SELECT 'state' AS level, fips // 1000 AS state_code, * FROM weighted
          UNION ALL SELECT 'nation', 0, * FROM weighted)
    GROUP BY level, state_code, year, month
)
SELECT *, 100 * product(1 + price_change / 100)
              OVER (PARTITION BY level, state_code ORDER BY year, month) AS price_index
FROM areas
