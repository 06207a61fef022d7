-- A left join turns a row into one for each match, or leaves it single without any.
WITH maxima AS (SELECT fips, year, month, count(*) AS n_max FROM max_temperature GROUP BY ALL),
minima AS (SELECT fips, year, month, count(*) AS n_min FROM min_temperature GROUP BY ALL),
rain AS (SELECT fips, year, month, count(*) AS n_rain FROM precipitation GROUP BY ALL),
prices AS (SELECT fips, year, month, count(*) AS n_price FROM ${price_change_monthly} GROUP BY ALL),
risks AS (SELECT stcofips AS fips, count(*) AS n_risk FROM risk_counties GROUP BY ALL),
homes AS (
    SELECT statecodefips * 1000 + municipalcodefips AS fips, count(*) AS n_home
    FROM home_values GROUP BY ALL
)
SELECT fips, count(*) AS spine_rows,
       sum(coalesce(n_max, 1) * coalesce(n_min, 1) * coalesce(n_rain, 1)
           * coalesce(n_price, 1) * coalesce(n_risk, 1))::BIGINT AS joined_rows,
       coalesce(max(n_risk), 0) AS risk_rows, coalesce(max(n_home), 0) AS home_rows
FROM avg_temperature
LEFT JOIN maxima USING (fips, year, month)
LEFT JOIN minima USING (fips, year, month)
LEFT JOIN rain USING (fips, year, month)
LEFT JOIN prices USING (fips, year, month)
LEFT JOIN risks USING (fips)
LEFT JOIN homes USING (fips)
GROUP BY fips
HAVING joined_rows > spine_rows
