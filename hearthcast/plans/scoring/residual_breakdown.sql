SELECT coalesce(state, -1) AS state_code, coalesce(year, -1) AS year, count(*) AS n_rows,
       avg(residual) AS bias, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
       IF(count(DISTINCT price_change) > 1, 1 - avg(residual ** 2) / var_pop(price_change), NULL)
           AS r2
FROM (
    SELECT *, fips // 1000 AS state, prediction - price_change AS residual
    FROM ${checkpoint_scores} WHERE price_change IS NOT NULL
)
GROUP BY CUBE (state, year)
HAVING count(*) > 0
