SELECT column_a AS feature, count(x) AS n_rows,
       IF(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       IF(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       IF(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r2
FROM ${panel_column_pairs}
WHERE column_b = 'price_change'
GROUP BY column_a
