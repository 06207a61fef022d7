SELECT column_a, column_b, count(x) AS n_rows,
       IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM ${panel_column_pairs}
GROUP BY ALL
