WITH errors AS MATERIALIZED (
    SELECT year, abs(prediction - price_change) AS error
    FROM ${checkpoint_scores} WHERE price_change IS NOT NULL
),
margins AS (
    SELECT year + 1 AS year, unnest([50, 80, 95]) AS percent,
           unnest(quantile_cont(error, [0.5, 0.8, 0.95])) AS margin
    FROM errors GROUP BY errors.year
)
SELECT year, percent, margin, count(*) AS n_rows,
       100 * count(*) FILTER (error <= margin) / count(*) AS coverage
FROM errors JOIN margins USING (year)
GROUP BY year, percent, margin
