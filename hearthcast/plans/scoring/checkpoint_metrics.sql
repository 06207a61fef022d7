WITH cases AS (
    SELECT epoch, price_change, [coalesce(raw[i], fills[i]) FOR i IN range(1, 9)] AS inputs
    FROM (
        SELECT *, unnest((SELECT list(epoch) FROM model_checkpoints)) AS epoch
        FROM ${panel_inputs} WHERE price_change IS NOT NULL
    )
    JOIN model_checkpoints USING (epoch)
),
metrics AS (
    SELECT epoch, count(price_change) AS n_rows,
           avg((prediction - price_change) ** 2) AS mse, sqrt(mse) AS rmse,
           avg(abs(prediction - price_change)) AS mae,
           IF(count(DISTINCT price_change) > 1, 1 - mse / var_pop(price_change), NULL) AS r2
    FROM model_checkpoints LEFT JOIN ${network_outputs} USING (epoch)
    GROUP BY epoch
)
SELECT *, min(mse) OVER (ORDER BY epoch) AS best_mse_so_far,
       n_rows > 0 AND row_number() OVER (ORDER BY mse, epoch) = 1 AS is_best
FROM metrics
