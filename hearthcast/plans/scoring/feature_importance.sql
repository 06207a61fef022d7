WITH labelled AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *
    FROM ${latest_network_inputs} WHERE price_change IS NOT NULL
),
cases AS (
    SELECT row_id, epoch, price_change, masked,
           [IF(i = masked, fills[i], inputs[i]) FOR i IN range(1, 9)] AS inputs
    FROM (SELECT *, unnest(range(0, 9)) AS masked FROM labelled)
),
scored AS (
    SELECT masked, price_change, prediction,
           first(prediction) OVER (PARTITION BY row_id ORDER BY masked) AS base
    FROM ${network_outputs}
)
SELECT ['avg_temp_f', 'max_temp_f', 'min_temp_f', 'precip_inches', 'sea_level_change',
        'total_events', 'drought_severity', 'flood_risk_score'][masked] AS feature,
       avg((base - price_change) ** 2) AS base_mse,
       avg((prediction - price_change) ** 2) AS masked_mse,
       masked_mse - base_mse AS mse_increase,
       avg(abs(prediction - base)) AS mean_abs_shift
FROM range(1, 9) AS features (masked) LEFT JOIN scored USING (masked)
GROUP BY masked
