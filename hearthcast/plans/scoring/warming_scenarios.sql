WITH cases AS (
    SELECT fips, epoch, warming_f,
           [inputs[i] + IF(i <= 3, warming_f, 0) FOR i IN range(1, 9)] AS inputs
    FROM (SELECT *, unnest([0, 1, 2, 4]) AS warming_f FROM ${latest_network_inputs})
    WHERE fips IS NOT NULL
)
SELECT fips, warming_f, count(*) AS n_rows,
       first(avg(prediction)) OVER (PARTITION BY fips ORDER BY warming_f) AS base_prediction,
       avg(prediction) AS scenario_prediction,
       scenario_prediction - base_prediction AS effect
FROM ${network_outputs}
GROUP BY fips, warming_f
QUALIFY warming_f > 0
