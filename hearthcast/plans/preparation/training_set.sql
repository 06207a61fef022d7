WITH fitted AS MATERIALIZED ${feature_statistics},
scaled AS (
    SELECT *, (SELECT list(train_mean ORDER BY position) FROM fitted) AS means,
           (SELECT list(train_scale ORDER BY position) FROM fitted) AS scales
    FROM ${split_features}
)
SELECT fips, year, month, side,
       (avg_temp_f - means[1]) / scales[1] AS z_avg_temp_f,
       (max_temp_f - means[2]) / scales[2] AS z_max_temp_f,
       (min_temp_f - means[3]) / scales[3] AS z_min_temp_f,
       (precip_inches - means[4]) / scales[4] AS z_precip_inches,
       (sea_level_change - means[5]) / scales[5] AS z_sea_level_change,
       (total_events - means[6]) / scales[6] AS z_total_events,
       (drought_severity - means[7]) / scales[7] AS z_drought_severity,
       (flood_risk_score - means[8]) / scales[8] AS z_flood_risk_score,
       price_change
FROM scaled
