WITH features AS (
    SELECT feature, position::INT AS position
    FROM unnest(['avg_temp_f', 'max_temp_f', 'min_temp_f', 'precip_inches', 'sea_level_change',
                 'total_events', 'drought_severity', 'flood_risk_score'])
         WITH ORDINALITY AS listed (feature, position)
),
unfilled AS (
    SELECT feature, count(*) - count(cell) AS n_missing, median(cell) AS median
    FROM (SELECT * EXCLUDE (fips, year, month), 0 AS sea_level_change FROM ${labelled_panel})
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (price_change))))
    GROUP BY feature
),
trained AS (
    SELECT feature, IF(min(cell) = max(cell), min(cell), avg(cell)) AS train_mean,
           IF(min(cell) = max(cell), 1, stddev_pop(cell)) AS train_scale
    FROM ${split_features}
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (fips, year, month, side))))
    WHERE side = 'train'
    GROUP BY feature
)
SELECT feature, position, coalesce(n_missing, 0) AS n_missing, coalesce(median, 0) AS median,
       coalesce(train_mean, 0) AS train_mean, coalesce(train_scale, 1) AS train_scale
FROM features LEFT JOIN unfilled USING (feature) LEFT JOIN trained USING (feature)
