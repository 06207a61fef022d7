WITH means AS (
    SELECT fips, measure, month, avg(reading) AS mean
    FROM ${climate_readings}
    WHERE fips IS NOT NULL AND reading IS NOT NULL AND measure IN ('avg_temp_f', 'precip_inches')
    GROUP BY fips, measure, month
    QUALIFY count(*) OVER (PARTITION BY fips) = 24
),
scaled AS (
    SELECT *, IF(min(mean) OVER slot = max(mean) OVER slot, 0,
                 (mean - avg(mean) OVER slot) / stddev_pop(mean) OVER slot) AS z
    FROM means
    WINDOW slot AS (PARTITION BY measure, month)
)
SELECT fips, list(z ORDER BY measure, month) AS profile FROM scaled GROUP BY fips
