SELECT fips, year, month,
       avg(reading) FILTER (measure = 'avg_temp_f') AS avg_temp_f,
       max(reading) FILTER (measure = 'max_temp_f') AS max_temp_f,
       min(reading) FILTER (measure = 'min_temp_f') AS min_temp_f,
       max(reading) FILTER (measure = 'precip_inches') AS precip_inches,
       CASE WHEN NOT bool_or(is_update) THEN 'kept'
            WHEN bool_or(in_sources) THEN 'updated'
            ELSE 'inserted' END AS status
FROM ${updated_climate_readings}
LEFT JOIN (SELECT DISTINCT fips, year, month, true AS in_sources FROM ${climate_readings})
    USING (fips, year, month)
WHERE fips IS NOT NULL
GROUP BY fips, year, month
