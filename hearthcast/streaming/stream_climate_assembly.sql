SELECT fips, year, month,
       any_value(reading) FILTER (measure = 'avg_temp_f') AS avg_temp_f,
       any_value(reading) FILTER (measure = 'max_temp_f') AS max_temp_f,
       any_value(reading) FILTER (measure = 'min_temp_f') AS min_temp_f,
       any_value(reading) FILTER (measure = 'precip_inches') AS precip_inches,
       count(*)::INT AS n_measures, count(reading) = 4 AS is_complete
FROM ${latest_climate_updates}
GROUP BY ALL
