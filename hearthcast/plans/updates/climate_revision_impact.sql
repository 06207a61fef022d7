WITH delivered AS (
    SELECT measure, fips, year, month,
           CASE measure WHEN 'avg_temp_f' THEN avg(reading)
                        WHEN 'min_temp_f' THEN min(reading)
                        ELSE max(reading) END AS old
    FROM ${climate_readings}
    GROUP BY measure, fips, year, month
)
SELECT year, measure, count(*) AS n_updated,
       count(reading) FILTER (old IS NULL) AS n_added,
       count(old) FILTER (reading IS NULL) AS n_withdrawn,
       count(reading - old) AS n_restated,
       avg(reading - old) AS mean_shift,
       avg(abs(reading - old)) AS mean_abs_shift,
       max(abs(reading - old)) AS max_abs_shift
FROM ${latest_climate_updates} LEFT JOIN delivered USING (measure, fips, year, month)
GROUP BY year, measure
