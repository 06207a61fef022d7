WITH readings AS (FROM ${climate_readings} WHERE measure <> 'precip_inches'),
typical AS (
    SELECT measure, fips, month, round(median(resolved), 6) AS typical_f
    FROM (
        SELECT measure, fips, year, month,
               CASE measure WHEN 'max_temp_f' THEN max(reading)
                            WHEN 'min_temp_f' THEN min(reading)
                            ELSE avg(reading) END AS resolved
        FROM readings GROUP BY measure, fips, year, month
    )
    GROUP BY measure, fips, month
)
SELECT source_name, fips, year, month, reading, typical_f, count(*) AS n_rows,
       IF(abs(reading * 9 / 5 + 32 - typical_f) <= 15, 'celsius', 'outlier') AS verdict,
       IF(verdict = 'celsius', reading * 9 / 5 + 32, NULL) AS repaired_f
FROM readings JOIN typical USING (measure, fips, month)
WHERE abs(reading - typical_f) > 15
GROUP BY source_name, fips, year, month, reading, typical_f
