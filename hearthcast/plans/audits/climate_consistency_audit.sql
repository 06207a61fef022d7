WITH checked AS (
    SELECT fips, year, month,
           isfinite(avg_temp_f) AND avg_temp_f > max_temp_f AS avg_above_max,
           avg_temp_f < min_temp_f AS avg_below_min,
           min_temp_f > max_temp_f AS min_above_max,
           precip_inches < 0 AS negative_precip,
           date_trunc('month', date) <> make_date(year, month, 1) AS date_mismatch
    FROM avg_temperature
    JOIN (SELECT DISTINCT * EXCLUDE (avg_temp_f) FROM ${climate_join}) USING (fips, year, month)
)
SELECT fips, year, month, problem, count(*) AS n_rows
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (fips, year, month)) INTO NAME problem VALUE occurs)
WHERE occurs
GROUP BY ALL
