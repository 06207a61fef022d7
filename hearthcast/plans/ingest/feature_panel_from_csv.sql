WITH readings AS ${climate_csv_ingest},
other_readings AS (
    SELECT fips, year, month,
           max(reading) FILTER (source_name = 'max_temperature') AS max_temp_f,
           min(reading) FILTER (source_name = 'min_temperature') AS min_temp_f,
           max(reading) FILTER (source_name = 'precipitation') AS precip_inches
    FROM readings GROUP BY ALL
),
risks AS (
    SELECT * EXCLUDE (line_id) FROM ${risk_csv_ingest}
    QUALIFY row_number() OVER (PARTITION BY fips ORDER BY oid_ DESC, line_id DESC) = 1
),
homes AS (
    SELECT fips, monthly_values FROM ${home_values_csv_ingest}
    QUALIFY row_number() OVER (PARTITION BY fips ORDER BY regionid DESC, line_id DESC) = 1
),
spine AS (
    SELECT *, (year::BIGINT - 2000) * 12 + month AS slot
    FROM readings WHERE source_name = 'avg_temperature'
)
SELECT line_id, fips, year, month, reading AS avg_temp_f, max_temp_f, min_temp_f, precip_inches,
       trunc(list_reduce(
           [coalesce(n, 0) FOR n IN event_counts], lambda total, n: total + n
       ))::INT AS total_events,
       drgt_afreq AS drought_severity, rfld_risks AS flood_risk_score,
       CASE WHEN slot BETWEEN 2 AND 310 THEN
           (monthly_values[slot] - monthly_values[slot - 1])
           / nullif(monthly_values[slot - 1], 0) * 100
       END AS price_change
FROM spine
LEFT JOIN other_readings USING (fips, year, month)
LEFT JOIN risks USING (fips)
LEFT JOIN homes USING (fips)
