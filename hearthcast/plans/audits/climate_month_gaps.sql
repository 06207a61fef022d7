WITH observed AS (
    SELECT DISTINCT source_name, fips, make_date(year, month, 1) AS seen
    FROM ${climate_readings}
    WHERE fips IS NOT NULL AND reading IS NOT NULL
),
spans AS (
    SELECT *, lead(seen) OVER (PARTITION BY source_name, fips ORDER BY seen) AS seen_next
    FROM observed
)
SELECT source_name, fips, (seen + INTERVAL 1 MONTH)::DATE AS gap_start,
       (seen_next - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', seen, seen_next) - 1)::INT AS n_months
FROM spans
WHERE n_months > 0
