WITH updates AS (
    SELECT DISTINCT *, (issued_at AT TIME ZONE 'UTC')::DATE AS issue_day,
           date_diff('month', make_date(year, month, 1), issue_day) AS age
    FROM climate_updates
)
SELECT issue_day, measure, count(*) AS n_updates,
       count(*) FILTER (reading IS NULL OR NOT isfinite(reading)) AS n_withdrawn,
       count(*) FILTER (fips IS NULL) AS n_no_county,
       count(*) FILTER (age > 1) AS n_backdated,
       max(age)::INT AS max_age_months
FROM updates
GROUP BY ALL
