SELECT update_id, measure, fips, year, month,
       (row_number() OVER versions)::INT AS version, reading,
       lag(reading) OVER versions AS previous_reading,
       issued_at AS valid_from, lead(issued_at) OVER versions AS valid_to,
       lead(update_id) OVER versions IS NULL AS is_current
FROM ${usable_climate_updates}
WINDOW versions AS (PARTITION BY measure, fips, year, month ORDER BY issued_at, update_id)
