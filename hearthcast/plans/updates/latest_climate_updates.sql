SELECT measure, fips, year, month, reading
FROM ${usable_climate_updates}
QUALIFY row_number() OVER (
    PARTITION BY measure, fips, year, month ORDER BY issued_at DESC, update_id DESC
) = 1
