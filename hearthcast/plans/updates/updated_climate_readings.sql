WITH latest AS ${latest_climate_updates}
SELECT measure, fips, year, month, reading, false AS is_update
FROM ${climate_readings} ANTI JOIN latest USING (measure, fips, year, month)
UNION ALL
SELECT *, true FROM latest
