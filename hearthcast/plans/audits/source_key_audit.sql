WITH keys (source_name, key) AS (
    SELECT source_name, fips || '-' || year || '-' || month FROM ${climate_readings}
    UNION ALL SELECT 'risk_counties', stcofips::VARCHAR FROM risk_counties
    UNION ALL SELECT 'home_values', fips::VARCHAR FROM ${county_fips_keys}
),
counted AS (SELECT *, count(key) OVER (PARTITION BY source_name, key) AS n FROM keys),
audited AS (
    SELECT unnest(['avg_temperature', 'max_temperature', 'min_temperature', 'precipitation',
                   'risk_counties', 'home_values']) AS source_name
)
SELECT source_name, count(n) AS n_rows, count(n) - count(key) AS n_null_key,
       count(DISTINCT key) AS n_keys, count(DISTINCT key) FILTER (n > 1) AS n_repeated_keys,
       count(key) - n_keys AS n_surplus_rows, coalesce(max(n), 0) AS max_rows_per_key,
       n_null_key = 0 AND n_repeated_keys = 0 AS passed
FROM audited LEFT JOIN counted USING (source_name)
GROUP BY source_name
