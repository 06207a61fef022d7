WITH marks AS (
    SELECT DISTINCT source_name AS mark, fips, year, month FROM ${climate_readings}
    UNION ALL BY NAME SELECT 'risk' AS mark, stcofips AS fips FROM risk_counties
    UNION ALL BY NAME SELECT 'homes' AS mark, fips FROM ${county_fips_keys}
    UNION ALL BY NAME SELECT 'price' AS mark, fips FROM ${county_price_changes}
    UNION ALL BY NAME SELECT 'lost' AS mark, fips FROM ${county_price_changes}
                      ANTI JOIN avg_temperature USING (fips, year, month)
)
SELECT fips,
       count(*) FILTER (mark = 'avg_temperature') AS avg_months,
       count(*) FILTER (mark = 'max_temperature') AS max_months,
       count(*) FILTER (mark = 'min_temperature') AS min_months,
       count(*) FILTER (mark = 'precipitation') AS precip_months,
       bool_or(mark = 'risk') AS has_risk,
       bool_or(mark = 'homes') AS has_home_values,
       count(*) FILTER (mark = 'price') AS price_months,
       count(*) FILTER (mark = 'lost') AS lost_price_months
FROM marks
WHERE fips IS NOT NULL
GROUP BY fips
