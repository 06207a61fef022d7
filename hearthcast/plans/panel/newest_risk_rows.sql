SELECT stcofips AS fips, *, count(*) OVER (PARTITION BY stcofips) AS n_source_rows
FROM risk_counties
WHERE stcofips IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stcofips ORDER BY oid_ DESC) = 1
