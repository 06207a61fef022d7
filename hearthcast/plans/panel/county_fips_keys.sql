SELECT regionid, fips, printf('%05d', fips) AS fips_text,
       count(fips) OVER county AS n_regions,
       fips IS NOT NULL AND regionid = max(regionid) OVER county AS is_chosen
FROM (SELECT regionid, statecodefips * 1000 + municipalcodefips AS fips FROM home_values)
WINDOW county AS (PARTITION BY fips)
