SELECT regionid, fips, year, month,
       (home_value - lag(home_value) OVER region) / nullif(lag(home_value) OVER region, 0) * 100
           AS price_change
FROM ${home_values_long}
WINDOW region AS (PARTITION BY regionid ORDER BY year, month)
QUALIFY row_number() OVER region > 1
