SELECT fips, year, month, price_change
FROM ${price_change_monthly}
WHERE price_change IS NOT NULL
  AND regionid IN (SELECT regionid FROM ${county_fips_keys} WHERE is_chosen)
