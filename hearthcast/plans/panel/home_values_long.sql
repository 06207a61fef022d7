SELECT regionid, statecodefips * 1000 + municipalcodefips AS fips,
       split_part(month_column, '_', 2)::INT AS year,
       split_part(month_column, '_', 3)::INT AS month,
       IF(isfinite(cell), cell, NULL) AS home_value
FROM home_values UNPIVOT INCLUDE NULLS (cell FOR month_column IN (COLUMNS('^v_')))
