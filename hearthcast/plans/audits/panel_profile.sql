SELECT year, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       min(cell) AS min_value, max(cell) AS max_value,
       avg(cell) AS mean_value, stddev_pop(cell) AS std_value
FROM ${feature_panel}
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (fips, year, month))))
GROUP BY year, column_name
