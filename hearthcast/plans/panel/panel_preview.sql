SELECT row_number() OVER (
           ORDER BY fips NULLS LAST, year, month, avg_temp_f NULLS LAST
       )::INT AS position,
       *, count(*) OVER () AS total_rows
FROM ${feature_panel}
QUALIFY position <= 20
