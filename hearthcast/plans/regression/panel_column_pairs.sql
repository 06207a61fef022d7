-- The complete value pairs of any two panel columns; one pair of nulls for columns without any.
WITH listed AS (
    SELECT *
    FROM unnest(['avg_temp_f', 'max_temp_f', 'min_temp_f', 'precip_inches', 'total_events',
                 'drought_severity', 'flood_risk_score', 'price_change'])
         WITH ORDINALITY AS listed (name, place)
),
cells AS MATERIALIZED (
    SELECT row_id, name, cell
    FROM (SELECT row_number() OVER () AS row_id, * FROM ${feature_panel})
    UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE (row_id, fips, year, month))))
),
column_pairs AS (
    SELECT a.name AS column_a, b.name AS column_b
    FROM listed AS a JOIN listed AS b ON a.place < b.place
),
value_pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.cell AS x, b.cell AS y
    FROM cells AS a JOIN cells AS b USING (row_id)
)
SELECT * FROM column_pairs LEFT JOIN value_pairs USING (column_a, column_b)
