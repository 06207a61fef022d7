WITH lines AS ${csv_line_fields},
headers AS (
    SELECT source_name, line_text AS header, fields AS names
    FROM lines WHERE line_no = 1
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY line_id) = 1
),
named AS (
    SELECT source_name, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
    FROM headers
),
cells AS (
    SELECT source_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS cell
    FROM lines JOIN headers USING (source_name)
    WHERE len(fields) = len(names) AND line_text <> header
),
counts AS (
    SELECT source_name, position, column_name,
           count(cell) FILTER (cell IN ('', 'NA', 'NaN')) AS n_null,
           count(cell) FILTER (cell SIMILAR TO '-?\d+') AS n_whole,
           count(cell) FILTER (cell SIMILAR TO '-?\d+\.\d+') AS n_decimal,
           count(cell) FILTER (cell SIMILAR TO '\d{4}-\d{2}-\d{2}') AS n_date,
           count(cell) - n_null AS n_values
    FROM named LEFT JOIN cells USING (source_name, position)
    GROUP BY source_name, position, column_name
)
SELECT * EXCLUDE (n_values), n_values - n_whole - n_decimal - n_date AS n_other,
       CASE n_values
           WHEN 0 THEN 'string'
           WHEN n_whole THEN 'bigint'
           WHEN n_whole + n_decimal THEN 'double'
           WHEN n_date THEN 'date'
           ELSE 'string'
       END AS inferred_type
FROM counts
