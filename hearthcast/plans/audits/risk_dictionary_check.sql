WITH documented AS (
    SELECT lower(trim(field_name, ' ')) AS field, count(*) AS n_entries,
           last(field_type ORDER BY sort_no) AS documented_type
    FROM risk_dictionary GROUP BY ALL
),
delivered AS (
    SELECT column_name AS field, n_missing,
           CASE data_type WHEN 'VARCHAR' THEN 'String' WHEN 'BIGINT' THEN 'Integer' ELSE 'Double' END
               AS actual_type
    FROM ${source_catalog} JOIN information_schema.columns USING (column_name)
    WHERE source_name = 'risk_counties' AND table_name = source_name
)
SELECT field, coalesce(n_entries, 0) AS n_entries, documented_type, actual_type, n_missing,
       CASE WHEN documented.field IS NULL THEN 'undocumented'
            WHEN delivered.field IS NULL THEN 'not_delivered'
            WHEN documented_type = actual_type THEN 'ok'
            ELSE 'type_differs' END AS status
FROM documented FULL JOIN delivered USING (field)
