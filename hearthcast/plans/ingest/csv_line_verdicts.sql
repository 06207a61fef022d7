WITH texts AS (
    SELECT *, [IF(field IN ('', 'NA', 'NaN'), NULL, field) FOR field IN fields] AS texts
    FROM ${csv_line_fields}
),
typed AS (
    SELECT *,
           [IF(t SIMILAR TO '[+-]?\d+', TRY_CAST(t AS BIGINT), NULL) FOR t IN texts] AS wholes,
           [IF(t SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
               AND isfinite(TRY_CAST(t AS DOUBLE)), TRY_CAST(t AS DOUBLE), NULL)
            FOR t IN texts] AS numbers,
           CASE source_name WHEN 'home_values' THEN 319 WHEN 'risk_counties' THEN 58 ELSE 5 END
               AS width,
           CASE source_name WHEN 'home_values' THEN 10 WHEN 'risk_counties' THEN 39 ELSE 5 END
               AS first_number
    FROM texts
)
SELECT *,
       CASE
           WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
           WHEN len(fields) <> width THEN 'bad_field_count'
           WHEN CASE source_name
                    WHEN 'home_values' THEN
                        wholes[1] IS NOT NULL AND list_count(wholes[8:9]) = list_count(texts[8:9])
                    WHEN 'risk_counties' THEN
                        wholes[1] IS NOT NULL AND (texts[9] IS NULL OR wholes[9] IS NOT NULL)
                    ELSE wholes[1] IS NOT NULL AND TRY_CAST(wholes[3] AS INT) IS NOT NULL
                         AND wholes[4] BETWEEN 1 AND 12
                END IS NOT TRUE THEN 'bad_key'
           WHEN list_count(numbers[first_number:]) < list_count(texts[first_number:])
               THEN 'bad_number'
           ELSE 'good'
       END AS verdict
FROM typed
