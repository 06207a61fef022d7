SELECT line_id, source_name, wholes[1] AS fips, wholes[3]::INT AS year, wholes[4]::INT AS month,
       numbers[5] AS reading
FROM ${csv_line_verdicts}
WHERE verdict = 'good'
  AND source_name IN ('avg_temperature', 'max_temperature', 'min_temperature', 'precipitation')
