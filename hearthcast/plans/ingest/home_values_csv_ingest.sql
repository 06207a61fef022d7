SELECT line_id, wholes[1] AS regionid, texts[3] AS regionname, texts[7] AS metro,
       TRY(wholes[8] * 1000 + wholes[9]) AS fips, numbers[10:] AS monthly_values
FROM ${csv_line_verdicts}
WHERE verdict = 'good' AND source_name = 'home_values'
