SELECT line_id, wholes[1] AS oid_, wholes[9] AS fips, texts[6] AS county,
       numbers[39:56] AS event_counts, numbers[57] AS drgt_afreq, numbers[58] AS rfld_risks
FROM ${csv_line_verdicts}
WHERE verdict = 'good' AND source_name = 'risk_counties'
