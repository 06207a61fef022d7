SELECT source_name, file_name, count(*) AS n_lines,
       count(*) FILTER (verdict = 'skipped') AS n_skipped,
       count(*) FILTER (verdict = 'good') AS n_good,
       count(*) FILTER (verdict = 'bad_field_count') AS n_bad_field_count,
       count(*) FILTER (verdict = 'bad_key') AS n_bad_key,
       count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       min(line_no) FILTER (verdict LIKE 'bad%') AS first_bad_line
FROM ${csv_line_verdicts}
GROUP BY ALL
