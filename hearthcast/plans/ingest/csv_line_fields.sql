SELECT *,
       [trim(IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ' ')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM csv_lines
