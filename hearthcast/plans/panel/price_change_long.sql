WITH latest AS ${latest_home_values},
calendar AS (
    SELECT regionid,
           unnest(generate_series(min(year * 12 + month - 1), max(year * 12 + month - 1))) AS period
    FROM latest GROUP BY regionid
)
SELECT regionid, year, month, home_value,
       (home_value - lag(home_value) OVER region) / nullif(lag(home_value) OVER region, 0) * 100
           AS price_change
FROM (SELECT regionid, (period // 12)::INT AS year, (period % 12 + 1)::INT AS month FROM calendar)
LEFT JOIN latest USING (regionid, year, month)
WINDOW region AS (PARTITION BY regionid ORDER BY year, month)
