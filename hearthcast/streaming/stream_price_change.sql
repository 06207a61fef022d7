WITH current_values AS ${home_values_upsert},
touched AS (
    SELECT regionid, month_end FROM home_value_updates
    UNION
    SELECT regionid, last_day(month_end + 1) FROM home_value_updates
),
previous_values AS (
    SELECT regionid, last_day(month_end + 1) AS month_end, home_value AS previous_value
    FROM current_values
)
SELECT regionid, year(month_end)::INT AS year, month(month_end)::INT AS month,
       home_value, previous_value,
       (home_value - previous_value) / nullif(previous_value, 0) * 100 AS price_change
FROM touched
LEFT JOIN current_values USING (regionid, month_end)
LEFT JOIN previous_values USING (regionid, month_end)
