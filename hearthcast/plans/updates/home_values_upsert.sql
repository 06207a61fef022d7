SELECT regionid, last_day(make_date(year, month, 1)) AS month_end,
       IF(update_id IS NULL, original.home_value, latest.home_value) AS home_value, update_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN original.regionid IS NULL THEN 'inserted'
            ELSE 'updated' END AS status
FROM ${home_values_long} AS original
FULL JOIN ${latest_home_values} AS latest USING (regionid, year, month)
