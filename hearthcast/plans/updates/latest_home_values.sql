SELECT regionid, year(month_end)::INT AS year, month(month_end)::INT AS month,
       IF(isfinite(home_value), home_value, NULL) AS home_value, update_id
FROM home_value_updates
QUALIFY row_number() OVER (
    PARTITION BY regionid, month_end ORDER BY issued_at DESC, update_id DESC
) = 1
