WITH points AS (
    SELECT regionid, fips, last_day(make_date(year, month, 1)) AS month_end, home_value,
           max(home_value) OVER (PARTITION BY regionid ORDER BY year, month) AS peak,
           (peak - home_value) / peak * 100 AS drawdown
    FROM ${home_values_long}
    WHERE home_value > 0
)
SELECT regionid, fips, count(*)::INT AS n_values,
       min(month_end) AS first_month, max(month_end) AS last_month,
       100 * ((arg_max(home_value, month_end) / arg_min(home_value, month_end))
              ** (12 / date_diff('month', first_month, last_month)) - 1) AS annual_growth_pct,
       max(drawdown) AS max_drawdown_pct,
       first(month_end ORDER BY drawdown DESC, month_end) FILTER (drawdown > 0) AS trough_month
FROM points
GROUP BY regionid, fips
HAVING count(*) >= 2
