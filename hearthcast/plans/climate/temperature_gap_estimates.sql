WITH measured AS ${monthly_temperatures},
usual AS (SELECT fips, month, avg(temp_f) AS usual_f FROM measured GROUP BY ALL),
states AS (
    SELECT fips // 1000 AS state, year, month,
           count(*) AS n_reporting, avg(temp_f - usual_f) AS state_anomaly_f
    FROM measured JOIN usual USING (fips, month)
    GROUP BY ALL
),
record AS (
    SELECT fips, fips // 1000 AS state, (period // 12)::INT AS year, (period % 12 + 1)::INT AS month
    FROM (
        SELECT fips, unnest(range(min(year * 12 + month - 1), max(year * 12 + month))) AS period
        FROM measured GROUP BY fips
    )
)
SELECT fips, year, month, usual_f, coalesce(n_reporting, 0) AS n_reporting, state_anomaly_f,
       usual_f + coalesce(state_anomaly_f, 0) AS estimate_f
FROM record
ANTI JOIN measured USING (fips, year, month)
LEFT JOIN usual USING (fips, month)
LEFT JOIN states USING (state, year, month)
