WITH counts AS (
    SELECT fips, upper(count_column[:4]) AS prefix, events
    FROM ${newest_risk_rows} UNPIVOT (events FOR count_column IN (COLUMNS('_evnts')))
    WHERE isfinite(events)
),
rates AS (
    SELECT fips, prefix, hazard, events,
           IF(totalyears > 0, events / totalyears, NULL) AS events_per_year
    FROM counts LEFT JOIN hazard_info USING (prefix)
)
SELECT *, IF(events_per_year IS NULL, NULL,
             rank() OVER (PARTITION BY fips ORDER BY events_per_year DESC NULLS LAST))::INT
          AS rate_rank
FROM rates
