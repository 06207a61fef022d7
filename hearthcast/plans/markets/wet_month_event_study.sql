WITH rain AS (
    SELECT fips, year * 12 + month AS period, max(precip_inches) AS inches
    FROM precipitation WHERE fips IS NOT NULL AND isfinite(precip_inches) GROUP BY ALL
),
events AS (
    SELECT fips, rain.period
    FROM rain JOIN rain AS other USING (fips)
    GROUP BY fips, rain.period
    HAVING 100 * count(*) FILTER (rain.inches > other.inches) >= 99 * count(*)
),
excesses AS (
    SELECT fips, year * 12 + month AS period,
           price_change - avg(price_change) OVER (PARTITION BY year, month) AS excess
    FROM ${county_price_changes}
),
pairs AS (
    SELECT fips, excesses.period - events.period AS offset_months, excess
    FROM events JOIN excesses USING (fips)
)
SELECT offset_months::INT AS offset_months, count(excess) AS n_events,
       count(DISTINCT fips) AS n_counties, avg(excess) AS mean_excess
FROM range(-6, 13) AS offsets (offset_months) LEFT JOIN pairs USING (offset_months)
GROUP BY offsets.offset_months
