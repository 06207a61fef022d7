WITH months AS (
    SELECT fips, month, make_date(year, month, 1) AS day, max(precip_inches) AS inches,
           avg(max(precip_inches)) OVER (PARTITION BY fips, month) AS usual
    FROM precipitation
    WHERE fips IS NOT NULL AND precip_inches >= 0 AND isfinite(precip_inches)
    GROUP BY fips, year, month
),
dry AS (
    SELECT *, lag(day) OVER county IS DISTINCT FROM day - INTERVAL 1 MONTH AS starts_spell
    FROM months WHERE inches < round(0.75 * usual, 9)
    WINDOW county AS (PARTITION BY fips ORDER BY day)
),
spells AS (
    SELECT *, max(day) FILTER (starts_spell) OVER (PARTITION BY fips ORDER BY day) AS first_month
    FROM dry
)
SELECT fips, first_month, max(day) AS last_month, count(*)::INT AS n_months,
       sum(usual - inches) AS deficit_inches
FROM spells
GROUP BY fips, first_month
HAVING count(*) >= 3
