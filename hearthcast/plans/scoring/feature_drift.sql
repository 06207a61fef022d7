WITH network AS (FROM model_checkpoints ORDER BY epoch DESC LIMIT 1),
cells AS (
    SELECT year, month, feature, cell,
           list_position(['avg_temp_f', 'max_temp_f', 'min_temp_f', 'precip_inches',
                          'sea_level_change', 'total_events', 'drought_severity',
                          'flood_risk_score'], feature) AS i
    FROM ${feature_panel}
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (fips, year, month, price_change))))
),
counts AS (
    SELECT feature, year, month, IF(cell IS NULL, 6, least(greatest(halves, -6), 5)) AS bin,
           count(*) AS n
    FROM (
        SELECT *, floor(2 * (cell - (SELECT centers FROM network)[i])
                        / (SELECT spreads FROM network)[i]) AS halves
        FROM cells
    )
    GROUP BY ALL
),
month_bins AS (
    SELECT feature, grid.year, month, bin,
           coalesce(sum(n) FILTER (counts.year = grid.year), 0) AS own,
           coalesce(sum(n) FILTER (counts.year < grid.year), 0) AS earlier
    FROM (
        SELECT *, unnest(range(-6, 7)) AS bin FROM (SELECT DISTINCT feature, year, month FROM counts)
    ) grid
    LEFT JOIN counts USING (feature, month, bin)
    GROUP BY feature, grid.year, month, bin
),
bins AS (
    SELECT feature, year, bin, sum(own) AS own, sum(earlier) AS earlier, sum(weighted) AS expected
    FROM (
        SELECT *, earlier / sum(earlier) OVER one_month * sum(own) OVER one_month AS weighted
        FROM month_bins WINDOW one_month AS (PARTITION BY feature, year, month)
        QUALIFY sum(earlier) OVER one_month > 0
    )
    GROUP BY feature, year, bin
),
shares AS (
    SELECT *, (own + 0.5::DOUBLE) / sum(own + 0.5::DOUBLE) OVER histogram AS p,
           (expected + 0.5) / sum(expected + 0.5) OVER histogram AS q
    FROM bins WINDOW histogram AS (PARTITION BY feature, year)
)
SELECT feature, year, sum(own)::BIGINT AS n_rows, sum(earlier)::BIGINT AS n_earlier,
       sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY feature, year
