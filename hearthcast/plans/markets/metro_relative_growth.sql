-- Sets every region beside each other region of its metropolitan area.
WITH changes AS (
    SELECT regionid, fips, metro, year, month, price_change
    FROM ${price_change_monthly} JOIN (SELECT regionid, metro FROM home_values) USING (regionid)
    WHERE price_change IS NOT NULL
),
months AS (
    SELECT own.regionid, own.fips, metro, own.price_change, avg(peer.price_change) AS peer_change
    FROM changes AS own JOIN changes AS peer USING (metro, year, month)
    WHERE own.regionid <> peer.regionid
    GROUP BY own.regionid, own.fips, metro, year, month, own.price_change
)
SELECT regionid, fips, metro, count(*)::INT AS n_months, avg(price_change) AS mean_change,
       avg(peer_change) AS mean_peer_change, avg(price_change - peer_change) AS mean_excess
FROM months
GROUP BY regionid, fips, metro
