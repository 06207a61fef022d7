SELECT fips, year, month, avg_temp_f, max_temp_f, min_temp_f, precip_inches,
       total_events, drought_severity, flood_risk_score, price_change
FROM ${climate_join}
LEFT JOIN ${county_hazard_features} USING (fips)
LEFT JOIN ${county_price_changes} USING (fips, year, month)
