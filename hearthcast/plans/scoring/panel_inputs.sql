SELECT *, [avg_temp_f, max_temp_f, min_temp_f, precip_inches, 0,
           total_events, drought_severity, flood_risk_score] AS raw
FROM ${feature_panel}
