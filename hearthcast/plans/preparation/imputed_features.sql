SELECT fips, year, month,
       coalesce(avg_temp_f, median(avg_temp_f) OVER (), 0) AS avg_temp_f,
       coalesce(max_temp_f, median(max_temp_f) OVER (), 0) AS max_temp_f,
       coalesce(min_temp_f, median(min_temp_f) OVER (), 0) AS min_temp_f,
       coalesce(precip_inches, median(precip_inches) OVER (), 0) AS precip_inches,
       0::DOUBLE AS sea_level_change,
       coalesce(total_events, median(total_events::DOUBLE) OVER (), 0) AS total_events,
       coalesce(drought_severity, median(drought_severity) OVER (), 0) AS drought_severity,
       coalesce(flood_risk_score, median(flood_risk_score) OVER (), 0) AS flood_risk_score,
       price_change,
       (7 - list_count([avg_temp_f, max_temp_f, min_temp_f, precip_inches,
                        total_events, drought_severity, flood_risk_score]))::INT AS n_filled
FROM ${labelled_panel}
