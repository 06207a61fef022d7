SELECT fips, year, month, avg_temp_f, price_change, epoch, fills,
       [coalesce(raw[i], fills[i]) FOR i IN range(1, 9)] AS inputs
FROM (SELECT *, (SELECT max(epoch) FROM model_checkpoints) AS epoch FROM ${panel_inputs})
JOIN model_checkpoints USING (epoch)
