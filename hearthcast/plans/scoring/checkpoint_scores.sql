WITH cases AS ${latest_network_inputs}
SELECT fips, year, month, avg_temp_f, price_change, prediction FROM ${network_outputs}
