SELECT fips,
       trunc(list_reduce(
           [IF(isfinite(n), n, 0) FOR n IN counts], lambda total, n: total + n
       ))::INT AS total_events,
       IF(isfinite(drgt_afreq), drgt_afreq, NULL) AS drought_severity,
       IF(isfinite(rfld_risks), rfld_risks, NULL) AS flood_risk_score,
       n_source_rows
FROM (SELECT *, list_value(*COLUMNS('_evnts')) AS counts FROM ${newest_risk_rows})
