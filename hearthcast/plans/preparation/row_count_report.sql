SELECT (SELECT count(*) FROM avg_temperature) AS n_rows,
       count(*) AS n_with_target,
       count(*) FILTER (n_filled > 0) AS n_incomplete,
       count(*) FILTER (side = 'train') AS n_train,
       count(*) FILTER (side = 'val') AS n_val
FROM ${split_features}
