SELECT floor(8 * price_change)::BIGINT AS actual_bin, floor(8 * prediction)::BIGINT AS predicted_bin,
       count(*) AS n_points,
       min(min(price_change)) OVER () AS line_start, max(max(price_change)) OVER () AS line_end
FROM ${checkpoint_scores}
WHERE price_change IS NOT NULL
GROUP BY actual_bin, predicted_bin
