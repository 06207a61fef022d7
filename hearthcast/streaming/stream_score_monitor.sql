SELECT year, month, count(*) AS n_scored, avg(prediction) AS mean_prediction,
       count(price_change) AS n_labelled, avg(prediction - price_change) AS bias,
       sqrt(avg((prediction - price_change) ** 2)) AS rmse
FROM ${checkpoint_scores}
GROUP BY ALL
