SELECT strategy,
       row_number() OVER (
           PARTITION BY strategy ORDER BY count(*) DESC, min(profit_mean) DESC, param_values
       ) AS place,
       param_values, count(*) AS n_markets, count(*) FILTER (profit_mean > 0) AS n_profitable,
       min(profit_mean) AS worst_mean, avg(profit_mean) AS overall_mean
FROM sweep_summary GROUP BY strategy, param_values
