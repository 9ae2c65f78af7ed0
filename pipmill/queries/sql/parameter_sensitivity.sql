SELECT strategy, symbol, timeframe, name, param_values[position + 1] AS param_value,
       count(*) AS cnt, count(DISTINCT param_values) AS n_sets,
       avg(profit) AS profit_mean, median(profit) AS profit_median,
       avg((profit > 0)::INTEGER) AS profitable_share
FROM sweep_detail JOIN swept_parameters USING (strategy)
GROUP BY ALL
