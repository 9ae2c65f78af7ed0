-- Every statistic of a parameter set that some query shows.
SELECT strategy, symbol, timeframe,
       row_number() OVER (PARTITION BY strategy, symbol, timeframe ORDER BY param_values) - 1
           AS idx,
       param_values, count(*) AS cnt, sum(profit) AS profit_sum,
       CASE WHEN count(DISTINCT profit) > 1 THEN avg(profit) / stddev_samp(profit) END AS sr,
       min(profit) AS profit_min, avg(profit) AS profit_mean, max(profit) AS profit_max,
       min(total_trades) AS trades_min, avg(total_trades) AS trades_mean,
       max(total_trades) AS trades_max,
       min(profit_factor) AS pf_min, avg(profit_factor) AS pf_mean, max(profit_factor) AS pf_max,
       min(expected_payoff) AS payoff_min, avg(expected_payoff) AS payoff_mean,
       max(expected_payoff) AS payoff_max,
       count(DISTINCT period_end) AS n_periods, max(period_end) AS last_period_end,
       max(drawdown) AS worst_drawdown
FROM sweep_detail GROUP BY strategy, symbol, timeframe, param_values
