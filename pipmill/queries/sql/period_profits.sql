-- Each set's mean profit per period, with the period's number within its sweep.
SELECT strategy, symbol, timeframe, period_end, param_values, avg(profit) AS profit,
       dense_rank() OVER (PARTITION BY strategy, symbol, timeframe ORDER BY period_end) - 1
           AS period_no
FROM sweep_detail GROUP BY strategy, symbol, timeframe, period_end, param_values
