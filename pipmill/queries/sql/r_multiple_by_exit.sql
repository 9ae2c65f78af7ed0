SELECT run_id, close_type,
       count(*) AS n_trades,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS trade_share,
       sum(profit) AS profit_sum,
       count(r) AS n_with_risk,
       avg(r) AS r_mean, min(r) AS r_min, median(r) AS r_median, max(r) AS r_max
FROM trade_ledger JOIN trade_measures_corrected USING (run_id, order_no)
GROUP BY run_id, close_type
