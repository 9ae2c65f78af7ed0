-- Profit statistics per run and shift: of all orders, by entry year, and by entry hour.
SELECT run_id, entry_year, entry_hour, shift,
       count(pl) AS n_ticks, avg(pl) AS pl_mean, stddev_samp(pl) AS pl_std, min(pl) AS pl_min,
       quantile_cont(pl, 0.25) AS pl_p25, quantile_cont(pl, 0.5) AS pl_p50,
       quantile_cont(pl, 0.75) AS pl_p75, max(pl) AS pl_max
FROM tracker_ticks JOIN utc_entries USING (run_id, order_no)
GROUP BY run_id, shift, GROUPING SETS ((), entry_year, entry_hour)
