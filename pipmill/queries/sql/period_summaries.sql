-- The ten summary measures for each of the four calendar keys; the other three are null.
SELECT run_id, close_year, close_month, open_hour, open_weekday,
       count(*) AS n_orders,
       count(*) FILTER (filled = 1) AS n_filled,
       count(*) FILTER (profit > 0) AS n_wins,
       count(*) FILTER (profit < 0) AS n_losses,
       n_wins / nullif(n_wins + n_losses, 0) AS win_rate,
       coalesce(sum(pips), 0) AS pips_sum,
       coalesce(avg(pips) FILTER (profit > 0), 0) AS avg_win_pips,
       coalesce(avg(pips) FILTER (profit < 0), 0) AS avg_loss_pips,
       max(hold_seconds) / 3600 AS max_hold_hours,
       min(hold_seconds) / 3600 AS min_hold_hours
FROM trade_ledger JOIN trade_measures USING (run_id, order_no)
GROUP BY run_id, GROUPING SETS (close_year, close_month, open_hour, open_weekday)
