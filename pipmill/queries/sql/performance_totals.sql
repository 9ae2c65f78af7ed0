SELECT run_id,
       count(*) AS total_trades,
       count(*) FILTER (is_long) AS long_trades,
       count(*) FILTER (NOT is_long) AS short_trades,
       count(*) FILTER (profit > 0) AS n_wins,
       count(*) FILTER (profit < 0) AS n_losses,
       sum(profit) AS net_profit,
       sum(greatest(profit, 0)) AS gross_profit,
       sum(least(profit, 0)) AS gross_loss,
       gross_profit / nullif(abs(gross_loss), 0) AS profit_factor,
       net_profit / total_trades AS expected_payoff,
       n_wins / nullif(n_wins + n_losses, 0) AS win_rate,
       avg((profit > 0)::INTEGER) FILTER (profit <> 0 AND is_long) AS long_win_rate,
       avg((profit > 0)::INTEGER) FILTER (profit <> 0 AND NOT is_long) AS short_win_rate,
       max(profit) FILTER (profit > 0) AS largest_win,
       min(profit) FILTER (profit < 0) AS largest_loss,
       avg(profit) FILTER (profit > 0) AS avg_win,
       avg(profit) FILTER (profit < 0) AS avg_loss
FROM (SELECT *, open_type LIKE 'buy%' AS is_long FROM trade_ledger WHERE closed)
GROUP BY run_id
