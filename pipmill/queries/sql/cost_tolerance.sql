WITH charged AS (
    SELECT run_id, profit, lots * pip_value AS per_pip, extra_pips,
           round(profit - extra_pips * per_pip, 6) AS net
    FROM trade_ledger JOIN trade_measures_corrected USING (run_id, order_no),
         unnest([0, 0.5, 1, 2, 4]::DOUBLE[]) costs(extra_pips)
)
SELECT run_id, extra_pips, sum(net) AS net_profit,
       avg((net > 0)::INTEGER) FILTER (net <> 0) AS win_rate,
       sum(greatest(net, 0)) / nullif(abs(sum(least(net, 0))), 0) AS profit_factor,
       sum(profit) / nullif(sum(per_pip), 0) AS break_even_pips
FROM charged GROUP BY run_id, extra_pips
