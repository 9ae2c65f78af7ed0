SELECT run_id, open_type, count(*) AS n_placed, count(triggered_at) AS n_triggered,
       count(*) FILTER (close_type = 'delete') AS n_deleted,
       n_triggered / n_placed AS trigger_rate,
       avg(epoch(triggered_at - open_time)) / 3600 AS mean_wait_hours,
       sum(profit) AS profit_sum
FROM trade_ledger
LEFT JOIN (
    SELECT run_id, order_no, first(event_time ORDER BY event_no) AS triggered_at
    FROM order_events WHERE event_type IN ('buy', 'sell') GROUP BY ALL
) USING (run_id, order_no)
WHERE regexp_full_match(open_type, '(buy|sell) (limit|stop)')
GROUP BY run_id, open_type
