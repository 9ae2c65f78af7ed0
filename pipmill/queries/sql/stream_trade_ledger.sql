SELECT run_id, order_no, open_type, open_time, lots, close_type AS last_type,
       close_time AS last_time, profit, n_events, n_modify,
       CASE WHEN filled = 0 THEN 'deleted' WHEN closed THEN 'closed' ELSE 'open' END AS status
FROM trade_ledger
JOIN (SELECT run_id, order_no, count(*) AS n_events FROM distinct_events GROUP BY ALL)
    USING (run_id, order_no)
