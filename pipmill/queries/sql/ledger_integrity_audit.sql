SELECT run_id, n_events, n_copies, n_time_reversals, n_without_start, n_unfinished,
       coalesce(n_breaks, 0) AS n_balance_breaks
FROM (
    SELECT run_id, count(DISTINCT event_no) AS n_events, count(*) - n_events AS n_copies
    FROM order_events GROUP BY run_id
)
JOIN (
    SELECT run_id, count(*) FILTER (event_time < previous) AS n_time_reversals
    FROM (
        SELECT *, lag(event_time) OVER (PARTITION BY run_id ORDER BY event_no) AS previous
        FROM distinct_events
    ) GROUP BY run_id
) USING (run_id)
JOIN (
    SELECT run_id,
           count(*) FILTER (open_type NOT LIKE 'buy%' AND open_type NOT LIKE 'sell%')
               AS n_without_start,
           count(*) FILTER (NOT closed AND close_type <> 'delete') AS n_unfinished
    FROM trade_ledger GROUP BY run_id
) USING (run_id)
LEFT JOIN (
    SELECT run_id, count(*) FILTER (abs(balance - (previous + profit)) >= 0.005) AS n_breaks
    FROM (
        SELECT *, lag(balance) OVER (PARTITION BY run_id ORDER BY event_no) AS previous
        FROM distinct_events WHERE profit IS NOT NULL AND balance IS NOT NULL
    ) GROUP BY run_id
) USING (run_id)
