-- Each order's last event with a profit.
SELECT run_id, order_no, event_no, event_time, profit, balance
FROM order_events
WHERE profit IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, order_no ORDER BY event_no DESC) = 1
