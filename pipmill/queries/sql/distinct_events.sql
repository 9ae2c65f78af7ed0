-- Order events without their copies, numbered from both ends of each order.
SELECT *,
       row_number() OVER (PARTITION BY run_id, order_no ORDER BY event_no) AS from_start,
       row_number() OVER (PARTITION BY run_id, order_no ORDER BY event_no DESC) AS from_end
FROM (SELECT DISTINCT * FROM order_events)
